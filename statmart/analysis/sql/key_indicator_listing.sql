SELECT row_number() OVER (ORDER BY NOT es_indicador_clave, nombre_columna) AS ordinal,
       * EXCLUDE (descripcion, tipo_dato, anio_descripcion)
FROM dim_ce_indicadores_seeded

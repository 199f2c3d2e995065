SELECT DISTINCT ON (nombre_columna) nombre_columna, descripcion,
       trim(regexp_split_to_array(descripcion, '[(:]')[1]) AS descripcion_corta,
       nullif(trim(regexp_extract(descripcion, '[(][^)]+[)]')[2:-2]), '') AS unidad,
       tipo_dato, anio AS anio_descripcion,
       nombre_columna IN string_split('ue h001a h000a h010a h020a a111a a121a a131a a211a a221a a700a a800a k000a i000a j000a', ' ')
           AS es_indicador_clave
FROM stg_ce__diccionarios
ORDER BY nombre_columna, anio DESC, descripcion, tipo_dato

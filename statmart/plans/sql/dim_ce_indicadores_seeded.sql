SELECT DISTINCT ON (name) name AS nombre_columna, descripcion,
       trim(string_split(descripcion, '(')[1]) AS descripcion_corta,
       nullif(trim(regexp_extract(descripcion, '[(][^)]+[)]')[2:-2]), '') AS unidad,
       tipo_dato, anio AS anio_descripcion,
       EXISTS (SELECT 1 FROM indicadores_clave AS listed WHERE listed.nombre_columna = name AND es_clave)
           AS es_indicador_clave
FROM (
    SELECT *, lower(nombre_columna) AS name FROM ce_diccionarios_datos
    WHERE NOT regexp_full_match(nombre_columna, 'ENTIDAD|MUNICIPIO|CODIGO|ID_ESTRATO|E000')
)
ORDER BY name, anio DESC, descripcion, tipo_dato

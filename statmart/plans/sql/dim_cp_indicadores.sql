SELECT DISTINCT ON (nombre_columna) nombre_columna, descripcion, tipo_dato, anio AS anio_descripcion
FROM stg_cp__diccionarios
ORDER BY nombre_columna, anio DESC, descripcion, tipo_dato

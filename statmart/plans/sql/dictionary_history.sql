SELECT census, nombre_columna, (row_number() OVER versions)::INT AS version_no, descripcion,
       anio AS valid_from, lead(anio) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM (SELECT census, nombre_columna, anio, min(descripcion) AS descripcion FROM stg_dictionaries GROUP BY ALL)
    WHERE anio IS NOT NULL
    QUALIFY lag([descripcion]) OVER (PARTITION BY census, nombre_columna ORDER BY anio) IS DISTINCT FROM [descripcion]
)
WINDOW versions AS (PARTITION BY census, nombre_columna ORDER BY anio)

SELECT row_number() OVER (ORDER BY total DESC, nombre_municipio) AS ordinal, *
FROM (
    SELECT nombre_municipio, sum(valor) AS total FROM establishments_by_sector
    WHERE nombre_entidad = 'Jalisco' GROUP BY ALL
)
QUALIFY ordinal <= 200

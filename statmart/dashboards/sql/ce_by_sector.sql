SELECT row_number() OVER (ORDER BY total DESC, descripcion_sector) AS ordinal, *
FROM (
    SELECT descripcion_sector, sum(valor) AS total FROM establishments_by_sector
    WHERE nombre_entidad = 'Jalisco' GROUP BY ALL
)
QUALIFY ordinal <= 50

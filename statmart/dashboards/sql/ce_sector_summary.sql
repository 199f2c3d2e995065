SELECT row_number() OVER (ORDER BY total DESC, descripcion_sector, descripcion_corta) AS ordinal,
       (ordinal + 99) // 100 AS page_no, *
FROM (
    SELECT nivel_scian, descripcion_sector, descripcion_corta, sum(valor) AS total FROM municipal_results
    WHERE nombre_entidad = 'Jalisco' AND nivel_scian = '1. Sector' GROUP BY ALL
)
QUALIFY ordinal <= 1000

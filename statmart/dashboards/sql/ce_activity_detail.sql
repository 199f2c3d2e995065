SELECT row_number() OVER (ORDER BY total DESC, descripcion_actividad) AS ordinal, (ordinal + 99) // 100 AS page_no, *
FROM (
    SELECT nivel_scian, descripcion_actividad, descripcion_corta, sum(valor) AS total FROM municipal_results
    WHERE nombre_entidad = 'Jalisco' AND nivel_scian = '5. Clase' AND descripcion_corta = 'Clave de la unidad económica'
    GROUP BY ALL
)
QUALIFY ordinal <= 1000

WITH bars AS (
    SELECT row_number() OVER (ORDER BY total DESC, nombre_entidad, tipo_ramo) AS ordinal, *
    FROM (SELECT nombre_entidad, tipo_ramo, sum(monto) AS total FROM fiscal_year_amounts GROUP BY ALL)
    QUALIFY ordinal <= 50
)
SELECT bars.*, state_total, state_rank
FROM bars
JOIN (
    SELECT nombre_entidad AS state, sum(total) AS state_total,
           row_number() OVER (ORDER BY sum(total) DESC, nombre_entidad) AS state_rank
    FROM bars GROUP BY nombre_entidad
) ON state IS NOT DISTINCT FROM nombre_entidad

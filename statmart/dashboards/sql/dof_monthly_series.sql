SELECT row_number() OVER (ORDER BY total, mes_numero, tipo_ramo) AS ordinal, *
FROM (
    SELECT mes_numero, anio, tipo_ramo, sum(monto) AS total FROM fiscal_year_amounts
    WHERE nombre_entidad = 'Jalisco' GROUP BY ALL
)
QUALIFY ordinal <= 200

SELECT row_number() OVER (ORDER BY mes_numero, tipo_ramo, fondo) AS ordinal, (ordinal + 99) // 100 AS page_no, *
FROM (
    SELECT nombre_entidad, anio, tipo_ramo, fondo, mes_numero, mes_nombre, sum(monto) AS total FROM fiscal_year_amounts
    WHERE nombre_entidad = 'Jalisco' GROUP BY ALL
)
QUALIFY ordinal <= 1000

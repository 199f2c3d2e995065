SELECT row_number() OVER (ORDER BY total DESC, fondo, tipo_ramo) AS ordinal, *
FROM (SELECT fondo, tipo_ramo, sum(monto) AS total FROM fiscal_year_amounts WHERE nombre_entidad = 'Jalisco' GROUP BY ALL)
QUALIFY ordinal <= 50

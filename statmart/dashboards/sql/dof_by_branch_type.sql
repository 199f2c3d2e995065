SELECT row_number() OVER (ORDER BY total DESC, tipo_ramo) AS ordinal, *
FROM (SELECT tipo_ramo, anio, sum(monto) AS total FROM fiscal_year_amounts WHERE nombre_entidad = 'Jalisco' GROUP BY ALL)
QUALIFY ordinal <= 50

SELECT *, total / nullif(population, 0) AS per_capita
FROM (SELECT anio, cve_ent, tipo_ramo, sum(monto) AS total FROM fct_dof_asignaciones_mensuales GROUP BY ALL) AS money
LEFT JOIN LATERAL (
    SELECT people.anio AS census_year, pobtot AS population
    FROM int_cp__datos_entidad AS people
    WHERE people.cve_ent = money.cve_ent AND people.anio <= money.anio AND pobtot IS NOT NULL
    ORDER BY people.anio DESC, pobtot DESC LIMIT 1
) ON true

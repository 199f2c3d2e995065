SELECT table_name, row_count,
       count(*) FILTER (status = 'error') AS errors, count(*) FILTER (status = 'warn') AS warnings
FROM (VALUES
    ('dim_entidades', (SELECT count(*) FROM dim_entidades)),
    ('dim_actividades_economicas', (SELECT count(*) FROM dim_actividades_economicas)),
    ('dim_ce_indicadores_seeded', (SELECT count(*) FROM dim_ce_indicadores_seeded)),
    ('fct_censo_economico_compact', (SELECT count(*) FROM fct_censo_economico_compact)),
    ('fct_presupuesto_mensual', (SELECT count(*) FROM fct_presupuesto_mensual))
) AS stored(table_name, row_count)
JOIN compact_checks ON model = table_name
GROUP BY ALL

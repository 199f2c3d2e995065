SELECT *
FROM (VALUES
    ('dim_entidades', (SELECT count(*) FROM dim_entidades), 2),
    ('dim_municipios', (SELECT count(*) FROM dim_municipios), 5),
    ('dim_estratos', (SELECT count(*) FROM dim_estratos), 2),
    ('dim_scian', (SELECT count(*) FROM dim_scian), 6),
    ('dim_ce_indicadores', (SELECT count(*) FROM dim_ce_indicadores), 7),
    ('dim_cp_indicadores', (SELECT count(*) FROM dim_cp_indicadores), 4),
    ('dim_fondos_federales', (SELECT count(*) FROM dim_fondos_federales), 4),
    ('fct_censo_economico', (SELECT count(*) FROM fct_censo_economico), 110),
    ('fct_censo_poblacion_entidad', (SELECT count(*) FROM fct_censo_poblacion_entidad), 6),
    ('fct_censo_poblacion_municipio', (SELECT count(*) FROM fct_censo_poblacion_municipio), 9),
    ('fct_asignaciones_federales', (SELECT count(*) FROM fct_asignaciones_federales), 19),
    ('fct_dof_asignaciones_mensuales', (SELECT count(*) FROM fct_dof_asignaciones_mensuales), 10)
) AS stored(table_name, row_count, column_count)

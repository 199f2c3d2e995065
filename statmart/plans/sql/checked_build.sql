WITH RECURSIVE models(model, size, parents) AS (VALUES
    ('stg_ce__datos', (SELECT count(*) FROM stg_ce__datos), []),
    ('stg_cp__datos', (SELECT count(*) FROM stg_cp__datos), []),
    ('stg_ce__actividades', (SELECT count(*) FROM stg_ce__actividades), []),
    ('stg_ce__entidades_municipios', (SELECT count(*) FROM stg_ce__entidades_municipios), []),
    ('stg_ce__estratos', (SELECT count(*) FROM stg_ce__estratos), []),
    ('stg_ce__diccionarios', (SELECT count(*) FROM stg_ce__diccionarios), []),
    ('stg_cp__diccionarios', (SELECT count(*) FROM stg_cp__diccionarios), []),
    ('stg_dof__asignaciones', (SELECT count(*) FROM stg_dof__asignaciones), []),
    ('int_ce__datos', (SELECT count(*) FROM int_ce__datos),
     ['stg_ce__datos', 'stg_ce__actividades']),
    ('int_cp__datos_entidad', (SELECT count(*) FROM int_cp__datos_entidad), ['stg_cp__datos']),
    ('int_cp__datos_municipio', (SELECT count(*) FROM int_cp__datos_municipio), ['stg_cp__datos']),
    ('int_dof__asignaciones', (SELECT count(*) FROM int_dof__asignaciones), ['stg_dof__asignaciones']),
    ('dim_entidades', (SELECT count(*) FROM dim_entidades), ['stg_ce__entidades_municipios']),
    ('dim_municipios', (SELECT count(*) FROM dim_municipios), ['stg_ce__entidades_municipios']),
    ('dim_estratos', (SELECT count(*) FROM dim_estratos), ['stg_ce__estratos']),
    ('dim_scian', (SELECT count(*) FROM dim_scian), ['stg_ce__actividades']),
    ('dim_ce_indicadores', (SELECT count(*) FROM dim_ce_indicadores), ['stg_ce__diccionarios']),
    ('dim_cp_indicadores', (SELECT count(*) FROM dim_cp_indicadores), ['stg_cp__diccionarios']),
    ('dim_fondos_federales', (SELECT count(*) FROM dim_fondos_federales), ['int_dof__asignaciones']),
    ('fct_asignaciones_federales', (SELECT count(*) FROM fct_asignaciones_federales), ['int_dof__asignaciones']),
    ('fct_censo_economico', (SELECT count(*) FROM fct_censo_economico), ['int_ce__datos']),
    ('fct_censo_poblacion_entidad', (SELECT count(*) FROM fct_censo_poblacion_entidad),
     ['int_cp__datos_entidad', 'dim_cp_indicadores', 'dim_entidades']),
    ('fct_censo_poblacion_municipio', (SELECT count(*) FROM fct_censo_poblacion_municipio),
     ['int_cp__datos_municipio', 'dim_cp_indicadores', 'dim_entidades', 'dim_municipios']),
    ('fct_dof_asignaciones_mensuales', (SELECT count(*) FROM fct_dof_asignaciones_mensuales),
     ['fct_asignaciones_federales', 'dim_entidades', 'dim_fondos_federales'])
),
outcomes AS (
    SELECT model, count(*) FILTER (status = 'error') AS failed, count(*) FILTER (status = 'warn') AS warned
    FROM models
    LEFT JOIN (
        FROM staging_checks UNION ALL FROM intermediate_checks UNION ALL FROM dimension_checks UNION ALL FROM fact_checks
    ) USING (model)
    GROUP BY model
),
stopped(name) AS (
    SELECT model FROM outcomes WHERE failed > 0
    UNION
    SELECT model FROM models JOIN stopped ON list_contains(parents, name)
)
SELECT model, if(skipped, 'skipped', if(failed > 0, 'failed', 'ok')) AS status, if(skipped, NULL, size) AS row_count,
       if(skipped, NULL, failed) AS errors, if(skipped, NULL, warned) AS warnings
FROM (SELECT *, EXISTS (SELECT 1 FROM stopped WHERE list_contains(parents, name)) AS skipped FROM models)
JOIN outcomes USING (model)

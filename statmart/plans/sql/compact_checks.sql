SELECT model, outcome[1] AS column_name, outcome[2] AS kind, coalesce(outcome[3], 0) AS failures,
       if(failures = 0, 'pass', if(column_name IN ('monto'), 'warn', 'error')) AS status
FROM (
    SELECT 'stg_ce__datos_compact', unnest([
        ('anio', 'not_null', count(*) - count(anio)),
        ('nivel_geografico', 'accepted_values',
         count(DISTINCT nivel_geografico) FILTER (nivel_geografico NOT IN ('nacional', 'entidad', 'municipio')))
    ]) FROM stg_ce__datos_compact
    UNION ALL
    SELECT 'stg_ce__actividades', unnest([
        ('codigo', 'unique', len([n FOR n IN map_values(histogram(codigo)) IF n > 1])),
        ('codigo', 'not_null', count(*) - count(codigo))
    ]) FROM stg_ce__actividades
    UNION ALL
    SELECT 'stg_ce__entidades_municipios', unnest([
        ('cvegeo', 'unique', len([n FOR n IN map_values(histogram(cvegeo)) IF n > 1])),
        ('cvegeo', 'not_null', count(*) - count(cvegeo))
    ]) FROM stg_ce__entidades_municipios
    UNION ALL
    SELECT 'stg_dof__presupuesto', unnest([
        ('anio', 'not_null', count(*) - count(anio))
    ]) FROM stg_dof__presupuesto
    UNION ALL
    SELECT 'int_ce__datos_compact', unnest([
        ('censo_economico_sk', 'unique', len([n FOR n IN map_values(histogram(censo_economico_sk)) IF n > 1])),
        ('censo_economico_sk', 'not_null', count(*) - count(censo_economico_sk)),
        ('nivel_geografico', 'not_null', count(*) - count(nivel_geografico)),
        ('nivel_geografico', 'accepted_values',
         count(DISTINCT nivel_geografico) FILTER (nivel_geografico NOT IN ('nacional', 'entidad', 'municipio'))),
        ('nivel_scian', 'not_null', count(*) - count(nivel_scian)),
        ('nivel_scian', 'accepted_values',
         count(DISTINCT nivel_scian) FILTER (nivel_scian NOT IN ('sector', 'subsector', 'rama'))),
        ('codigo_sector', 'not_null', count(*) - count(codigo_sector))
    ]) FROM int_ce__datos_compact
    UNION ALL
    SELECT 'int_dof__presupuesto', unnest([
        ('presupuesto_sk', 'not_null', count(*) - count(presupuesto_sk))
    ]) FROM int_dof__presupuesto
    UNION ALL
    SELECT 'dim_entidades', unnest([
        ('cve_ent', 'unique', len([n FOR n IN map_values(histogram(cve_ent)) IF n > 1])),
        ('cve_ent', 'not_null', count(*) - count(cve_ent)),
        ('nombre_entidad', 'not_null', count(*) - count(nombre_entidad))
    ]) FROM dim_entidades
    UNION ALL
    SELECT 'dim_actividades_economicas', unnest([
        ('codigo', 'unique', len([n FOR n IN map_values(histogram(codigo)) IF n > 1])),
        ('codigo', 'not_null', count(*) - count(codigo)),
        ('descripcion', 'not_null', count(*) - count(descripcion)),
        ('nivel', 'not_null', count(*) - count(nivel)),
        ('nivel', 'accepted_values',
         count(DISTINCT nivel) FILTER (nivel NOT IN ('sector', 'subsector', 'rama'))),
        ('codigo_sector', 'not_null', count(*) - count(codigo_sector))
    ]) FROM dim_actividades_economicas
    UNION ALL
    SELECT 'dim_ce_indicadores_seeded', unnest([
        ('nombre_columna', 'unique', len([n FOR n IN map_values(histogram(nombre_columna)) IF n > 1])),
        ('nombre_columna', 'not_null', count(*) - count(nombre_columna))
    ]) FROM dim_ce_indicadores_seeded
    UNION ALL
    SELECT 'fct_censo_economico_compact', unnest([
        ('censo_economico_sk', 'unique', len([n FOR n IN map_values(histogram(censo_economico_sk)) IF n > 1])),
        ('censo_economico_sk', 'not_null', count(*) - count(censo_economico_sk)),
        ('anio', 'not_null', count(*) - count(anio)),
        ('nivel_geografico', 'not_null', count(*) - count(nivel_geografico)),
        ('nivel_geografico', 'accepted_values',
         count(DISTINCT nivel_geografico) FILTER (nivel_geografico NOT IN ('nacional', 'entidad', 'municipio'))),
        ('nivel_scian', 'not_null', count(*) - count(nivel_scian)),
        ('nivel_scian', 'accepted_values',
         count(DISTINCT nivel_scian) FILTER (nivel_scian NOT IN ('sector', 'subsector', 'rama'))),
        ('codigo_actividad', 'not_null', count(*) - count(codigo_actividad))
    ]) FROM fct_censo_economico_compact
    UNION ALL
    SELECT 'fct_presupuesto_mensual', unnest([
        ('mes_nombre', 'not_null', count(*) - count(mes_nombre)),
        ('mes_nombre', 'accepted_values',
         count(DISTINCT mes_nombre) FILTER (mes_nombre NOT IN (SELECT mes_nombre FROM calendar_months))),
        ('mes_numero', 'not_null', count(*) - count(mes_numero)),
        ('cve_ent', 'not_null', count(*) - count(cve_ent)),
        ('cve_ent', 'relationships', count(cve_ent) FILTER (cve_ent NOT IN (SELECT cve_ent FROM dim_entidades))),
        ('nombre_entidad', 'not_null', count(*) - count(nombre_entidad)),
        ('anio', 'not_null', count(*) - count(anio)),
        ('monto', 'not_null', count(*) - count(monto))
    ]) FROM fct_presupuesto_mensual
) AS checked(model, outcome)

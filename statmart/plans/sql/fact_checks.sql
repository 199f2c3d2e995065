SELECT model, outcome[1] AS column_name, outcome[2] AS kind, coalesce(outcome[3], 0) AS failures,
       if(failures = 0, 'pass', if(column_name IN ('valor', 'tipo_ramo', 'monto'), 'warn', 'error')) AS status
FROM (
    SELECT 'fct_censo_economico', unnest([
        ('censo_economico_sk', 'unique', len([n FOR n IN map_values(histogram(censo_economico_sk)) IF n > 1])),
        ('censo_economico_sk', 'not_null', count(*) - count(censo_economico_sk)),
        ('anio', 'not_null', count(*) - count(anio)),
        ('nivel_geografico', 'not_null', count(*) - count(nivel_geografico)),
        ('nivel_geografico', 'accepted_values',
         count(DISTINCT nivel_geografico) FILTER (nivel_geografico NOT IN ('nacional', 'entidad', 'municipio'))),
        ('nivel_scian', 'not_null', count(*) - count(nivel_scian)),
        ('nivel_scian', 'accepted_values',
         count(DISTINCT nivel_scian) FILTER (nivel_scian NOT IN ('sector', 'subsector', 'rama', 'subrama', 'clase'))),
        ('codigo_sector', 'not_null', count(*) - count(codigo_sector)),
        ('codigo_actividad', 'not_null', count(*) - count(codigo_actividad))
    ]) FROM fct_censo_economico
    UNION ALL
    SELECT 'fct_censo_poblacion_entidad', unnest([
        ('indicador', 'not_null', count(*) - count(indicador)),
        ('indicador', 'relationships', count(indicador) FILTER (indicador NOT IN (SELECT nombre_columna FROM dim_cp_indicadores))),
        ('cve_ent', 'not_null', count(*) - count(cve_ent)),
        ('cve_ent', 'relationships', count(cve_ent) FILTER (cve_ent NOT IN (SELECT cve_ent FROM dim_entidades))),
        ('nombre_entidad', 'not_null', count(*) - count(nombre_entidad)),
        ('anio', 'not_null', count(*) - count(anio)),
        ('valor', 'not_null', count(*) - count(valor))
    ]) FROM fct_censo_poblacion_entidad
    UNION ALL
    SELECT 'fct_censo_poblacion_municipio', unnest([
        ('indicador', 'not_null', count(*) - count(indicador)),
        ('indicador', 'relationships', count(indicador) FILTER (indicador NOT IN (SELECT nombre_columna FROM dim_cp_indicadores))),
        ('cve_ent', 'not_null', count(*) - count(cve_ent)),
        ('cve_ent', 'relationships', count(cve_ent) FILTER (cve_ent NOT IN (SELECT cve_ent FROM dim_entidades))),
        ('nombre_entidad', 'not_null', count(*) - count(nombre_entidad)),
        ('anio', 'not_null', count(*) - count(anio)),
        ('valor', 'not_null', count(*) - count(valor)),
        ('cve_mun', 'not_null', count(*) - count(cve_mun))
    ]) FROM fct_censo_poblacion_municipio
    UNION ALL
    SELECT 'fct_asignaciones_federales', unnest([
        ('asignacion_sk', 'not_null', count(*) - count(asignacion_sk)),
        ('cve_ent', 'not_null', count(*) - count(cve_ent)),
        ('cve_ent', 'relationships', count(cve_ent) FILTER (cve_ent NOT IN (SELECT cve_ent FROM dim_entidades)))
    ]) FROM fct_asignaciones_federales
    UNION ALL
    SELECT 'fct_dof_asignaciones_mensuales', unnest([
        ('mes_nombre', 'not_null', count(*) - count(mes_nombre)),
        ('mes_nombre', 'accepted_values',
         count(DISTINCT mes_nombre) FILTER (mes_nombre NOT IN (SELECT mes_nombre FROM calendar_months))),
        ('mes_numero', 'not_null', count(*) - count(mes_numero)),
        ('cve_ent', 'not_null', count(*) - count(cve_ent)),
        ('cve_ent', 'relationships', count(cve_ent) FILTER (cve_ent NOT IN (SELECT cve_ent FROM dim_entidades))),
        ('nombre_entidad', 'not_null', count(*) - count(nombre_entidad)),
        ('tipo_ramo', 'not_null', count(*) - count(tipo_ramo)),
        ('anio', 'not_null', count(*) - count(anio)),
        ('monto', 'not_null', count(*) - count(monto))
    ]) FROM fct_dof_asignaciones_mensuales
) AS checked(model, outcome)

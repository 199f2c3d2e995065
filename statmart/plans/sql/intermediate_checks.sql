SELECT model, outcome[1] AS column_name, outcome[2] AS kind, coalesce(outcome[3], 0) AS failures,
       if(failures = 0, 'pass', 'error') AS status
FROM (
    SELECT 'int_ce__datos', unnest([
        ('censo_economico_sk', 'unique', len([n FOR n IN map_values(histogram(censo_economico_sk)) IF n > 1])),
        ('censo_economico_sk', 'not_null', count(*) - count(censo_economico_sk)),
        ('nivel_geografico', 'not_null', count(*) - count(nivel_geografico)),
        ('nivel_geografico', 'accepted_values',
         count(DISTINCT nivel_geografico) FILTER (nivel_geografico NOT IN ('nacional', 'entidad', 'municipio'))),
        ('nivel_scian', 'not_null', count(*) - count(nivel_scian)),
        ('nivel_scian', 'accepted_values',
         count(DISTINCT nivel_scian) FILTER (nivel_scian NOT IN ('sector', 'subsector', 'rama', 'subrama', 'clase'))),
        ('codigo_sector', 'not_null', count(*) - count(codigo_sector)),
        ('anio', 'not_null', count(*) - count(anio)),
        ('codigo_actividad', 'not_null', count(*) - count(codigo_actividad))
    ]) FROM int_ce__datos
    UNION ALL
    SELECT 'int_cp__datos_entidad', unnest([
        ('censo_poblacion_ent_sk', 'unique', len([n FOR n IN map_values(histogram(censo_poblacion_ent_sk)) IF n > 1])),
        ('censo_poblacion_ent_sk', 'not_null', count(*) - count(censo_poblacion_ent_sk))
    ]) FROM int_cp__datos_entidad
    UNION ALL
    SELECT 'int_cp__datos_municipio', unnest([
        ('censo_poblacion_mun_sk', 'unique', len([n FOR n IN map_values(histogram(censo_poblacion_mun_sk)) IF n > 1])),
        ('censo_poblacion_mun_sk', 'not_null', count(*) - count(censo_poblacion_mun_sk))
    ]) FROM int_cp__datos_municipio
    UNION ALL
    SELECT 'int_dof__asignaciones', unnest([
        ('asignacion_sk', 'not_null', count(*) - count(asignacion_sk))
    ]) FROM int_dof__asignaciones
) AS checked(model, outcome)

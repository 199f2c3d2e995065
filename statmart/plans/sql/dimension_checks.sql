SELECT model, outcome[1] AS column_name, outcome[2] AS kind, coalesce(outcome[3], 0) AS failures,
       if(failures = 0, 'pass', 'error') AS status
FROM (
    SELECT 'dim_entidades', unnest([
        ('cve_ent', 'unique', len([n FOR n IN map_values(histogram(cve_ent)) IF n > 1])),
        ('cve_ent', 'not_null', count(*) - count(cve_ent)),
        ('nombre_entidad', 'not_null', count(*) - count(nombre_entidad))
    ]) FROM dim_entidades
    UNION ALL
    SELECT 'dim_municipios', unnest([
        ('cvegeo', 'unique', len([n FOR n IN map_values(histogram(cvegeo)) IF n > 1])),
        ('cvegeo', 'not_null', count(*) - count(cvegeo)),
        ('cve_ent', 'not_null', count(*) - count(cve_ent)),
        ('cve_ent', 'relationships', count(cve_ent) FILTER (cve_ent NOT IN (SELECT cve_ent FROM dim_entidades)))
    ]) FROM dim_municipios
    UNION ALL
    SELECT 'dim_scian', unnest([
        ('codigo', 'unique', len([n FOR n IN map_values(histogram(codigo)) IF n > 1])),
        ('codigo', 'not_null', count(*) - count(codigo)),
        ('descripcion', 'not_null', count(*) - count(descripcion)),
        ('nivel', 'not_null', count(*) - count(nivel)),
        ('nivel', 'accepted_values',
         count(DISTINCT nivel) FILTER (nivel NOT IN ('sector', 'subsector', 'rama', 'subrama', 'clase'))),
        ('codigo_sector', 'not_null', count(*) - count(codigo_sector))
    ]) FROM dim_scian
    UNION ALL
    SELECT 'dim_estratos', unnest([
        ('id_estrato', 'unique', len([n FOR n IN map_values(histogram(id_estrato)) IF n > 1])),
        ('id_estrato', 'not_null', count(*) - count(id_estrato))
    ]) FROM dim_estratos
    UNION ALL
    SELECT 'dim_ce_indicadores', unnest([
        ('nombre_columna', 'unique', len([n FOR n IN map_values(histogram(nombre_columna)) IF n > 1])),
        ('nombre_columna', 'not_null', count(*) - count(nombre_columna))
    ]) FROM dim_ce_indicadores
    UNION ALL
    SELECT 'dim_cp_indicadores', unnest([
        ('nombre_columna', 'unique', len([n FOR n IN map_values(histogram(nombre_columna)) IF n > 1])),
        ('nombre_columna', 'not_null', count(*) - count(nombre_columna))
    ]) FROM dim_cp_indicadores
) AS checked(model, outcome)

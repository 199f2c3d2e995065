SELECT model, outcome[1] AS column_name, outcome[2] AS kind, coalesce(outcome[3], 0) AS failures,
       if(failures = 0, 'pass', 'error') AS status
FROM (
    SELECT 'stg_ce__datos', unnest([
        ('anio', 'not_null', count(*) - count(anio)),
        ('nivel_geografico', 'accepted_values',
         count(DISTINCT nivel_geografico) FILTER (nivel_geografico NOT IN ('nacional', 'entidad', 'municipio')))
    ]) FROM stg_ce__datos
    UNION ALL
    SELECT 'stg_cp__datos', unnest([
        ('anio', 'not_null', count(*) - count(anio)),
        ('nivel_geografico', 'accepted_values',
         count(DISTINCT nivel_geografico) FILTER (nivel_geografico NOT IN ('nacional', 'entidad', 'municipio', 'localidad', 'ageb', 'manzana')))
    ]) FROM stg_cp__datos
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
    SELECT 'stg_ce__estratos', unnest([
        ('id_estrato', 'unique', len([n FOR n IN map_values(histogram(id_estrato)) IF n > 1])),
        ('id_estrato', 'not_null', count(*) - count(id_estrato))
    ]) FROM stg_ce__estratos
    UNION ALL
    SELECT 'stg_ce__diccionarios', unnest([
        ('nombre_columna', 'not_null', count(*) - count(nombre_columna))
    ]) FROM stg_ce__diccionarios
    UNION ALL
    SELECT 'stg_cp__diccionarios', unnest([
        ('nombre_columna', 'not_null', count(*) - count(nombre_columna))
    ]) FROM stg_cp__diccionarios
    UNION ALL
    SELECT 'stg_dof__asignaciones', unnest([
        ('anio', 'not_null', count(*) - count(anio))
    ]) FROM stg_dof__asignaciones
) AS checked(model, outcome)

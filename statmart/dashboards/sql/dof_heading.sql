SELECT selection, least(states, 50) AS state_count, if(states >= 6, 'Nacional', coalesce(names, '')) AS caption
FROM (VALUES
    ('default', ['Jalisco']),
    ('five', ['Ciudad de México', 'Guanajuato', 'Jalisco', 'Nuevo León', 'Puebla']),
    ('empty', [])
) AS selections(selection, chosen),
LATERAL (
    SELECT count(*) AS states, string_agg(coalesce(nombre_entidad, ''), ', ' ORDER BY nombre_entidad) AS names
    FROM (SELECT DISTINCT nombre_entidad FROM fiscal_year_amounts)
    WHERE chosen = [] OR list_contains(chosen, nombre_entidad)
)

-- DuckDB counts edits in bytes. The aliases are ASCII, so any other code point is as good as one '?'.
SELECT entidad_normalizada, row_count, suggestion, cve_ent, distance
FROM (
    SELECT entidad_normalizada, count(*) AS row_count FROM stg_dof__asignaciones
    WHERE cve_ent IS NULL AND entidad_normalizada IS NOT NULL AND NOT es_total AND NOT es_consolidado
    GROUP BY ALL
)
LEFT JOIN LATERAL (
    SELECT nombre_normalizado AS suggestion, cve_ent,
           levenshtein(regexp_replace(entidad_normalizada, '[^[:ascii:]]', '?', 'g'), nombre_normalizado)::INT AS distance
    FROM alias_entidades
    WHERE distance <= 3
    ORDER BY distance, suggestion LIMIT 1
) ON true

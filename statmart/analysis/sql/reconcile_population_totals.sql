WITH areas AS (
    SELECT anio, pobtot, [cve_ent, cve_mun, cve_loc, cve_ageb, cve_mza][:depth] AS path, depth
    FROM stg_cp__datos
    JOIN (VALUES ('nacional', 0), ('entidad', 1), ('municipio', 2), ('localidad', 3), ('ageb', 4), ('manzana', 5))
        AS levels(nivel_geografico, depth) USING (nivel_geografico)
)
SELECT anio, ['nacional', 'entidad', 'municipio', 'localidad', 'ageb'][len(parent) + 1] AS nivel_geografico,
       parent[1] AS cve_ent, parent[2] AS cve_mun, parent[3] AS cve_loc, parent[4] AS cve_ageb,
       child_rows, child_sum, published, published - child_sum AS difference
FROM (
    SELECT anio, path[:depth - 1] AS parent, count(*) AS child_rows, sum(pobtot) AS child_sum
    FROM areas WHERE depth > 0 GROUP BY ALL
)
LEFT JOIN (SELECT anio AS own_year, path, sum(pobtot) AS published FROM areas GROUP BY ALL)
    ON own_year IS NOT DISTINCT FROM anio AND path IS NOT DISTINCT FROM parent

WITH bands AS (
    SELECT anio, cve_ent, codigo_sector, id_estrato, sum(ue) AS establishments, sum(h001a) AS employed,
           count(*) - count(h001a) AS withheld_rows,
           sum(a111a) FILTER (h001a IS NOT NULL) / nullif(sum(h001a) FILTER (a111a IS NOT NULL), 0) AS per_worker
    FROM fct_censo_economico WHERE nivel_geografico = 'municipio' AND nivel_scian = 'sector' GROUP BY ALL
), compared AS (
    SELECT *, sum(establishments) FILTER (id_estrato IS NOT NULL) OVER sector AS banded,
           sum(establishments) FILTER (id_estrato IS NULL) OVER sector AS all_sizes
    FROM bands WINDOW sector AS (PARTITION BY anio, cve_ent, codigo_sector)
)
SELECT anio, cve_ent, codigo_sector, id_estrato, descripcion, establishments, employed, withheld_rows,
       per_worker AS value_added_per_worker, establishments / nullif(banded, 0) AS establishment_share,
       banded / nullif(all_sizes, 0) AS coverage
FROM compared LEFT JOIN dim_estratos USING (id_estrato)
WHERE id_estrato IS NOT NULL

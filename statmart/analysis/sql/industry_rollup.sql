WITH RECURSIVE reach(class, code) AS (
    SELECT codigo, codigo FROM dim_scian
    UNION
    SELECT class, codigo_padre FROM reach JOIN dim_scian ON codigo = code
)
SELECT anio, cve_ent, codigo, nivel, count(DISTINCT codigo_actividad) AS class_count,
       sum(ue) AS ue_total, sum(h001a) AS h001a_total
FROM municipal_cells
JOIN reach ON class = codigo_actividad
JOIN dim_scian ON codigo = code
WHERE nivel_scian = 'clase'
GROUP BY ALL

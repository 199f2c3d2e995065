SELECT cell.*, codigo_padre, child_rows, child_sum, published, published - child_sum AS difference
FROM (
    SELECT struct_pack(anio, nivel_geografico, cve_ent, cve_mun, id_estrato) AS cell, codigo_padre,
           count(*) AS child_rows, sum(ue) AS child_sum
    FROM fct_censo_economico JOIN dim_scian ON codigo = codigo_actividad
    WHERE codigo_padre IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT struct_pack(anio, nivel_geografico, cve_ent, cve_mun, id_estrato) AS own_cell, codigo_actividad,
           sum(ue) AS published
    FROM fct_censo_economico
    GROUP BY ALL
) ON own_cell IS NOT DISTINCT FROM cell AND codigo_actividad = codigo_padre

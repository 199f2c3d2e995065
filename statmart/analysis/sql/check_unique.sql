SELECT anio, nivel_geografico, cve_ent, cve_mun, codigo_actividad, id_estrato, count(*) AS row_count
FROM fct_censo_economico
GROUP BY ALL
HAVING row_count > 1

SELECT cve_ent, cve_mun, codigo_actividad, ue_2019, ue_2024, h001a_2019, h001a_2024,
       (ue_2024 - ue_2019) / nullif(ue_2019, 0) AS ue_growth,
       (h001a_2024 - h001a_2019) / nullif(h001a_2019, 0) AS h001a_growth,
       CASE WHEN earlier.cve_ent IS NULL THEN 'new' WHEN later.cve_ent IS NULL THEN 'gone' ELSE 'both' END AS presence
FROM (
    SELECT cve_ent, cve_mun, codigo_actividad, sum(ue) AS ue_2019, sum(h001a) AS h001a_2019
    FROM municipal_cells WHERE anio = 2019 GROUP BY ALL
) AS earlier
FULL JOIN (
    SELECT cve_ent, cve_mun, codigo_actividad, sum(ue) AS ue_2024, sum(h001a) AS h001a_2024
    FROM municipal_cells WHERE anio = 2024 GROUP BY ALL
) AS later USING (cve_ent, cve_mun, codigo_actividad)

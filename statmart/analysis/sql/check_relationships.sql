SELECT *
FROM (
    SELECT 'ce_activity' AS relation, id_fuente, codigo_actividad AS missing_key
    FROM stg_ce__datos WHERE codigo_actividad NOT IN (SELECT codigo FROM dim_scian)
    UNION ALL SELECT 'ce_municipality', id_fuente, cve_ent || cve_mun
    FROM stg_ce__datos WHERE cve_ent || cve_mun NOT IN (SELECT cvegeo FROM dim_municipios)
    UNION ALL SELECT 'cp_municipality', id_fuente, cve_ent || cve_mun
    FROM stg_cp__datos
    WHERE cve_ent || cve_mun NOT IN (SELECT cvegeo FROM dim_municipios) AND nivel_geografico NOT IN ('nacional', 'entidad')
)
WHERE missing_key IS NOT NULL

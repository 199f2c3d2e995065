SELECT id_fuente, 'anio' AS column_name, cve_ent, cve_mun FROM stg_ce__datos WHERE anio IS NULL
UNION ALL SELECT id_fuente, 'nivel_geografico', cve_ent, cve_mun FROM stg_ce__datos WHERE nivel_geografico IS NULL
UNION ALL SELECT id_fuente, 'codigo_actividad', cve_ent, cve_mun FROM stg_ce__datos WHERE codigo_actividad IS NULL

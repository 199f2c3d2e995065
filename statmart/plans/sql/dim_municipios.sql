SELECT cvegeo, cve_ent, cve_mun, COLUMNS('^nombre_') FROM stg_ce__entidades_municipios

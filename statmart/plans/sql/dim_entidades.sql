SELECT cve_ent, nombre_entidad FROM dim_municipios GROUP BY ALL

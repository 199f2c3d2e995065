SELECT md5(array_to_string([
           coalesce(length(part) || ':' || part, '-')
           FOR part IN [anio::VARCHAR, nivel_geografico, cve_ent, cve_mun, codigo_actividad, id_estrato]
       ], '')) AS censo_economico_sk,
       anio, nivel_geografico, cve_ent, cve_mun, codigo_actividad, id_estrato, nivel AS nivel_scian, codigo_sector,
       if(depth >= 1, codigo[:3], NULL) AS codigo_subsector,
       if(depth >= 2, codigo[:4], NULL) AS codigo_rama,
       if(depth >= 3, codigo[:5], NULL) AS codigo_subrama,
       COLUMNS('^(ue|[a-z]\d{3}[a-z])$')
FROM stg_ce__datos
JOIN (SELECT *, list_position(['subsector', 'rama', 'subrama', 'clase'], nivel) AS depth FROM dim_scian)
    ON codigo = codigo_actividad

SELECT md5(array_to_string([coalesce(length(part) || ':' || part, '-') FOR part IN [anio::VARCHAR, cve_ent, cve_mun]], ''))
           AS censo_poblacion_mun_sk, *
FROM stg_cp__datos
WHERE nivel_geografico = 'municipio'

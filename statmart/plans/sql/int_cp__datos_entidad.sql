SELECT md5(array_to_string([coalesce(length(part) || ':' || part, '-') FOR part IN [anio::VARCHAR, cve_ent]], ''))
           AS censo_poblacion_ent_sk, *
FROM stg_cp__datos
WHERE nivel_geografico = 'entidad'

SELECT md5(array_to_string([
           coalesce(length(part) || ':' || part, '-')
           FOR part IN [anio::VARCHAR, ramo::VARCHAR, anexo::VARCHAR, fondo, cve_ent]
       ], '')) AS asignacion_sk, *
FROM stg_dof__asignaciones
WHERE es_total IS FALSE AND es_consolidado IS FALSE AND cve_ent IS NOT NULL

SELECT md5(array_to_string([
           coalesce(length(part) || ':' || part, '-')
           FOR part IN [anio::VARCHAR, nivel_geografico, cve_ent, cve_mun, codigo_actividad]
       ], '')) AS censo_economico_sk,
       anio, nivel_geografico, cve_ent, cve_mun, codigo_actividad, nivel_scian, codigo_sector, codigo_subsector,
       codigo_rama, ue, h001a, h000a, i000a, j000a, k000a, a111a, m000a, p000a, q000a
FROM int_ce__datos
WHERE id_estrato IS NULL

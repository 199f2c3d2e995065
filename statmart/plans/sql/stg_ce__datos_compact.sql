SELECT id_fuente, anio, cve_ent, cve_mun, codigo_actividad, nivel_geografico,
       ue, h001a, h000a, i000a, j000a, k000a, a111a, m000a, p000a, q000a
FROM stg_ce__datos
WHERE id_estrato IS NULL

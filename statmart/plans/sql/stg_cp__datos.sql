SELECT id AS id_fuente, anio,
       trim(entidad) AS cve_ent, trim(mun) AS cve_mun, trim(loc) AS cve_loc, trim(ageb) AS cve_ageb, trim(mza) AS cve_mza,
       trim(nom_ent) AS nombre_entidad, trim(nom_mun) AS nombre_municipio, trim(nom_loc) AS nombre_localidad,
       trim(cvegeo) AS cvegeo,
       CASE WHEN cve_ent = '00' THEN 'nacional'
            WHEN cve_mun = '000' AND cve_loc = '0000' THEN 'entidad'
            WHEN cve_loc = '0000' AND cve_ageb = '0000' AND cve_mza = '000' THEN 'municipio'
            WHEN cve_ageb = '0000' AND cve_mza = '000' THEN 'localidad'
            WHEN cve_mza = '000' THEN 'ageb'
            ELSE 'manzana'
       END AS nivel_geografico,
       * EXCLUDE (id, anio, entidad, mun, loc, ageb, mza, nom_ent, nom_mun, nom_loc, cvegeo)
FROM cp_datos

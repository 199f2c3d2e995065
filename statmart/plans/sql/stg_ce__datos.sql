SELECT id AS id_fuente, anio,
       nullif(trim(entidad), '') AS cve_ent,
       nullif(trim(municipio), '') AS cve_mun,
       nullif(trim(codigo), '') AS codigo_actividad,
       nullif(trim(COLUMNS(['id_estrato', 'sector', 'subsector', 'rama', 'subrama', 'clase', 'cvegeo'])), ''),
       CASE WHEN trim(entidad) = '' AND trim(municipio) = '' THEN 'nacional'
            WHEN trim(entidad) <> '' AND trim(municipio) = '' THEN 'entidad'
            WHEN trim(entidad) <> '' AND trim(municipio) <> '' THEN 'municipio'
       END AS nivel_geografico,
       * EXCLUDE (id, anio, entidad, municipio, codigo, id_estrato, sector, subsector, rama, subrama, clase, cvegeo)
FROM ce_datos

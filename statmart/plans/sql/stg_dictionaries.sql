SELECT * REPLACE (lower(nombre_columna) AS nombre_columna)
FROM (
    SELECT 'ce' AS census, anio, trim(COLUMNS(* EXCLUDE anio)) FROM ce_diccionarios_datos
    UNION ALL
    SELECT 'cp', anio, trim(COLUMNS(* EXCLUDE anio)) FROM cp_diccionarios_datos
)
WHERE NOT regexp_full_match(lower(nombre_columna), CASE census
    WHEN 'ce' THEN '(?s)e.*|municipio|codigo|id_estrato|sector|subsector|rama|subrama|clase|cvegeo|clave_municipio|anio_censal'
    ELSE 'entidad|nom_ent|mun|nom_mun|loc|nom_loc|ageb|mza|cvegeo'
END)

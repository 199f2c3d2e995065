-- Every non-null measure of the population census as a row of its own.
UNPIVOT (
    SELECT * EXCLUDE (cve_loc, cve_ageb, cve_mza, nombre_entidad, nombre_municipio, nombre_localidad, cvegeo)
    FROM stg_cp__datos
)
ON COLUMNS(* EXCLUDE (id_fuente, anio, cve_ent, cve_mun, nivel_geografico)) INTO NAME indicador VALUE valor

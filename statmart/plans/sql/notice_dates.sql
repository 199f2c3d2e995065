-- The publication date of each gazette line that has a real one in an accepted format.
SELECT id AS id_fuente, try_strptime(trim(fecha_publicacion), ['%Y-%m-%d', '%d/%m/%Y'])::DATE AS published_on
FROM dof_asignaciones
WHERE regexp_full_match(trim(fecha_publicacion), '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND year(published_on) > 0

SELECT id AS id_fuente, anio, ramo, anexo, trim(fondo) AS fondo, trim(entidad) AS entidad_original,
       entidad_normalizada, cve_ent,
       line.* EXCLUDE (id, anio, ramo, anexo, fondo, entidad, url_fuente, fecha_publicacion),
       trim(COLUMNS('url_fuente|fecha_publicacion'))
FROM dof_asignaciones AS line
LEFT JOIN normalized_names USING (entidad)
LEFT JOIN alias_entidades ON nombre_normalizado = entidad_normalizada

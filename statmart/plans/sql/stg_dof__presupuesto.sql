SELECT id AS id_fuente, anio, ramo, anexo, trim(fondo) AS fondo, trim(entidad) AS entidad_original,
       entidad_normalizada,
       MAP {'ciudad de mexico': '09', 'guanajuato': '11', 'jalisco': '14', 'nuevo leon': '19', 'puebla': '21'}
           [entidad_normalizada] AS cve_ent,
       line.* EXCLUDE (id, anio, ramo, anexo, fondo, entidad)
FROM dof_presupuesto AS line
LEFT JOIN normalized_names USING (entidad)

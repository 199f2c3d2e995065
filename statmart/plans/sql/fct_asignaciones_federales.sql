SELECT asignacion_sk, anio, cve_ent,
       * EXCLUDE (asignacion_sk, anio, cve_ent, id_fuente, entidad_original, entidad_normalizada,
                  es_total, es_consolidado, url_fuente, fecha_publicacion)
FROM int_dof__asignaciones

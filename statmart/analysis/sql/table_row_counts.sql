SELECT 'ce_datos' AS table_name, count(*) AS row_count FROM ce_datos
UNION ALL SELECT 'ce_catalogos_actividades', count(*) FROM ce_catalogos_actividades
UNION ALL SELECT 'ce_catalogos_entidades_municipios', count(*) FROM ce_catalogos_entidades_municipios
UNION ALL SELECT 'ce_catalogos_estratos', count(*) FROM ce_catalogos_estratos
UNION ALL SELECT 'ce_diccionarios_datos', count(*) FROM ce_diccionarios_datos
UNION ALL SELECT 'cp_datos', count(*) FROM cp_datos
UNION ALL SELECT 'cp_diccionarios_datos', count(*) FROM cp_diccionarios_datos
UNION ALL SELECT 'dof_asignaciones', count(*) FROM dof_asignaciones
UNION ALL SELECT 'dof_presupuesto', count(*) FROM dof_presupuesto

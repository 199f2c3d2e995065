SELECT 'anio' AS filter_name, anio::VARCHAR AS option_value FROM fct_dof_asignaciones_mensuales
UNION SELECT 'nombre_entidad', nombre_entidad FROM fct_dof_asignaciones_mensuales
UNION SELECT 'tipo_ramo', tipo_ramo FROM fct_dof_asignaciones_mensuales
UNION SELECT 'fondo', fondo FROM fct_dof_asignaciones_mensuales WHERE tipo_ramo = 'Aportaciones'
UNION SELECT 'mes_nombre', mes_nombre FROM fct_dof_asignaciones_mensuales

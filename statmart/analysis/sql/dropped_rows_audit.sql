SELECT 'ce_datos' AS table_name, id, if(trim(codigo) <> '', 'uncatalogued_activity', 'no_activity') AS reason,
       codigo AS raw_value
FROM ce_datos
WHERE id NOT IN (SELECT id_fuente FROM stg_ce__datos JOIN dim_scian ON codigo = codigo_actividad)
UNION ALL
SELECT 'dof_asignaciones', id,
       CASE WHEN es_total THEN 'total' WHEN es_consolidado THEN 'consolidated'
            WHEN es_total IS NULL OR es_consolidado IS NULL THEN 'null_flag' ELSE 'unresolved_state' END,
       entidad
FROM dof_asignaciones
WHERE id NOT IN (SELECT id_fuente FROM int_dof__asignaciones)

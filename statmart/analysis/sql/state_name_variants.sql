SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY entidad) AS ordinal, entidad, count(*) AS row_count
FROM (
    SELECT 'dof_asignaciones' AS table_name, entidad FROM dof_asignaciones
    UNION ALL SELECT 'dof_presupuesto', entidad FROM dof_presupuesto
)
GROUP BY table_name, entidad

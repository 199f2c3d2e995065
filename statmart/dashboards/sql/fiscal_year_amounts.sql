-- The default year, for all states.
SELECT * FROM fct_dof_asignaciones_mensuales WHERE anio = 2025

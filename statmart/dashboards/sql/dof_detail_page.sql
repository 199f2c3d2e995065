SELECT row_number() OVER (ORDER BY anio, mes_numero, nombre_entidad, tipo_ramo, fondo) AS ordinal, *
FROM (
    SELECT nombre_entidad, anio, tipo_ramo, fondo, mes_numero, mes_nombre, sum(monto) AS total
    FROM fct_dof_asignaciones_mensuales
    WHERE anio IN (2024, 2025) AND tipo_ramo IN ('Participaciones', 'Aportaciones') GROUP BY ALL
)
QUALIFY ordinal BETWEEN 101 AND 200

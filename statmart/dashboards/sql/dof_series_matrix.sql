SELECT nombre_entidad, anio, mes_numero,
       sum(monto) FILTER (tipo_ramo = 'Participaciones') AS participaciones,
       sum(monto) FILTER (tipo_ramo = 'Aportaciones') AS aportaciones,
       sum(monto) FILTER (tipo_ramo LIKE 'Provisiones%') AS provisiones,
       sum(monto) FILTER (tipo_ramo LIKE 'Otro%') AS otros,
       sum(monto) FILTER (tipo_ramo IS NULL) AS sin_tipo
FROM fct_dof_asignaciones_mensuales
GROUP BY ALL

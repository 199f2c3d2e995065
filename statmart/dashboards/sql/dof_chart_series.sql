WITH amounts AS (
    SELECT *, coalesce(anio::VARCHAR, 'sin dato') AS year, coalesce(tipo_ramo, 'sin dato') AS kind
    FROM fct_dof_asignaciones_mensuales
), filled(chart, axis_value, series, total) AS (
    SELECT 'dof_by_branch_type', tipo_ramo, year, sum(monto) FROM amounts GROUP BY ALL
    UNION ALL SELECT 'dof_monthly_series', mes_numero::VARCHAR, year || ' | ' || kind, sum(monto) FROM amounts GROUP BY ALL
    UNION ALL SELECT 'dof_by_state', nombre_entidad, kind, sum(monto) FROM amounts GROUP BY ALL
    UNION ALL SELECT 'dof_by_fund', fondo, kind, sum(monto) FROM amounts GROUP BY ALL
), grid AS (
    SELECT chart, axis_value, dense_rank() OVER (PARTITION BY chart ORDER BY series)::INT AS series_no, series
    FROM (SELECT DISTINCT chart, axis_value FROM filled) JOIN (SELECT DISTINCT chart, series FROM filled) USING (chart)
)
SELECT grid.*, total
FROM grid LEFT JOIN filled
  ON filled.chart = grid.chart AND filled.series = grid.series AND filled.axis_value IS NOT DISTINCT FROM grid.axis_value

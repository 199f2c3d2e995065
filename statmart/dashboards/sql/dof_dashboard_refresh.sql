-- `lead_key` and `month` sort ahead of the label's parts.
SELECT nombre_entidad, chart,
       row_number() OVER (PARTITION BY nombre_entidad, chart ORDER BY lead_key, month, parts) AS ordinal,
       array_to_string([coalesce(part, '') FOR part IN parts], ' | ') AS label, total
FROM (
    SELECT nombre_entidad, 'dof_by_branch_type', 50, [tipo_ramo, '2025'], sum(monto), -sum(monto), 0
    FROM fiscal_year_amounts GROUP BY ALL
    UNION ALL SELECT nombre_entidad, 'dof_by_state', 50, [nombre_entidad, tipo_ramo], sum(monto), -sum(monto), 0
    FROM fiscal_year_amounts GROUP BY ALL
    UNION ALL SELECT nombre_entidad, 'dof_by_fund', 50, [fondo, tipo_ramo], sum(monto), -sum(monto), 0
    FROM fiscal_year_amounts GROUP BY ALL
    UNION ALL SELECT nombre_entidad, 'dof_monthly_series', 200, [mes_numero::VARCHAR, '2025', tipo_ramo],
                     sum(monto), sum(monto), mes_numero
    FROM fiscal_year_amounts GROUP BY ALL
    UNION ALL SELECT nombre_entidad, 'dof_detail', 1000,
                     [nombre_entidad, '2025', tipo_ramo, fondo, mes_numero::VARCHAR, mes_nombre], sum(monto), 0, mes_numero
    FROM fiscal_year_amounts GROUP BY ALL
    UNION ALL SELECT DISTINCT nombre_entidad, 'dof_heading', 1, [nombre_entidad], NULL, 0, 0
    FROM fiscal_year_amounts
) AS charts(nombre_entidad, chart, cap, parts, total, lead_key, month)
WHERE nombre_entidad IS NOT NULL
QUALIFY ordinal <= cap

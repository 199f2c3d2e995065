-- `lead_key` and `month` sort ahead of the label's parts.
WITH picked AS (
    SELECT fondo FROM fiscal_year_amounts WHERE fondo IS NOT NULL GROUP BY fondo ORDER BY sum(monto) DESC, fondo LIMIT 3
), narrowed AS (
    SELECT * FROM fiscal_year_amounts WHERE fondo IN (SELECT fondo FROM picked) OR (SELECT count(*) FROM picked) = 0
), heading AS (
    SELECT if(count(*) >= 6, 'Nacional', string_agg(coalesce(nombre_entidad, ''), ', ' ORDER BY nombre_entidad)) AS caption
    FROM (SELECT DISTINCT nombre_entidad FROM narrowed)
)
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY lead_key, month, parts) AS ordinal,
       array_to_string([coalesce(part, '') FOR part IN parts], ' | ') AS label, total
FROM (
    SELECT 'dof_by_fund', 50, [fondo, tipo_ramo], sum(monto), -sum(monto), 0 FROM fiscal_year_amounts GROUP BY ALL
    UNION ALL SELECT 'dof_by_branch_type', 50, [tipo_ramo, '2025'], sum(monto), -sum(monto), 0 FROM narrowed GROUP BY ALL
    UNION ALL SELECT 'dof_by_state', 50, [nombre_entidad, tipo_ramo], sum(monto), -sum(monto), 0 FROM narrowed GROUP BY ALL
    UNION ALL SELECT 'dof_monthly_series', 200, [mes_numero::VARCHAR, '2025', tipo_ramo], sum(monto), sum(monto), mes_numero
    FROM narrowed GROUP BY ALL
    UNION ALL SELECT 'dof_detail', 1000, [nombre_entidad, '2025', tipo_ramo, fondo, mes_numero::VARCHAR, mes_nombre],
                     sum(monto), 0, mes_numero
    FROM narrowed GROUP BY ALL
    UNION ALL SELECT 'dof_heading', 1, [caption], NULL, 0, 0 FROM heading
) AS charts(chart, cap, parts, total, lead_key, month)
QUALIFY ordinal <= cap

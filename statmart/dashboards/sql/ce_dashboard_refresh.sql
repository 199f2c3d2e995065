SELECT nombre_entidad, chart, row_number() OVER (PARTITION BY nombre_entidad, chart ORDER BY total DESC, parts) AS ordinal,
       array_to_string([coalesce(part, '') FOR part IN parts], ' | ') AS label, total
FROM (
    SELECT nombre_entidad, 'ce_by_sector', 50, [descripcion_sector], sum(valor)
    FROM establishments_by_sector GROUP BY ALL
    UNION ALL SELECT nombre_entidad, 'ce_sector_summary', 1000, [nivel_scian, descripcion_sector, descripcion_corta], sum(valor)
    FROM establishments_by_sector GROUP BY ALL
    UNION ALL SELECT nombre_entidad, 'ce_activity_detail', 1000, [nivel_scian, descripcion_actividad, descripcion_corta], sum(valor)
    FROM establishments_by_sector GROUP BY ALL
    UNION ALL SELECT nombre_entidad, 'ce_by_municipality', 200, [nombre_municipio], sum(valor)
    FROM establishments_by_sector GROUP BY ALL
    UNION ALL SELECT nombre_entidad, 'ce_total', 1, NULL, sum(valor)
    FROM establishments_by_sector GROUP BY ALL
    UNION ALL SELECT DISTINCT nombre_entidad, 'ce_heading', 1, [nombre_entidad || ' -- ' || descripcion_corta], NULL
    FROM establishments_by_sector
) AS charts(nombre_entidad, chart, cap, parts, total)
WHERE nombre_entidad IS NOT NULL
QUALIFY ordinal <= cap

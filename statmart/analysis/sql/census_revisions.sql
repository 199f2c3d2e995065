SELECT anio, nivel_geografico, cve_ent, cve_mun, codigo_actividad, id_estrato,
       min(id_fuente) AS first_id, max(id_fuente) AS last_id, indicador,
       first(valor ORDER BY id_fuente) AS old_value, last(valor ORDER BY id_fuente) AS new_value
FROM stg_ce__datos UNPIVOT INCLUDE NULLS (valor FOR indicador IN (COLUMNS('^(ue|[a-z]\d{3}[a-z])$')))
WHERE anio IS NOT NULL AND nivel_geografico IS NOT NULL
  AND id_fuente IN (SELECT id FROM ce_datos WHERE codigo IS NOT NULL)
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value

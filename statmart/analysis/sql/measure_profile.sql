SELECT table_name, anio, indicador, count(valor) AS filled_count, count(*) - count(valor) AS null_count,
       count(*) FILTER (valor = 0) AS zero_count, min(valor) AS min_value, max(valor) AS max_value
FROM (
    SELECT 'ce_datos' AS table_name, anio, indicador, valor
    FROM ce_datos UNPIVOT INCLUDE NULLS (valor FOR indicador IN (COLUMNS('^(ue|[a-z]\d{3}[a-z])$')))
    UNION ALL
    SELECT 'cp_datos', anio, indicador, valor
    FROM cp_datos UNPIVOT INCLUDE NULLS (
        valor FOR indicador IN (COLUMNS(* EXCLUDE (id, anio, entidad, mun, loc, ageb, mza, nom_ent, nom_mun, nom_loc, cvegeo)))
    )
)
GROUP BY ALL

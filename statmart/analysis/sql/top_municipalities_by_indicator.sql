SELECT anio, cve_ent, indicador,
       row_number() OVER (PARTITION BY anio, cve_ent, indicador ORDER BY valor DESC, cve_mun) AS ordinal,
       cve_mun, nombre_municipio, valor
FROM (
    SELECT anio, cve_ent, indicador, cve_mun, nombre_municipio, max(valor) AS valor
    FROM fct_censo_poblacion_municipio GROUP BY ALL
)
QUALIFY ordinal <= 5

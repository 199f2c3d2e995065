SELECT anio, codigo_sector, indicador, sum(valor) AS total, avg(valor) AS mean_value, min(valor) AS min_value,
       max(valor) AS max_value, count(valor) AS value_count, count(DISTINCT nombre_municipio) AS municipality_names
FROM ce_switchboard
WHERE nivel_geografico = 'municipio' AND nivel_scian = '1. Sector'
GROUP BY ALL

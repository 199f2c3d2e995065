SELECT nivel_scian, descripcion_actividad, descripcion_corta, sum(valor) AS total
FROM municipal_results
WHERE descripcion_actividad ILIKE '%ción de%' OR descripcion_corta ILIKE '%ción de%'
GROUP BY ALL

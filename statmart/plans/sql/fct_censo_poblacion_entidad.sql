SELECT anio, cve_ent, nombre_entidad, indicador, descripcion, valor
FROM population_values
LEFT JOIN dim_entidades USING (cve_ent)
LEFT JOIN dim_cp_indicadores ON nombre_columna = indicador
WHERE nivel_geografico = 'entidad'

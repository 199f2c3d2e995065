SELECT anio, cve_ent, nombre_entidad, cve_mun,
       (SELECT nombre_municipio FROM dim_municipios WHERE cvegeo = cvegeo_municipio) AS nombre_municipio,
       cvegeo_municipio, indicador,
       (SELECT descripcion FROM dim_cp_indicadores WHERE nombre_columna = indicador) AS descripcion,
       valor
FROM (SELECT *, cve_ent || cve_mun AS cvegeo_municipio FROM population_values WHERE nivel_geografico = 'municipio')
LEFT JOIN dim_entidades USING (cve_ent)

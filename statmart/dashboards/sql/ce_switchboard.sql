SELECT anio, nivel_geografico, cve_ent, nombre_entidad, cve_mun, nombre_municipio, codigo_actividad,
       activity.descripcion AS descripcion_actividad,
       ['1. Sector', '2. Subsector', '3. Rama', '4. Subrama', '5. Clase']
           [list_position(['sector', 'subsector', 'rama', 'subrama', 'clase'], nivel)] AS nivel_scian,
       activity.codigo_sector, descripcion_sector, descripcion_corta, unidad AS unidad_indicador, indicador, valor
FROM (UNPIVOT fct_censo_economico ON COLUMNS('^(ue|[a-z]\d{3}[a-z])$') INTO NAME indicador VALUE valor)
JOIN dim_scian AS activity ON codigo = codigo_actividad
LEFT JOIN dim_entidades USING (cve_ent)
LEFT JOIN (SELECT cvegeo, nombre_municipio FROM dim_municipios) ON cvegeo = cve_ent || cve_mun
LEFT JOIN dim_ce_indicadores ON nombre_columna = indicador

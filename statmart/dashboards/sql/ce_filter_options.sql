SELECT 'anio' AS filter_name, anio::VARCHAR AS option_value FROM ce_switchboard
UNION SELECT 'nivel_geografico', nivel_geografico FROM ce_switchboard
UNION SELECT 'nombre_entidad', nombre_entidad FROM ce_switchboard WHERE nivel_geografico = 'municipio'
UNION SELECT 'descripcion_corta', descripcion_corta FROM ce_switchboard
UNION SELECT 'nivel_scian', nivel_scian FROM ce_switchboard
UNION SELECT 'nombre_municipio', nombre_municipio FROM ce_switchboard WHERE nombre_entidad = 'Jalisco'
UNION SELECT 'descripcion_sector', descripcion_sector FROM ce_switchboard

SELECT trim(COLUMNS(*)) FROM ce_catalogos_entidades_municipios

SELECT trim(COLUMNS(*)) FROM ce_catalogos_estratos

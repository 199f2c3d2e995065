SELECT * EXCLUDE census FROM stg_dictionaries WHERE census = 'ce'

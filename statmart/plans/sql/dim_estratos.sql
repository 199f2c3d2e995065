SELECT * FROM stg_ce__estratos

SELECT * FROM int_ce__datos_compact

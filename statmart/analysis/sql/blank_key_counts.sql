SELECT entidad, municipio, count(*) AS row_count FROM ce_datos WHERE regexp_full_match(entidad, ' {0,2}') GROUP BY ALL

SELECT column_name, raw_value, length(raw_value)::INT AS char_count, count(*) AS row_count
FROM (UNPIVOT (SELECT entidad, municipio, codigo FROM ce_datos) ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
WHERE length(trim(raw_value)) < length(raw_value)
GROUP BY ALL

SELECT unnest(names) AS mes_nombre, generate_subscripts(names, 1)::INT AS mes_numero
FROM (SELECT string_split('enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre', ' ') AS names)

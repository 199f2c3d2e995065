SELECT sum(valor) AS total FROM establishments_by_sector WHERE nombre_entidad = 'Jalisco'

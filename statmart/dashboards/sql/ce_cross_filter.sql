SELECT row_number() OVER (ORDER BY total DESC, nombre_municipio) AS ordinal, *
FROM (
    SELECT nombre_municipio, sum(valor) AS total FROM establishments_by_sector
    WHERE nombre_entidad = 'Jalisco' AND descripcion_sector IN (
        SELECT descripcion_sector FROM ce_by_sector WHERE descripcion_sector IS NOT NULL ORDER BY ordinal LIMIT 3
    )
    GROUP BY ALL
)
QUALIFY ordinal <= 200

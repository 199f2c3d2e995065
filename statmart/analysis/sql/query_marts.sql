SELECT *, valor / nullif(state_value, 0) AS share
FROM (
    SELECT cve_ent, cve_mun, nombre_municipio, valor,
           (SELECT max(valor) FROM fct_censo_poblacion_entidad AS state
            WHERE state.cve_ent = town.cve_ent AND state.anio = 2020 AND state.indicador = 'pobtot') AS state_value
    FROM fct_censo_poblacion_municipio AS town
    WHERE anio = 2020 AND indicador = 'pobtot'
)

SELECT *, 1000 * establishments / nullif(population, 0) AS establishments_per_1000
FROM (SELECT cvegeo, nombre_entidad, nombre_municipio FROM dim_municipios) AS place,
LATERAL (
    SELECT sum(ue) AS establishments, sum(h001a) AS employed, sum(a111a) AS value_added FROM municipal_cells
    WHERE cve_ent || cve_mun = place.cvegeo AND anio = 2024 AND nivel_scian = 'sector'
),
LATERAL (
    SELECT max(pobtot) AS population FROM int_cp__datos_municipio WHERE cve_ent || cve_mun = place.cvegeo AND anio = 2020
)

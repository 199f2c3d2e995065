SELECT *, establishments / sum(establishments) OVER (PARTITION BY anio, cve_ent, cve_mun) AS local_share,
       local_share / (sum(establishments) OVER (PARTITION BY anio, codigo_sector) / sum(establishments) OVER (PARTITION BY anio))
           AS location_quotient
FROM (
    SELECT anio, cve_ent, cve_mun, codigo_sector, sum(ue) AS establishments FROM municipal_cells
    WHERE anio IS NOT NULL AND ue > 0 AND nivel_scian = 'sector' GROUP BY ALL
)

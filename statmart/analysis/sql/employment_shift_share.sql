WITH listed AS (
    SELECT cve_ent, cve_mun, codigo_sector, anio, sum(h001a) AS jobs
    FROM municipal_cells WHERE nivel_scian = 'sector' AND anio IN (2019, 2024) GROUP BY ALL
), compared AS (
    SELECT cve_ent, cve_mun, codigo_sector, bool_or(jobs IS NULL) AS withheld,
           if(withheld, 0, coalesce(sum(jobs) FILTER (anio = 2019), 0)) AS earlier,
           if(withheld, 0, coalesce(sum(jobs) FILTER (anio = 2024), 0)) AS later
    FROM listed GROUP BY cve_ent, cve_mun, codigo_sector
), rated AS (
    SELECT *, coalesce(sum(later - earlier) OVER () / nullif(sum(earlier) OVER (), 0), 0) AS national_rate,
           coalesce(sum(later - earlier) OVER sector / nullif(sum(earlier) OVER sector, 0), 0) AS sector_rate
    FROM compared
    WINDOW sector AS (PARTITION BY codigo_sector)
)
SELECT cve_ent, cve_mun, sum(earlier) AS jobs_before, sum(later) AS jobs_after,
       sum(earlier * national_rate) AS national_effect,
       sum(earlier * (sector_rate - national_rate)) AS mix_effect,
       sum(later - earlier - earlier * sector_rate) AS local_effect,
       count(*) FILTER (withheld) AS withheld_sectors
FROM rated
GROUP BY ALL

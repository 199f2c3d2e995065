WITH present AS (
    SELECT *, count(*) OVER (PARTITION BY anio, code) AS reach,
           count(DISTINCT (cve_ent, cve_mun)) OVER (PARTITION BY anio) AS places
    FROM (
        SELECT DISTINCT anio, cve_ent, cve_mun, codigo_actividad AS code FROM fct_censo_economico
        WHERE anio IS NOT NULL AND nivel_geografico = 'municipio' AND nivel_scian = 'clase' AND ue > 0
    )
)
SELECT anio, a.code AS codigo_a, b.code AS codigo_b, a.reach AS municipalities_a, b.reach AS municipalities_b,
       count(*) AS shared, count(*) / greatest(a.reach, b.reach) AS proximity,
       count(*) * a.places / (a.reach * b.reach) AS lift
FROM present AS a JOIN present AS b USING (anio, cve_ent, cve_mun)
WHERE a.code < b.code
GROUP BY anio, a.code, b.code, a.reach, b.reach, a.places

SELECT anio, ramo, anexo, fondo, cve_ent, count(*) AS line_count,
       first(anual ORDER BY published_on NULLS LAST, id_fuente) AS first_amount,
       last(anual ORDER BY published_on NULLS FIRST, id_fuente) AS current_amount,
       sum(anual) - coalesce(current_amount, 0) AS excess
FROM int_dof__asignaciones
LEFT JOIN notice_dates USING (id_fuente)
GROUP BY anio, ramo, anexo, fondo, cve_ent
HAVING line_count > 1

SELECT ramo, anexo, trim(fondo) AS fondo, count(*) AS line_count, count(*) - count(published_on) AS undated_lines,
       max(published_on) AS newest_date, (max(max(published_on)) OVER () - max(published_on))::INT AS days_behind
FROM dof_asignaciones
LEFT JOIN notice_dates ON id_fuente = id
GROUP BY 1, 2, 3

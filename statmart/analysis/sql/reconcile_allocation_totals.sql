SELECT anio, ramo, anexo, fondo,
       sum(anual) FILTER (es_total) AS printed_total,
       count(cve_ent) FILTER (plain) AS accepted_lines,
       count(DISTINCT cve_ent) FILTER (plain) AS accepted_states,
       sum(anual) FILTER (plain AND cve_ent IS NOT NULL) AS accepted_total,
       sum(months) FILTER (plain AND cve_ent IS NOT NULL) AS monthly_total,
       sum(anual) FILTER (plain AND cve_ent IS NULL) AS unresolved_total,
       printed_total - accepted_total AS difference
FROM (
    SELECT *, NOT (es_total OR es_consolidado) AS plain,
           list_sum([enero, febrero, marzo, abril, mayo, junio, julio, agosto, septiembre, octubre, noviembre, diciembre]) AS months
    FROM stg_dof__asignaciones
)
GROUP BY anio, ramo, anexo, fondo

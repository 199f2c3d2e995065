SELECT DISTINCT ON (anio, ramo, anexo, fondo, cve_ent) anio, ramo, anexo, fondo, cve_ent, id_fuente, published_on, anual,
       enero, febrero, marzo, abril, mayo, junio, julio, agosto, septiembre, octubre, noviembre, diciembre
FROM int_dof__asignaciones
LEFT JOIN notice_dates USING (id_fuente)
ORDER BY published_on DESC NULLS LAST, id_fuente DESC

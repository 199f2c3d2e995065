SELECT anio, cve_ent, nombre_entidad, ramo, anexo, fondo, tipo_ramo, mes_nombre, mes_numero, monto
FROM (
    UNPIVOT fct_asignaciones_federales
    ON COLUMNS(* EXCLUDE (asignacion_sk, anio, cve_ent, ramo, anexo, fondo, anual)) INTO NAME mes_nombre VALUE monto
)
JOIN calendar_months USING (mes_nombre)
LEFT JOIN dim_entidades USING (cve_ent)
LEFT JOIN dim_fondos_federales USING (ramo, anexo, fondo)

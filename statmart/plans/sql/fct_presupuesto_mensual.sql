SELECT anio, cve_ent, nombre_entidad, ramo, anexo, fondo, mes_nombre, mes_numero, monto
FROM (
    UNPIVOT (
        SELECT * EXCLUDE (presupuesto_sk, entidad_original, entidad_normalizada, es_total, es_consolidado, anual)
        FROM int_dof__presupuesto
    )
    ON COLUMNS(* EXCLUDE (id_fuente, anio, cve_ent, ramo, anexo, fondo)) INTO NAME mes_nombre VALUE monto
)
JOIN calendar_months USING (mes_nombre)
LEFT JOIN dim_entidades USING (cve_ent)

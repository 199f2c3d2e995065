SELECT id, entidad, es_total, es_consolidado FROM dof_presupuesto WHERE regexp_matches(entidad, '[*]|Consolidado|^TOTAL$')

(
    SELECT anio + 1 AS anio, ramo, anexo, fondo, cve_ent FROM int_dof__asignaciones AS earlier
    WHERE EXISTS (
        SELECT 1 FROM int_dof__asignaciones AS later
        WHERE later.anio = earlier.anio + 1
          AND (later.ramo, later.anexo, later.fondo) IS NOT DISTINCT FROM (earlier.ramo, earlier.anexo, earlier.fondo)
    )
)
EXCEPT
SELECT anio, ramo, anexo, fondo, cve_ent FROM int_dof__asignaciones

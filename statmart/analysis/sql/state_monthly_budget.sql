SELECT row_number() OVER (ORDER BY fondo, mes_numero, monto) AS ordinal, fondo, mes_nombre, mes_numero, monto
FROM fct_presupuesto_mensual
WHERE nombre_entidad = 'Jalisco' AND anio = 2024
QUALIFY ordinal <= 15

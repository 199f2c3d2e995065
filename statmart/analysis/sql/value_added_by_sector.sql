SELECT row_number() OVER (ORDER BY valor_agregado_total DESC, codigo_actividad) AS ordinal, *
FROM (
    SELECT codigo_actividad, descripcion, nivel_scian, sum(a111a) AS valor_agregado_total
    FROM fct_censo_economico_compact JOIN dim_actividades_economicas ON codigo = codigo_actividad
    WHERE (anio, nivel_geografico, nivel_scian) = (2024, 'nacional', 'sector')
    GROUP BY ALL
)

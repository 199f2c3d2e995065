SELECT *, count(*) AS row_count
FROM (
    SELECT 'fct_censo_economico' AS model, 'nivel_geografico' AS column_name, nivel_geografico AS bad_value
    FROM fct_censo_economico WHERE nivel_geografico NOT IN ('nacional', 'entidad', 'municipio')
    UNION ALL SELECT 'fct_censo_economico', 'nivel_scian', nivel_scian
    FROM fct_censo_economico WHERE nivel_scian NOT IN ('sector', 'subsector', 'rama', 'subrama', 'clase')
    UNION ALL SELECT 'dim_scian', 'nivel', nivel
    FROM dim_scian WHERE nivel NOT IN ('sector', 'subsector', 'rama', 'subrama', 'clase')
)
GROUP BY ALL

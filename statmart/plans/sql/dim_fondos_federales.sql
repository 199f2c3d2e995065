SELECT ramo, anexo, fondo,
       coalesce(MAP {28: 'Participaciones', 33: 'Aportaciones', 23: 'Provisiones salariales y económicas'}[ramo],
                format('Otro (ramo {})', ramo)) AS tipo_ramo
FROM fct_asignaciones_federales
WHERE ramo IS NOT NULL
GROUP BY ALL

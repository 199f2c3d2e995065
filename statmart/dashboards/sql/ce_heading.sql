SELECT count(*) AS pair_count,
       concat(min(nombre_entidad), ' -- ', string_agg(coalesce(descripcion_corta, ''), ', ' ORDER BY descripcion_corta))
           AS caption
FROM (
    SELECT DISTINCT nombre_entidad, descripcion_corta FROM municipal_results
    WHERE nombre_entidad = 'Jalisco' AND nivel_scian = '1. Sector'
    ORDER BY ALL LIMIT 50
)

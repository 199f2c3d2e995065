SELECT codigo, descripcion, nivel,
       MAP {'subsector': root, 'rama': codigo[:3]}[nivel] AS codigo_padre,
       root AS codigo_sector,
       (SELECT top.descripcion FROM stg_ce__actividades AS top
        WHERE top.codigo = root AND lower(top.clasificador) = 'sector') AS descripcion_sector
FROM (
    SELECT *, lower(clasificador) AS nivel, if(codigo GLOB '3[123]*', '31-33', codigo[:2]) AS root
    FROM stg_ce__actividades
)

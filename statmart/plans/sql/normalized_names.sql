-- Every printed state name with its normalised form. Only the first occurrence of each accented letter is respelt.
WITH printed AS (SELECT entidad FROM dof_asignaciones UNION SELECT entidad FROM dof_presupuesto),
     spaced AS (SELECT entidad, lower(regexp_replace(trim(entidad), '[ \t\n\f\r]+', ' ', 'g')) AS name FROM printed)
SELECT entidad,
       name.regexp_replace('^[*]+ ?', '')
           .regexp_replace('á', 'a')
           .regexp_replace('é', 'e')
           .regexp_replace('í', 'i')
           .regexp_replace('ó', 'o')
           .regexp_replace('ú', 'u')
           .regexp_replace('ü', 'u')
           .regexp_replace('ñ', 'ni') AS entidad_normalizada
FROM spaced
WHERE entidad IS NOT NULL

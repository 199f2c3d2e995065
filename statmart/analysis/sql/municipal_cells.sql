-- Municipal rows of the economic fact for all firm sizes together.
SELECT * FROM fct_censo_economico WHERE nivel_geografico = 'municipio' AND id_estrato IS NULL

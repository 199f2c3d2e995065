-- The rows that every economic chart starts from.
SELECT * FROM ce_switchboard WHERE anio = 2024 AND nivel_geografico = 'municipio'

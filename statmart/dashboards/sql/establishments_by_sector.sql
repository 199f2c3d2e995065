-- The default indicator and industry level, for all states.
SELECT * FROM municipal_results WHERE descripcion_corta = 'Clave de la unidad económica' AND nivel_scian = '1. Sector'

"""Star schema models, implemented as pure functions of DataFrames.

Column names are in Spanish to match the source publications: ``anio`` year, ``cve_`` code, ``entidad`` state,
``nivel`` level, ``estrato`` firm-size band, ``ramo`` budget branch, ``anexo`` annex, ``fondo`` fund.
"""

"""Explicit schemas for all raw tables. Schema inference is avoided because it would turn code '09' into 9."""

from __future__ import annotations

from collections.abc import Iterable

from statmart.sources.measures import ECONOMIC_MEASURES, MONTHS, POPULATION_MEASURES


def _typed_columns(names: Iterable[str], data_type: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


def _string_columns(names: str) -> dict[str, str]:
    return _typed_columns(names.split(), "string")


_BASE_COLUMNS = {"id": "bigint", "anio": "int"}

_DICTIONARY_COLUMNS = {
    "anio": "int",
    **_string_columns("nombre_columna descripcion tipo_dato longitud codigos_validos"),
}

_GAZETTE_COLUMNS = {
    **_BASE_COLUMNS,
    **_typed_columns(["ramo", "anexo"], "int"),
    **_string_columns("fondo entidad"),
    **_typed_columns(["es_total", "es_consolidado"], "boolean"),
    **_typed_columns(["anual", *MONTHS], "double"),
}

RAW_COLUMNS = {
    "ce_datos": {
        **_BASE_COLUMNS,
        **_string_columns(
            "entidad municipio codigo id_estrato sector subsector rama subrama clase cvegeo"
        ),
        **_typed_columns(ECONOMIC_MEASURES, "double"),
    },
    "ce_catalogos_actividades": _string_columns("codigo descripcion clasificador"),
    "ce_catalogos_entidades_municipios": _string_columns(
        "cvegeo cve_ent nombre_entidad cve_mun nombre_municipio"
    ),
    "ce_catalogos_estratos": _string_columns("id_estrato descripcion"),
    "ce_diccionarios_datos": _DICTIONARY_COLUMNS,
    "cp_datos": {
        **_BASE_COLUMNS,
        **_string_columns("entidad mun loc ageb mza nom_ent nom_mun nom_loc cvegeo"),
        **_typed_columns(POPULATION_MEASURES, "double"),
    },
    "cp_diccionarios_datos": _DICTIONARY_COLUMNS,
    "dof_asignaciones": {
        **_GAZETTE_COLUMNS,
        **_string_columns("url_fuente fecha_publicacion"),
    },
    "dof_presupuesto": _GAZETTE_COLUMNS,
    "alias_entidades": _string_columns("nombre_normalizado cve_ent"),
    "indicadores_clave": {"nombre_columna": "string", "es_clave": "boolean"},
}

# Seed tables are maintained manually by the data team; all other tables come from a publisher.
SEED_TABLES = ("alias_entidades", "indicadores_clave")
PUBLISHED_TABLES = tuple(table for table in RAW_COLUMNS if table not in SEED_TABLES)


def raw_schema(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in RAW_COLUMNS[table].items()
    )

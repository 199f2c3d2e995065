"""Raw test data and row builders. All names, codes and figures are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from statmart.sources.schemas import RAW_COLUMNS

UNITS_LABEL = "Clave de la unidad económica"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}


def raw_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema. IDs default to the row number; other missing fields are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in RAW_COLUMNS[table].items()
        }
    )
    return pa.Table.from_pylist(
        [{"id": row_number, **row} for row_number, row in enumerate(rows, 1)], schema
    )


def write_source(source_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in RAW_COLUMNS:
        pq.write_table(
            raw_table(table, tables.get(table, [])), source_dir / f"{table}.parquet"
        )
    return str(source_dir)


def read_source(source_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        for table in RAW_COLUMNS
    }


def economic_row(
    state="14", municipality="001", code="46", band="", year=2024, **measures
) -> dict:
    """Build an economic census row."""
    return {
        "anio": year,
        "entidad": state,
        "municipio": municipality,
        "codigo": code,
        "id_estrato": band,
        **measures,
    }


def population_row(*codes, year=2020, **measures) -> dict:
    """Build a population census row. Omitted geographic codes default to zeros, which denote a total."""
    padded_codes = [*codes, *["00", "000", "0000", "0000", "000"][len(codes) :]]
    return {
        "anio": year,
        **dict(zip(["entidad", "mun", "loc", "ageb", "mza"], padded_codes)),
        **measures,
    }


def line(state="Jalisco", year=2025, date="2025-01-15", **fields) -> dict:
    """Build a DOF (official gazette) allocation row."""
    fund_defaults = {
        "ramo": 28,
        "anexo": 1,
        "fondo": "Fondo Uno",
        "es_total": False,
        "es_consolidado": False,
    }
    return {
        "anio": year,
        "entidad": state,
        "fecha_publicacion": date,
        **fund_defaults,
        **fields,
    }


def municipality_row(state, municipality, state_name, municipality_name) -> dict:
    codes = {"cvegeo": state + municipality, "cve_ent": state, "cve_mun": municipality}
    return {
        **codes,
        "nombre_entidad": state_name,
        "nombre_municipio": municipality_name,
    }


def activity_row(code, level, description="Actividad") -> dict:
    return {"codigo": code, "clasificador": level, "descripcion": description}


def dictionary_row(column_name, text, year=2024, **fields) -> dict:
    """Build a data dictionary row."""
    return {"anio": year, "nombre_columna": column_name, "descripcion": text, **fields}


ALIASES = [
    {"nombre_normalizado": "jalisco", "cve_ent": "14"},
    {"nombre_normalizado": "nuevo leon", "cve_ent": "19"},
]

# A small source dataset that passes all data quality checks.
CLEAN_TABLES = {
    "alias_entidades": ALIASES,
    "ce_catalogos_entidades_municipios": [
        municipality_row("14", "001", "Jalisco", "Villa Alta"),
        municipality_row("14", "002", "Jalisco", "Villa Baja"),
        municipality_row("19", "001", "Nuevo León", "Puerto Seco"),
    ],
    "ce_catalogos_actividades": [
        activity_row("31-33", "Sector", "Talleres"),
        activity_row("46", "Sector", "Tiendas"),
        activity_row("461", "Subsector", "Tiendas de abarrotes"),
        activity_row("4611", "Rama", "Tiendas de granos"),
    ],
    "ce_catalogos_estratos": [
        {"id_estrato": " ", "descripcion": "Todos"},
        {"id_estrato": "1", "descripcion": "Micro"},
    ],
    "ce_diccionarios_datos": [
        dictionary_row("UE", f"{UNITS_LABEL} (número)"),
        dictionary_row("H001A", "Personal (personas): nota"),
    ],
    "cp_diccionarios_datos": [
        dictionary_row("POBTOT", "Habitantes", 2020),
        dictionary_row("VIVTOT", "Viviendas", 2020),
    ],
    "indicadores_clave": [{"nombre_columna": "ue", "es_clave": True}],
    "ce_datos": [
        economic_row("", "", ue=100.0),
        economic_row("14", "", ue=30.0, h001a=90.0),
        economic_row("14", "001", ue=10.0, h001a=40.0),
        economic_row("14", "001", band="1", ue=4.0),
        economic_row("14", "001", "4611", ue=3.0),
        economic_row("14", "002", ue=20.0, h001a=50.0),
        economic_row("14", "002", "31-33", ue=5.0),
        economic_row("19", "001", ue=7.0),
        economic_row("14", "001", year=2019, ue=8.0),
    ],
    "cp_datos": [
        population_row(pobtot=1000.0),
        population_row("14", pobtot=400.0, vivtot=100.0),
        population_row("14", "001", pobtot=100.0, vivtot=0.0),
        population_row("14", "002", pobtot=300.0),
        population_row("14", "001", "0001", "0010", "001", pobtot=9.0),
    ],
    "dof_asignaciones": [
        line(anual=30.0, enero=10.0, febrero=20.0),
        line(ramo=33, fondo="Fondo Dos", anual=5.0, enero=5.0),
        line("* NUEVO  LEÓN", anual=7.0, marzo=7.0),
        line("TOTAL", es_total=True, anual=37.0),
    ],
    "dof_presupuesto": [line(year=2024, enero=1.0, febrero=0.0)],
}

_LONG_DESCRIPTION = "Descripción muy larga " * 600

# Deliberately malformed synthetic rows covering every data quality issue the raw tables may contain.
EDGE_CASE_TABLES = {
    "ce_catalogos_entidades_municipios": [
        municipality_row("14", "901", "JALISCO", None),
        municipality_row("14", "902", "Jalisco", ""),
        municipality_row("1", "4903", "Jalisco", "Clave ambigua"),
    ],
    "ce_catalogos_actividades": [
        activity_row("07", "Sector", None),
        activity_row("071", "Rama", "Su propio padre"),
        activity_row("0711", "Rama", "Bajo un ciclo"),
        activity_row("07111", "Subrama", "Elaboración de '${nada}' \\ 100%"),
        activity_row("071111", " CLASE ", _LONG_DESCRIPTION),
        activity_row("072111", "Clase", "Sin padre"),
        activity_row("0", "Clase", "Más corta que su nivel"),
        activity_row("073", "", "Nivel en blanco"),
        activity_row("074", "../" + _LONG_DESCRIPTION, "Nivel que no cabe en una ruta"),
    ],
    "ce_diccionarios_datos": [
        dictionary_row("A131A", f"{UNITS_LABEL}: rótulo compartido", 2030),
        dictionary_row("a121a", "(sólo unidad)", 2030),
        dictionary_row("a211a", None, 2030),
        dictionary_row("a221a", "Rótulo d'un \\ ${spark.app.name} () ( ) (x", 2030),
        dictionary_row("", "Sin nombre", None),
        dictionary_row("ue\n", "Con salto de línea"),
    ],
    "cp_diccionarios_datos": [
        dictionary_row("edad", None, 2010),
        dictionary_row("edad", None, 2020),
        dictionary_row("EDAD", "", 2030),
    ],
    "indicadores_clave": [
        {"nombre_columna": "ue", "es_clave": True},
        {"nombre_columna": None, "es_clave": True},
    ],
    "ce_datos": [
        *(
            economic_row("14", "901", code, ue=2.0, h001a=3.5)
            for code in ["07", "071111", "072111", "0", "073", "074"]
        ),
        *(
            economic_row("14", "902", "07", ue=ue, a121a=-1.0, a211a=0.0, a221a=1.0)
            for ue in [0.0, -4.0, None]
        ),
        economic_row("14", "903", ue=6.0),
        economic_row("1", "4903", ue=5.0),
        economic_row("77", "001", "071111", year=None, ue=1.0),
        economic_row("14", "902", year=2019, code="07", ue=0.0),
        economic_row("14", "999", year=1999),
        economic_row("", "", "07"),
        economic_row(None, "", ue=1.0),
        economic_row("14\t", "\N{NO-BREAK SPACE}", ue=1.0),
        {},
    ],
    "cp_datos": [
        population_row(None, pobtot=5.0),
        population_row("14", year=None, pobtot=6.0),
        population_row("14", year=2025, pobtot=0.0),
        population_row("19", year=2024, vivtot=1.0),
        population_row("14", None, pobtot=9e9),
        population_row(None, "001", pobtot=8.0),
        population_row("77", pobtot=0.0),
        population_row("77", "001", pobtot=3.0),
        population_row("14", "901", "0001", None, "000", pobtot=1.0),
        {},
    ],
    "dof_asignaciones": [
        line(fondo="a-b", anexo=None, enero=1.0),
        line(fondo="", ramo=-7, enero=-1.5),
        line(fondo=None, ramo=None, year=None, enero=2.0),
        line(fondo=_LONG_DESCRIPTION, date="31/12/9999", anual=0.0, enero=0.0),
        line(fondo=_LONG_DESCRIPTION, date="9999-12-31", anual=-0.0),
        *(
            line(date=day, enero=3.0)
            for day in [
                "1500-03-01",
                "0000-01-01",
                "2025-1-5",
                "2025-01-15\n",
                "29/02/2023",
            ]
        ),
        *(
            line(name, enero=4.0)
            for name in [
                "",
                "***",
                "Jalisco\n",
                "jalisc\N{GRINNING FACE}",
                "Más Allá",
                _LONG_DESCRIPTION,
            ]
        ),
        {},
    ],
    "dof_presupuesto": [
        line(year=2024, fondo=None, enero=1.0),
        line("\N{GRINNING FACE}"),
        line("\N{LATIN SMALL LIGATURE FI}"),
        {},
    ],
}


def append_rows(
    base_tables: Mapping[str, Sequence], **extra_rows: Sequence
) -> dict[str, list]:
    """Return a copy of `base_tables` with extra rows appended to the named tables."""
    return {
        table: [*base_tables.get(table, []), *extra_rows.get(table, [])]
        for table in {*base_tables, *extra_rows}
    }

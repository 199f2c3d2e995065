"""Data quality expectations for each model: 82 checks on the main star schema and 42 on the compact one."""

from __future__ import annotations

from collections.abc import Iterable

from statmart.functions.geography import ECONOMIC_LEVELS, POPULATION_LEVELS
from statmart.functions.industry import COMPACT_SCIAN, SCIAN
from statmart.operators.quality import Check, define_checks
from statmart.sources.measures import MONTHS

_AREA_LEVELS = {"nivel_geografico": ECONOMIC_LEVELS}
_LEVELS = {**_AREA_LEVELS, "nivel_scian": SCIAN.levels}
_COMPACT_LEVELS = {**_AREA_LEVELS, "nivel_scian": COMPACT_SCIAN.levels}
_STATE_REFERENCE = {"cve_ent": ("dim_entidades", "cve_ent")}
_STATE_AND_INDICATOR_REFERENCES = {
    **_STATE_REFERENCE,
    "indicador": ("dim_cp_indicadores", "nombre_columna"),
}

_ECONOMIC_CELL_COLUMNS = [
    "anio",
    "nivel_geografico",
    "nivel_scian",
    "codigo_sector",
    "codigo_actividad",
]
_STATE_INDICATOR_COLUMNS = ["anio", "cve_ent", "nombre_entidad", "indicador"]
_STATE_MONTH_COLUMNS = ["anio", "cve_ent", "nombre_entidad", "mes_nombre", "mes_numero"]

CHECKS = (
    # Staging
    *define_checks("stg_ce__datos", filled=["anio"], accepted=_AREA_LEVELS),
    *define_checks("stg_ce__actividades", key="codigo"),
    *define_checks("stg_ce__entidades_municipios", key="cvegeo"),
    *define_checks("stg_ce__estratos", key="id_estrato"),
    *define_checks("stg_ce__diccionarios", filled=["nombre_columna"]),
    *define_checks(
        "stg_cp__datos",
        filled=["anio"],
        accepted={"nivel_geografico": POPULATION_LEVELS},
    ),
    *define_checks("stg_cp__diccionarios", filled=["nombre_columna"]),
    *define_checks("stg_dof__asignaciones", filled=["anio"]),
    # Intermediate models. Allocation keys are not unique: they repeat with every reload and correction.
    *define_checks(
        "int_ce__datos",
        key="censo_economico_sk",
        filled=_ECONOMIC_CELL_COLUMNS,
        accepted=_LEVELS,
    ),
    *define_checks("int_cp__datos_entidad", key="censo_poblacion_ent_sk"),
    *define_checks("int_cp__datos_municipio", key="censo_poblacion_mun_sk"),
    *define_checks("int_dof__asignaciones", filled=["asignacion_sk"]),
    # Dimensions
    *define_checks("dim_entidades", key="cve_ent", filled=["nombre_entidad"]),
    *define_checks(
        "dim_municipios", key="cvegeo", filled=["cve_ent"], references=_STATE_REFERENCE
    ),
    *define_checks("dim_estratos", key="id_estrato"),
    *define_checks(
        "dim_scian",
        key="codigo",
        filled=["descripcion", "nivel", "codigo_sector"],
        accepted={"nivel": SCIAN.levels},
    ),
    *define_checks("dim_ce_indicadores", key="nombre_columna"),
    *define_checks("dim_cp_indicadores", key="nombre_columna"),
    # Facts
    *define_checks(
        "fct_censo_economico",
        key="censo_economico_sk",
        filled=_ECONOMIC_CELL_COLUMNS,
        accepted=_LEVELS,
    ),
    *define_checks(
        "fct_censo_poblacion_entidad",
        filled=_STATE_INDICATOR_COLUMNS,
        usually_filled=["valor"],
        references=_STATE_AND_INDICATOR_REFERENCES,
    ),
    *define_checks(
        "fct_censo_poblacion_municipio",
        filled=[*_STATE_INDICATOR_COLUMNS, "cve_mun"],
        usually_filled=["valor"],
        references=_STATE_AND_INDICATOR_REFERENCES,
    ),
    *define_checks(
        "fct_asignaciones_federales",
        filled=["asignacion_sk", "cve_ent"],
        references=_STATE_REFERENCE,
    ),
    *define_checks(
        "fct_dof_asignaciones_mensuales",
        filled=_STATE_MONTH_COLUMNS,
        usually_filled=["tipo_ramo", "monto"],
        accepted={"mes_nombre": MONTHS},
        references=_STATE_REFERENCE,
    ),
    # Models specific to the compact variant
    *define_checks("stg_ce__datos_compact", filled=["anio"], accepted=_AREA_LEVELS),
    *define_checks("stg_dof__presupuesto", filled=["anio"]),
    *define_checks(
        "int_ce__datos_compact",
        key="censo_economico_sk",
        filled=["nivel_geografico", "nivel_scian", "codigo_sector"],
        accepted=_COMPACT_LEVELS,
    ),
    *define_checks("int_dof__presupuesto", filled=["presupuesto_sk"]),
    *define_checks(
        "dim_actividades_economicas",
        key="codigo",
        filled=["descripcion", "nivel", "codigo_sector"],
        accepted={"nivel": COMPACT_SCIAN.levels},
    ),
    *define_checks("dim_ce_indicadores_seeded", key="nombre_columna"),
    *define_checks(
        "fct_censo_economico_compact",
        key="censo_economico_sk",
        filled=["anio", "nivel_geografico", "nivel_scian", "codigo_actividad"],
        accepted=_COMPACT_LEVELS,
    ),
    *define_checks(
        "fct_presupuesto_mensual",
        filled=_STATE_MONTH_COLUMNS,
        usually_filled=["monto"],
        accepted={"mes_nombre": MONTHS},
        references=_STATE_REFERENCE,
    ),
)


def get_checks(models: Iterable[str]) -> list[Check]:
    """Return the checks declared for the given models."""
    model_names = set(models)
    return [check for check in CHECKS if check.model in model_names]

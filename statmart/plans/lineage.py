"""The model dependency graph and each model's materialization (view or table)."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from statmart.models import allocations, catalogs, economic, indicators, population
from statmart.models.states import STATE_CODES
from statmart.sources.layout import UNPARTITIONED, Layout
from statmart.sources.raw import has_raw, read_raw
from statmart.sources.schemas import RAW_COLUMNS, raw_schema
from statmart.sources.seeds import read_seed
from statmart.sources.warehouse import TableVersion, Warehouse

CENSUS_LAYOUT = Layout(
    ("anio", "nivel_geografico"), sort_by=("nivel_scian", "cve_ent", "codigo_sector")
)
INDICATOR_LAYOUT = Layout(sort_by=("indicador", "cve_ent", "anio"), ordered=True)
MONTHLY_LAYOUT = Layout(
    ("anio",), sort_by=("cve_ent", "ramo", "mes_numero"), ordered=True
)


@dataclass(frozen=True)
class Model:
    """A transformation of the raw tables or models in `inputs`: a table if it has a `layout`, otherwise a view.

    `relies_on` lists models that it does not read but that must pass their checks first. If `distributes` is set,
    `build` receives the layout's shuffle and sort as an argument and applies them while the rows are still narrow.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    layout: Layout | None = None
    relies_on: Sequence[str] = ()
    distributes: bool = False

    @property
    def parents(self) -> list[str]:
        """The upstream models that are built and validated before this one."""
        return [
            name for name in (*self.inputs, *self.relies_on) if name not in RAW_COLUMNS
        ]


def _identity(df: DataFrame) -> DataFrame:
    return df


# Listed in topological order: every model comes after its parents.
MAIN_MODELS = {
    "stg_ce__datos": Model(economic.clean_census, ["ce_datos"]),
    "stg_ce__actividades": Model(catalogs.clean_catalog, ["ce_catalogos_actividades"]),
    "stg_ce__entidades_municipios": Model(
        catalogs.clean_catalog, ["ce_catalogos_entidades_municipios"]
    ),
    "stg_ce__estratos": Model(catalogs.clean_catalog, ["ce_catalogos_estratos"]),
    "stg_ce__diccionarios": Model(
        indicators.clean_economic_dictionary, ["ce_diccionarios_datos"]
    ),
    "stg_cp__datos": Model(population.clean_census, ["cp_datos"]),
    "stg_cp__diccionarios": Model(
        indicators.clean_population_dictionary, ["cp_diccionarios_datos"]
    ),
    "stg_dof__asignaciones": Model(
        allocations.resolve_states, ["dof_asignaciones", "alias_entidades"]
    ),
    "int_ce__datos": Model(
        economic.classify_census, ["stg_ce__datos", "stg_ce__actividades"]
    ),
    "int_cp__datos_entidad": Model(
        population.state_totals, ["cp_datos"], relies_on=["stg_cp__datos"]
    ),
    "int_cp__datos_municipio": Model(
        population.municipal_totals, ["cp_datos"], relies_on=["stg_cp__datos"]
    ),
    "int_dof__asignaciones": Model(allocations.valid_lines, ["stg_dof__asignaciones"]),
    "dim_entidades": Model(
        catalogs.states, ["stg_ce__entidades_municipios"], UNPARTITIONED
    ),
    "dim_municipios": Model(
        catalogs.municipalities, ["stg_ce__entidades_municipios"], UNPARTITIONED
    ),
    "dim_estratos": Model(catalogs.size_bands, ["stg_ce__estratos"], UNPARTITIONED),
    "dim_scian": Model(catalogs.industry_tree, ["stg_ce__actividades"], UNPARTITIONED),
    "dim_ce_indicadores": Model(
        indicators.economic_indicators, ["stg_ce__diccionarios"], UNPARTITIONED
    ),
    "dim_cp_indicadores": Model(
        indicators.newest_entries, ["stg_cp__diccionarios"], UNPARTITIONED
    ),
    "dim_fondos_federales": Model(
        allocations.funds, ["int_dof__asignaciones"], UNPARTITIONED
    ),
    "fct_censo_economico": Model(_identity, ["int_ce__datos"], CENSUS_LAYOUT),
    "fct_censo_poblacion_entidad": Model(
        population.state_fact,
        ["int_cp__datos_entidad", "dim_cp_indicadores", "dim_entidades"],
        INDICATOR_LAYOUT,
        distributes=True,
    ),
    "fct_censo_poblacion_municipio": Model(
        population.municipal_fact,
        [
            "int_cp__datos_municipio",
            "dim_cp_indicadores",
            "dim_entidades",
            "dim_municipios",
        ],
        INDICATOR_LAYOUT,
        distributes=True,
    ),
    "fct_asignaciones_federales": Model(
        allocations.annual_fact, ["int_dof__asignaciones"], UNPARTITIONED
    ),
    "fct_dof_asignaciones_mensuales": Model(
        allocations.monthly_fact,
        ["fct_asignaciones_federales", "dim_entidades"],
        MONTHLY_LAYOUT,
        relies_on=["dim_fondos_federales"],
    ),
}

# A smaller star schema over the same data: ten measures, no size bands and the budgets of five states.
COMPACT_MODELS = {
    **{
        name: MAIN_MODELS[name]
        for name in (
            "stg_ce__actividades",
            "stg_ce__entidades_municipios",
            "dim_entidades",
        )
    },
    "stg_ce__datos_compact": Model(economic.clean_compact_census, ["ce_datos"]),
    "stg_dof__presupuesto": Model(
        allocations.resolve_compact_states, ["dof_presupuesto"]
    ),
    "int_ce__datos_compact": Model(
        economic.classify_compact_census,
        ["stg_ce__datos_compact", "stg_ce__actividades"],
    ),
    "int_dof__presupuesto": Model(
        allocations.valid_budget_lines, ["stg_dof__presupuesto"]
    ),
    "dim_actividades_economicas": Model(
        catalogs.compact_industry_tree, ["stg_ce__actividades"], UNPARTITIONED
    ),
    "dim_ce_indicadores_seeded": Model(
        indicators.seeded_indicators,
        ["ce_diccionarios_datos", "indicadores_clave"],
        UNPARTITIONED,
    ),
    "fct_censo_economico_compact": Model(
        _identity, ["int_ce__datos_compact"], CENSUS_LAYOUT
    ),
    "fct_presupuesto_mensual": Model(
        allocations.monthly_budget,
        ["int_dof__presupuesto", "dim_entidades"],
        MONTHLY_LAYOUT,
    ),
}

MODELS = {**MAIN_MODELS, **COMPACT_MODELS}


def raw_inputs(name: str) -> set[str]:
    """Return the raw tables that a model reads, directly or transitively."""
    return (
        {name}
        if name in RAW_COLUMNS
        else set().union(*map(raw_inputs, MODELS[name].inputs))
    )


def mart_table_name(name: str) -> str:
    """Return the model's qualified table name in the `mart` schema."""
    return f"mart.{name}"


class TableRegistry(dict[str, DataFrame]):
    """A mapping of raw table and model names to DataFrames, resolved on first access.

    A model is read from `warehouse` if one is given and contains it; otherwise it is derived lazily
    from the raw tables in `source`. `seeds` maps seed table names to CSV files that override them.
    Raw measure columns in `unread` are dropped. Assigning a DataFrame to a name overrides it for models resolved later.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        warehouse: str | None = None,
        seeds: Mapping[str, str | None] | None = None,
        unread: Collection[str] = (),
    ):
        super().__init__()
        self.spark = spark
        self._source = source
        self._seeds = seeds or {}
        self._unread = unread
        self._published = Warehouse(spark, warehouse) if warehouse else None
        self._stored: set[str] = set()

    def __missing__(self, name: str) -> DataFrame:
        if seed_path := self._seeds.get(name):
            df = read_seed(self.spark, seed_path, raw_schema(name))
        elif name == "alias_entidades" and not has_raw(self.spark, self._source, name):
            df = allocations.build_alias_table(self.spark, STATE_CODES)
        elif name in RAW_COLUMNS:
            df = read_raw(self.spark, self._source, name)
            df = df.drop(*self._unread) if self._unread else df
        elif self._published and (
            current_version := self._published.current(mart_table_name(name))
        ):
            df = self._published.scan(current_version)
            self._stored.add(name)
        else:
            df = self.derive(name)
        return self.setdefault(name, df)

    def derive(self, name: str, **options) -> DataFrame:
        """Build the model's DataFrame lazily from its inputs."""
        model = MODELS[name]
        return model.build(*(self[parent] for parent in model.inputs), **options)

    def is_stored(self, name: str) -> bool:
        """Return whether the name resolves to a stored table."""
        if name in self:
            return name in self._stored
        return bool(self._published and self._published.current(mart_table_name(name)))

    def expose(self, name: str) -> DataFrame:
        """Register the model as a temporary view under its name and return its DataFrame."""
        self[name].createOrReplaceTempView(name)
        return self[name]

    def stage(self, name: str, store: Warehouse) -> TableVersion:
        """Write the model's next version using its layout, without publishing it to readers."""
        layout = MODELS[name].layout
        if not MODELS[name].distributes:
            return store.stage(mart_table_name(name), self.derive(name), layout)
        df = self.derive(name, distribute=layout.arrange)
        return store.stage(mart_table_name(name), df, replace(layout, arranged=True))

    def store(self, name: str, store: Warehouse) -> DataFrame:
        """Replace the model's table in the `mart` schema. Models resolved afterwards read the stored table."""
        self[name] = store.publish(self.stage(name, store))
        self._stored.add(name)
        return self[name]

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statmart.analysis.profiles import table_row_counts
from statmart.plans.lineage import TableRegistry
from statmart.plans.marts import fct_censo_economico_compact
from statmart.sources.catalog import register_raw
from statmart.sources.layout import Layout
from statmart.sources.raw import read_raw
from statmart.sources.schemas import PUBLISHED_TABLES, RAW_COLUMNS, raw_schema
from statmart.sources.scratch import materialize, shared_folder
from statmart.sources.seeds import read_seed, write_seed
from statmart.sources.warehouse import Warehouse
from tests.frames import row_multiset, create_df, explain_plan
from tests.samples import CLEAN_TABLES, raw_table, write_source

BY_YEAR = Layout(("year",), sort_by=("code",))
SCHEMA = "code string, year int"


@pytest.mark.parametrize("table", RAW_COLUMNS)
def test_declared_schema_matches_source_files(sample, table):
    assert pq.read_schema(f"{sample}/{table}.parquet").equals(
        raw_table(table, []).schema
    )


def test_catalog_and_path_sources_return_same_rows(spark, sample):
    schema = register_raw(spark, sample, ["dof_presupuesto"])
    catalog_df, path_df = (
        read_raw(spark, source, "dof_presupuesto")
        for source in (f"catalog:{schema}", sample)
    )
    assert catalog_df.dtypes == path_df.dtypes
    assert row_multiset(catalog_df) == row_multiset(path_df)


def test_compact_fact_handles_missing_columns_and_integer_measures(spark, make_source):
    source = make_source(**CLEAN_TABLES)
    code_columns = {"entidad": ["09"], "municipio": [""], "codigo": [" 461"]}
    int_columns = {
        name: pa.array([value], pa.int32())
        for name, value in {"id": 1, "anio": 2024, "ue": 7}.items()
    }
    pq.write_table(
        pa.table({**int_columns, **code_columns}), f"{source}/ce_datos.parquet"
    )
    fact_df = fct_censo_economico_compact(spark, source)
    assert row_multiset(
        fact_df.select("cve_ent", "nivel_scian", "ue", "h001a")
    ) == row_multiset([("09", "subsector", 7.0, None)])


def test_missing_alias_table_falls_back_to_built_in_aliases(spark, sample, tmp_path):
    assert row_multiset(
        TableRegistry(spark, str(tmp_path))["alias_entidades"]
    ) == row_multiset(read_raw(spark, sample, "alias_entidades"))


def test_row_counts_reflect_source_changes(spark, tmp_path):
    for tables in ({}, CLEAN_TABLES):
        counts = dict(table_row_counts(spark, write_source(tmp_path, tables)).collect())
        assert counts == {
            table: len(tables.get(table, [])) for table in PUBLISHED_TABLES
        }


def test_seed_round_trips_through_csv(spark, tmp_path):
    schema = raw_schema("indicadores_clave")
    rows = [
        (" ue ", True),
        ('a,"b"\nc\\', False),
        ("", None),
        (None, True),
        (None, None),
        ("#año", True),
    ]
    write_seed(create_df(spark, schema, rows), str(tmp_path / "seed"))
    assert row_multiset(
        read_seed(spark, str(tmp_path / "seed"), schema)
    ) == row_multiset(rows)


@pytest.mark.parametrize(
    "content",
    ["es_clave,nombre_columna\ntrue,true\n", "nombre_columna,es_clave\nue,quizá\n"],
)
def test_malformed_seed_is_rejected(spark, tmp_path, content):
    (tmp_path / "seed.csv").write_text(content, encoding="utf-8")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_seed(
            spark, str(tmp_path / "seed.csv"), raw_schema("indicadores_clave")
        ).collect()


def test_scratch_files_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in Warehouse(spark).root


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_replace_is_visible_to_new_readers_and_preserves_existing_snapshots(
    spark, tmp_path
):
    root = str(tmp_path / "almacén d'essai")
    before_df = Warehouse(spark, root).replace(
        "lab.t", create_df(spark, SCHEMA, [("09", 2019)]), BY_YEAR
    )
    rows = [("", 2024), (None, None)]
    Warehouse(spark, root).replace("lab.t", create_df(spark, SCHEMA, rows), BY_YEAR)
    for after_df in (Warehouse(spark, root).read("lab.t"), spark.table("lab.t")):
        assert after_df.dtypes == before_df.dtypes
        assert row_multiset(after_df) == row_multiset(rows)
        assert "PartitionFilters" in explain_plan(after_df.filter("year = 2024"))
    assert row_multiset(before_df) == row_multiset([("09", 2019)])


@pytest.mark.parametrize("layout", [Layout(), BY_YEAR])
def test_empty_table_preserves_schema(spark, warehouse, layout):
    stored_df = Warehouse(spark, warehouse).replace(
        "lab.t", create_df(spark, SCHEMA, []), layout
    )
    for df in (stored_df, spark.table("lab.t")):
        assert (df.dtypes, df.count()) == ([("code", "string"), ("year", "int")], 0)


def test_failed_and_staged_writes_are_not_visible(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.replace("lab.t", spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        store.replace(
            "lab.t",
            spark.range(99).filter(
                F.assert_true(F.col("id") < 98, "disk on fire").isNull()
            ),
        )
    staged_release = store.stage("lab.t", spark.range(5))
    store.stage("lab.unpublished", spark.range(5))
    assert store.read("lab.t").count() == spark.table("lab.t").count() == 3
    assert store.tables("lab") == ["lab.t"]
    unused_folders = {
        folder.rpartition("/")[2] for folder in store.unused_folders("lab.t")
    }
    assert len(unused_folders) == 2 and unused_folders > set(staged_release.folders)
    assert unused_folders.isdisjoint(store.current("lab.t").folders)
    with pytest.raises(LookupError):
        store.read("lab.unpublished")


def test_conflicting_publish_is_rejected(spark, warehouse):
    store = Warehouse(spark, warehouse)
    first_release = store.stage("lab.t", spark.range(1))
    second_release = store.stage("lab.t", spark.range(2))
    store.publish(first_release)
    with pytest.raises(FileExistsError):
        store.publish(second_release)
    assert store.read("lab.t").count() == 1


def test_partition_overwrite_delete_and_append(spark, warehouse):
    store = Warehouse(spark, warehouse)
    store.replace(
        "lab.t",
        create_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", None)]),
        BY_YEAR,
        step=1,
        origin="x",
    )
    store.replace_partitions(
        "lab.t", create_df(spark, SCHEMA, [("B", 2)]), BY_YEAR, [2, None], step=2
    )
    store.append("lab.t", create_df(spark, SCHEMA, [("a", 1)]), BY_YEAR)
    store.attach("lab.t")
    assert (
        row_multiset(store.read("lab.t"))
        == row_multiset(spark.table("lab.t"))
        == row_multiset([("a", 1), ("a", 1), ("B", 2)])
    )
    assert store.progress("lab.t") == {"step": 2, "origin": "x"}
    with pytest.raises(ValueError, match="other columns"):
        store.append("lab.t", spark.range(1))


def test_path_traversal_in_table_name_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="<schema>.<table>"):
        Warehouse(spark, warehouse).replace("../elsewhere", spark.range(1))


def test_ordered_layout_splits_skewed_key_and_preserves_sort_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(0, 8000, numPartitions=8).select(
        F.expr("if(id % 2 = 0, 500, id % 1000)").alias("k")
    )
    Layout(sort_by=("k",), ordered=True).write(skewed_df, str(tmp_path / "t"))
    keys_per_file = [
        pq.read_table(path)["k"].to_pylist()
        for path in sorted((tmp_path / "t").glob("part-*"))
    ]
    written_keys = [key for file_keys in keys_per_file for key in file_keys]
    assert written_keys == sorted(written_keys) and len(written_keys) == 8000
    assert max(map(len, keys_per_file)) < 2500


def test_tiered_compaction_merges_appends_and_skips_initial_load(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("statmart.sources.warehouse.LOADS_PER_MERGE", 2)
    store = Warehouse(spark, warehouse)
    table = "mart.appended"
    layout = Layout(("anio",))
    store.replace(table, create_df(spark, "anio int, batch int", [(None, 0)]), layout)
    (initial_folder,) = store.current(table).folders
    folder_counts = []
    for batch in range(1, 6):
        store.append(
            table,
            create_df(spark, "anio int, batch int", [(None, batch)]),
            layout,
            last_batch=batch,
        )
        folder_counts.append(len(store.current(table).folders))
    assert (
        folder_counts == [2, 2, 3, 2, 3]
        and store.current(table).folders[0] == initial_folder
    )
    assert store.attach(table) and store.progress(table) == {"last_batch": 5}
    assert (
        row_multiset(store.read(table))
        == row_multiset(spark.table(table))
        == row_multiset([(None, batch) for batch in range(6)])
    )

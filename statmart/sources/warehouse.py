"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place leaves readers with a missing or partial table if a job fails.
Instead, every write goes to a new folder, and a small manifest, written last, lists the folders that
make up the table::

    <root>/mart/dim_scian/load=<id>/part-....parquet
    <root>/mart/dim_scian/_releases/00000002.json

A catalog view with the table's name (``mart.dim_scian``) points to the latest version. Files are never
deleted, so running queries are unaffected. Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statmart.functions.columns import quote_name, quote_text
from statmart.sources.catalog import create_schema
from statmart.sources.files import Folder
from statmart.sources.layout import UNPARTITIONED, Layout
from statmart.sources.scratch import new_scratch_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LOADS_PER_MERGE = 16

# Warehouses that share a session also share its view names.
_VIEW_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table.

    `progress` is where incremental jobs record what they have applied. It is committed atomically
    with the data, so the two stay consistent after a failure.
    """

    table: str
    number: int
    columns: Mapping[str, str]
    partition_by: list[str]
    folders: list[str]
    progress: Mapping[str, Any]


class Warehouse:
    """The tables under one root folder, named ``<schema>.<table>``.

    Without a `root`, a new folder under ``spark.checkpoint.dir`` is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self.root = self._folder.uri

    def current(self, table: str) -> TableVersion | None:
        """Return the latest committed version, or None if the table was never published."""
        manifest_dir = f"{_relative_table_path(table)}/_releases"
        names = [
            name
            for name in self._folder.children(manifest_dir)
            if name.endswith(".json")
        ]
        return (
            TableVersion(
                **json.loads(self._folder.read_text(f"{manifest_dir}/{names[-1]}"))
            )
            if names
            else None
        )

    def progress(self, table: str) -> Mapping[str, Any]:
        """Return the progress metadata that incremental jobs committed with the current version."""
        version = self.current(table)
        return version.progress if version else {}

    def tables(self, schema: str) -> list[str]:
        """List the published tables in a schema."""
        names = (f"{schema}.{name}" for name in self._folder.children(schema))
        return [table for table in names if self.current(table)]

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of the current version. Later commits do not affect the returned DataFrame."""
        version = self.current(table)
        if version is None:
            raise LookupError(f"{table} is not published under {self.root}")
        return self.scan(version)

    def read_or_create(
        self, table: str, schema: StructType, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Read the table, first publishing an empty version if it does not exist."""
        version = self.current(table)
        if version:
            return self.scan(version)
        columns = {field.name: field.dataType.simpleString() for field in schema}
        return self.publish(
            TableVersion(table, 1, columns, list(layout.partition_by), [], {})
        )

    def scan(self, version: TableVersion) -> DataFrame:
        """Read a specific table version, whether or not it is published."""
        base_path = self._location(version.table)
        if not version.folders:
            return self.spark.sql(_build_version_query(version, base_path))
        schema = ", ".join(
            f"{quote_name(name)} {data_type}"
            for name, data_type in version.columns.items()
        )
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in version.folders))
        return df.selectExpr(*map(quote_name, version.columns))

    def stage(
        self,
        table: str,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        prefix: str = "",
    ) -> TableVersion:
        """Write the next version of a table without committing it. The load ID starts with `prefix`."""
        previous = self.current(table)
        load_dir = f"load={prefix}{uuid.uuid4().hex}"
        layout.write(df, f"{self._location(table)}/{load_dir}")
        folders = [load_dir]
        if layout.partition_by:
            entries = self._folder.children(f"{_relative_table_path(table)}/{load_dir}")
            folders = [f"{load_dir}/{name}" for name in entries if "=" in name]
        version_number = previous.number + 1 if previous else 1
        return TableVersion(
            table,
            version_number,
            dict(df.dtypes),
            list(layout.partition_by),
            folders,
            {},
        )

    def publish(self, version: TableVersion) -> DataFrame:
        """Commit a staged version, update the catalog view and return the version's rows.

        Raises `FileExistsError` if another writer has committed since it was staged.
        """
        self.record(version)
        self._point_view_at(version)
        return self.scan(version)

    def record(self, version: TableVersion) -> None:
        """Commit a version without listing its data files. The catalog view is stale until `attach` is called."""
        manifest_path = (
            f"{_relative_table_path(version.table)}/_releases/{version.number:08}.json"
        )
        self._folder.create_text(
            manifest_path, json.dumps(dataclasses.asdict(version), indent=1)
        )

    def replace(
        self, table: str, df: DataFrame, layout: Layout = UNPARTITIONED, **progress: Any
    ) -> DataFrame:
        """Overwrite the whole table and its progress metadata, and return the stored rows."""
        return self.publish(
            dataclasses.replace(self.stage(table, df, layout), progress=progress)
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        layout: Layout,
        values: Iterable[int | None],
        **progress: Any,
    ) -> DataFrame:
        """Overwrite the partitions whose first partition column is in `values` with the rows of `df`.

        `df` must not contain other values in that column. Files in all other partitions are neither read
        nor rewritten. Returns the whole table.
        """
        replaced_partitions = {
            f"{layout.partition_by[0]}={_NULL_PARTITION if v is None else v}"
            for v in values
        }
        return self.publish(
            self._amended(table, df, layout, replaced_partitions, progress)
        )

    def append(
        self, table: str, df: DataFrame, layout: Layout = UNPARTITIONED, **progress: Any
    ) -> None:
        """Append rows to the table, creating it if needed. The catalog view is not refreshed; see `record`.

        Uses tiered compaction: every `LOADS_PER_MERGE` loads in a tier are rewritten as one load in the next.
        The folder count and write amplification therefore grow logarithmically with the number of appends.
        Existing data folders are listed or read only when they are compacted.
        """
        version = self._amended(table, df, layout, set(), progress, prefix="tier0-")
        for tier in itertools.count():
            tier_folders = [
                folder
                for folder in version.folders
                if folder.startswith(f"load=tier{tier}-")
            ]
            if (
                len({folder.partition("/")[0] for folder in tier_folders})
                < LOADS_PER_MERGE
            ):
                break
            tier_df = self.scan(dataclasses.replace(version, folders=tier_folders))
            compacted = self.stage(table, tier_df, layout, prefix=f"tier{tier + 1}-")
            retained_folders = [
                folder for folder in version.folders if folder not in tier_folders
            ]
            version = dataclasses.replace(
                version, folders=retained_folders + compacted.folders
            )
        self.record(version)

    def unused_folders(self, table: str) -> list[str]:
        """List the data folders that the current version does not reference, for a retention job to expire."""
        version = self.current(table)
        referenced_dirs = (
            {folder.partition("/")[0] for folder in version.folders}
            if version
            else set()
        )
        load_dirs = (
            name
            for name in self._folder.children(_relative_table_path(table))
            if name.startswith("load=")
        )
        return [
            f"{self._location(table)}/{load_dir}"
            for load_dir in load_dirs
            if load_dir not in referenced_dirs
        ]

    def attach(self, table: str) -> bool:
        """Point the session's catalog view at the table's current version. Return whether the table exists."""
        if version := self.current(table):
            self._point_view_at(version)
        return version is not None

    def _point_view_at(self, version: TableVersion) -> None:
        schema, _ = version.table.split(".")
        create_schema(self.spark, schema, f"{self.root}/{schema}")
        with _VIEW_LOCKS[version.table]:
            command = (
                "ALTER VIEW"
                if self.spark.catalog.tableExists(version.table)
                else "CREATE VIEW"
            )
            self.spark.sql(
                f"{command} {version.table} AS {_build_version_query(version, self._location(version.table))}"
            )

    def _amended(
        self,
        table: str,
        df: DataFrame,
        layout: Layout,
        replaced_partitions: set[str],
        progress: Mapping[str, Any],
        prefix: str = "",
    ) -> TableVersion:
        previous = self.current(table)
        if previous is None:
            return dataclasses.replace(
                self.stage(table, df, layout, prefix), progress=progress
            )
        if (
            dict(df.dtypes) != previous.columns
            or list(layout.partition_by) != previous.partition_by
        ):
            raise ValueError(
                f"{table} is stored with other columns or partitions; replace it as a whole"
            )
        staged = self.stage(table, df, layout, prefix)
        retained_folders = [
            folder
            for folder in previous.folders
            if folder.rpartition("/")[2] not in replaced_partitions
        ]
        changes = {
            "folders": retained_folders + staged.folders,
            "progress": {**previous.progress, **progress},
        }
        return dataclasses.replace(previous, number=previous.number + 1, **changes)

    def _location(self, table: str) -> str:
        return f"{self.root}/{_relative_table_path(table)}"


def _build_version_query(version: TableVersion, base_path: str) -> str:
    """Build a self-contained SQL query that reads a table version stored under `base_path`."""
    types = {quote_name(name): data_type for name, data_type in version.columns.items()}
    if not version.folders:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in types.items())} LIMIT 0"
    partition_cols = set(map(quote_name, version.partition_by))
    columns = [
        f"CAST({name} AS {dtype}) AS {name}" if name in partition_cols else name
        for name, dtype in types.items()
    ]
    # Pass the first folder separately, because Spark logs a stack trace when the only path is a glob.
    first, *rest = version.folders
    options = {
        "basePath": base_path,
        **({"path": base_path + "/{" + ",".join(rest) + "}"} if rest else {}),
    }
    options_sql = ", ".join(
        f"{quote_text(key)} = {quote_text(value)}" for key, value in options.items()
    )
    return f"SELECT {', '.join(columns)} FROM parquet.{quote_name(f'{base_path}/{first}')} WITH ({options_sql})"


def _relative_table_path(table: str) -> str:
    parts = table.split(".")
    if len(parts) != 2 or not all(
        part.isascii() and part.isidentifier() for part in parts
    ):
        raise ValueError(f"a table is named <schema>.<table>, got {table!r}")
    return "/".join(parts)

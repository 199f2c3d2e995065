"""Helpers for streaming into the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.session import temporary_settings
from statmart.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SALT_BUCKETS = 64


def small_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for small, bounded state: a few state partitions, unless the session sets its own count."""
    return {_SHUFFLE_PARTITIONS_KEY: spark.conf.get(_SHUFFLE_PARTITIONS_KEY, "4")}


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for unbounded state: one RocksDB state store per core. Session values take precedence."""
    defaults = {
        STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
    }
    return {key: spark.conf.get(key, default) for key, default in defaults.items()}


def process_available_batches(
    stream: DataFrame,
    store: Warehouse,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass all available input to `write_batch` in micro-batches, resuming from the named checkpoint.

    After a restart, Spark replays the unfinished batch with the same batch ID, so `write_batch`
    must be idempotent. `settings` apply to this stream only.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{checkpoint_name}")
        .trigger(availableNow=True)
        .foreachBatch(write_batch)
    )
    # A streaming query copies the session's settings when it starts.
    with temporary_settings(stream.sparkSession, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_replay(store: Warehouse, table: str, batch_id: int) -> bool:
    """Return whether this batch is already committed as the table's `last_batch`."""
    last_batch = store.progress(table).get("last_batch", -1)
    if last_batch > batch_id:
        raise RuntimeError(
            f"{table} holds batch {last_batch}, but the stream's checkpoint is back at {batch_id}"
        )
    return last_batch == batch_id


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str], row_id_col: str
) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. No watermark is set, so late data is kept.

    To limit skew, rows are salted by `row_id_col` and first deduplicated across several tasks, so only a few
    duplicates of each key reach the final deduplication task.
    """
    salted = stream.select(
        *key_cols, F.pmod(F.xxhash64(row_id_col), F.lit(_SALT_BUCKETS)).alias("_salt")
    )
    return salted.dropDuplicates().drop("_salt").dropDuplicates()

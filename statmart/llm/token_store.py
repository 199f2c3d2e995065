"""Store token ids in binary shard files with Elias-Fano encoded document boundaries.

A store is a directory with a Parquet ``manifest`` that lists the data files under ``shards``. Read in manifest
order, the shards contain all documents sorted by ascending ``doc_id``. The shard file layout is little-endian:

    header      magic, bytes per token id, document count, non-null doc id count, token count
    doc ids     64-bit, ascending; documents with a null id come last and have no entry
    token ids   16-bit, or 32-bit for a large vocabulary; all documents concatenated
    boundaries  the start offset of each document and the end offset of the last, as `EliasFano`

A training job can memory-map a file and access any document with `Shard`. Each task attempt writes uniquely named
files and Spark commits the manifest, so files left by failed or duplicate attempts are never read.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.llm.arrays import (
    from_arrow_lists,
    lengths_to_offsets,
    to_lists,
    to_packed_ids,
    weighted_slices,
)
from statmart.llm.byte_level import ByteLevelEncoder, validate_byte_level_tokenizer
from statmart.llm.elias_fano import EliasFano
from statmart.llm.frames import (
    SLICE_BYTES,
    map_batches,
    shuffle_partitions,
    slice_batches,
    stored,
)
from statmart.llm.tokenizer_files import load_tokenizer, read_tokenizer_definition

_MAGIC = b"EFTOKEN1"
_HEADER_FORMAT = "<8sQQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_TEXT_BYTES_PER_CALL = 2**22


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file."""

    doc_ids: np.ndarray
    ids: np.ndarray
    boundaries: EliasFano

    @classmethod
    def from_buffer(cls, buffer) -> Shard:
        """Create a zero-copy view of a shard file's bytes or memory map."""
        magic, id_bytes, num_docs, num_doc_ids, num_tokens = struct.unpack_from(
            _HEADER_FORMAT, buffer
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        doc_ids = np.frombuffer(buffer, "<i8", num_doc_ids, _HEADER_BYTES)
        ids = np.frombuffer(
            buffer, f"<u{id_bytes}", num_tokens, _HEADER_BYTES + doc_ids.nbytes
        )
        boundaries = EliasFano.from_buffer(
            buffer, _HEADER_BYTES + doc_ids.nbytes + ids.nbytes
        )
        if len(boundaries) != num_docs + 1 or boundaries[num_docs] != num_tokens:
            raise ValueError(
                "the boundaries of the token shard do not match its header"
            )
        return cls(doc_ids, ids, boundaries)

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            self.ids.itemsize,
            len(self),
            len(self.doc_ids),
            len(self.ids),
        )
        return b"".join(
            [
                header,
                self.doc_ids.tobytes(),
                self.ids.tobytes(),
                self.boundaries.to_bytes(),
            ]
        )

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in this shard."""
        start, end = self.boundaries.select(index, index + 2)
        return self.ids[start:end]


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Encode each text with a byte-level BPE tokenizer, append `end_id`, write a new store and return its manifest.

    A null text is treated as empty and encodes to just `end_id`. All rows are written, including duplicates. Rows
    with the same id are ordered by text hash, and null ids sort last. A shard is closed once it reaches
    `shard_tokens` tokens. `path` must be on a file system accessible to both Spark and Arrow from every executor.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    validate_byte_level_tokenizer(json.loads(definition))
    id_dtype = (
        "<u2"
        if max(end_id, *load_tokenizer(definition).get_vocab().values()) < 2**16
        else "<u4"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = ByteLevelEncoder(definition)
        for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_CALL):
            ids, offsets = from_arrow_lists(encoder.encode(batch["text"]))
            ids = np.insert(ids.to_numpy().astype(id_dtype), offsets[1:], end_id)
            lengths = np.diff(offsets) + 1
            offsets = lengths_to_offsets(lengths)
            for doc_slice in weighted_slices(lengths, shard_tokens):
                doc_ids = batch["doc_id"][doc_slice].drop_null().to_numpy().copy()
                yield doc_ids, ids[
                    offsets[doc_slice.start] : offsets[doc_slice.stop]
                ], lengths[doc_slice]

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        fs, shard_dir = _resolve_shard_dir(path)
        fs.create_dir(shard_dir)
        for shard_index, shard in enumerate(
            _build_shards(encode_batches(batches), shard_tokens)
        ):
            file_name = (
                f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.tokens"
            )
            with fs.open_output_stream(f"{shard_dir}/{file_name}") as file:
                file.write(shard.to_bytes())
            yield [
                [file_name],
                [partition_id],
                [token_offset],
                [len(shard)],
                [len(shard.ids)],
            ]
            token_offset += len(shard.ids)

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_df = (
        docs_df.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards_df = stored(
        map_batches(
            sorted_df,
            write_shards,
            "file string, task int, start long, n_docs long, n_tokens long",
        )
    )
    # This is the only unpartitioned window, and it processes just one row per task.
    task_offset = F.sum("tokens").over(Window.orderBy("task")) - F.col("tokens")
    offsets_df = (
        shards_df.groupBy("task")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("task", task_offset.alias("earlier"))
    )
    manifest_df = shards_df.join(offsets_df, "task").selectExpr(
        "file", "earlier + start AS start", "n_docs", "n_tokens"
    )
    manifest_df.write.parquet(f"{path}/manifest")
    return read_manifest(docs_df.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, one row per shard: ``file``, ``start`` (global token offset), ``n_docs`` and ``n_tokens``."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a store, one row per document: ``doc_id``, ``start`` (global token offset) and ``ids``.

    ``ids`` is an array, or a binary column of little-endian unsigned 32-bit integers if `packed` is true.
    """
    to_column, ids_type = (
        (to_packed_ids, "binary") if packed else (to_lists, "array<int>")
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        fs, shard_dir = _resolve_shard_dir(path)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{shard_dir}/{entry['file']}") as file:
                shard = Shard.from_buffer(file.read_buffer())
            null_doc_ids = pa.nulls(len(shard) - len(shard.doc_ids), pa.int64())
            doc_ids = pa.concat_arrays([pa.array(shard.doc_ids), null_doc_ids])
            boundaries = shard.boundaries.select(0, len(shard) + 1)
            for doc_slice in weighted_slices(np.diff(boundaries), SLICE_BYTES):
                offsets = boundaries[doc_slice.start : doc_slice.stop + 1]
                ids = to_column(
                    shard.ids[offsets[0] : offsets[-1]].astype(np.int32),
                    offsets - offsets[0],
                )
                yield [doc_ids[doc_slice], entry["start"] + offsets[:-1], ids]

    manifest_df = (
        read_manifest(spark, path)
        .select("file", "start")
        .repartition(shuffle_partitions(spark))
    )
    return map_batches(
        manifest_df, read_shards, f"doc_id long, start long, ids {ids_type}"
    )


def _resolve_shard_dir(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{path}/shards".replace("s3a://", "s3://", 1))


def _build_shards(chunks: Iterable[tuple], shard_tokens: int) -> Iterator[Shard]:
    """Combine chunks of documents, each a (doc ids, token ids, lengths) tuple, into shards."""

    def merge_chunks(shard_chunks: list[tuple]) -> Shard:
        doc_ids, ids, lengths = (
            np.concatenate(column) for column in zip(*shard_chunks)
        )
        return Shard(doc_ids, ids, EliasFano.encode(lengths_to_offsets(lengths)))

    pending, num_tokens = [], 0
    for chunk in chunks:
        pending.append(chunk)
        num_tokens += len(chunk[1])
        if num_tokens >= shard_tokens:
            yield merge_chunks(pending)
            pending, num_tokens = [], 0
    if pending:
        yield merge_chunks(pending)

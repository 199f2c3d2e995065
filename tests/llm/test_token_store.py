from __future__ import annotations

import math
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmart.llm import byte_level
from statmart.llm.byte_level import ByteLevelEncoder
from statmart.llm.elias_fano import EliasFano
from statmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from statmart.llm.token_store import Shard, read_token_store, write_token_store
from statmart.llm.tokenizer_files import load_tokenizer, read_tokenizer_definition
from tests.frames import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    vocabulary,
)

TEXT_FRAGMENTS = [
    *"ab    '.,!1\n\t\r\x1c\u0085\u00a0\u2003\u3000\u180e\u200bàé😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "The",
]


@pytest.fixture(scope="module")
def library():
    return load_tokenizer(read_tokenizer_definition(BYTE_TOKENIZER))


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=200))
def test_elias_fano_select_returns_every_value(gaps):
    values = list(accumulate(gaps * 3))
    encoded = EliasFano.from_buffer(b"before" + EliasFano.encode(values).to_bytes(), 6)
    assert (
        [encoded[index] for index in range(len(encoded))]
        == values
        == encoded.select(0, len(values)).tolist()
    )


def test_elias_fano_size_is_near_entropy_bound():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert (
        8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
        < math.log2(1000) + 2.6
    )


def test_elias_fano_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select(2, 3)


def test_chunked_encoding_matches_whole_text_encoding(library, monkeypatch):
    monkeypatch.setattr(byte_level, "_REMEMBERED_CHUNKS", 500)
    rng = random.Random(4)
    encoder = ByteLevelEncoder(read_tokenizer_definition(BYTE_TOKENIZER))
    for batch_size in (1000, 1, 1000):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(batch_size)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            library.encode(text).ids for text in texts
        ]
    assert encoder.encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]


def test_documents_are_stored_contiguously_in_id_order(
    spark, tmp_path, library, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, words = random.Random(5), vocabulary(5, 200)
    rows = EDGE_CASE_ROWS + [
        (doc_id, random_text(rng, words, rng.randrange(60)))
        for doc_id in rng.sample(range(999), 200)
    ]
    docs_df = create_documents_df(spark, rows).withColumn("start", F.lit("mine"))
    manifest_df = write_token_store(
        docs_df, tmp_path.as_uri(), BYTE_TOKENIZER, end_id=0, shard_tokens=2000
    )
    # Simulate a partial file left by a task attempt whose executor was lost.
    (tmp_path / "shards" / "000000-0000-lost.tokens").write_bytes(b"half a file")

    stored_rows = sorted(
        read_token_store(spark, tmp_path.as_uri()).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, (*library.encode(text or "").ids, 0)) for doc_id, text in rows]
    assert row_multiset(
        (row.doc_id, tuple(row.ids)) for row in stored_rows
    ) == row_multiset(expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows),
    ][:-1]

    shard_paths = [
        tmp_path / "shards" / row.file for row in manifest_df.orderBy("start").collect()
    ]
    shards = [Shard.from_buffer(np.memmap(path, mode="r")) for path in shard_paths]
    assert len(shards) > 5
    assert [
        shard[index].tolist() for shard in shards for index in range(len(shard))
    ] == [row.ids for row in stored_rows]


def test_large_end_id_widens_token_dtype(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, [(1, "a")]),
        str(tmp_path),
        BYTE_TOKENIZER,
        end_id=70_000,
    )
    assert read_token_store(spark, str(tmp_path)).first().ids == [64, 70_000]


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        write_token_store(
            create_documents_df(spark, []), str(tmp_path), BYTE_TOKENIZER, end_id=0
        ).collect()
        == []
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_rejects_unsupported_tokenizer_and_invalid_shard(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_store(
            create_documents_df(spark, []), str(tmp_path), WORD_TOKENIZER, end_id=0
        )
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_buffer(bytes(64))

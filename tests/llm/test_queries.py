"""Test the built-in jobs on the smallest sample corpus against SQL or pure Python reference implementations."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from statmart.llm import queries
from statmart.llm.tokenizer_files import load_tokenizer, read_tokenizer_definition
from statmart.specifications import Specifications
from tests.frames import row_multiset
from tests.llm.corpus import ascii_words


@pytest.fixture(scope="module")
def corpus(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(corpus):
    rows = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("job", [queries.benchmark_overlap, queries.jaccard_components])
def test_job_matches_reference_sql(spark, corpus, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = connection.sql(Specifications().statement(job.__name__))
        result_df = job(spark, corpus)
        assert result_df.columns == expected.columns and row_multiset(
            result_df
        ) == row_multiset(expected.fetchall())


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, corpus, texts):
    tokenizer = load_tokenizer(read_tokenizer_definition(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert row_multiset(queries.bpe_round_trip(spark, corpus)) == row_multiset(expected)


def test_token_store_reports_offset_and_checksum_per_document(spark, corpus, texts):
    tokenizer = load_tokenizer(read_tokenizer_definition(queries.BYTE_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids))))
        offset += len(ids)
    assert row_multiset(queries.token_store_round_trip(spark, corpus)) == row_multiset(
        expected
    )


def test_base_scores_use_exact_counts_excluding_held_out_documents(
    spark, corpus, texts
):
    tokens = {doc_id: [*ascii_words(text), " end"] for doc_id, text in texts.items()}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = queries.ngram_scores(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
            rel=1e-12,
        )

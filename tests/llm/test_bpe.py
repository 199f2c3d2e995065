from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from statmart.llm.bpe import WordTokenizer
from statmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from statmart.llm.tokenizer_files import load_tokenizer
from tests.frames import row_multiset, create_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

TEXT_FRAGMENTS = [
    *"ab Σς'.,1\n\t\u00a0\u0301\u2028é😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    "The",
    "  ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.from_file(WORD_TOKENIZER)


@pytest.mark.parametrize("broadcast_words", [0, 12, 10**6])
def test_encode_and_decode_match_reference_tokenizer(spark, tokenizer, broadcast_words):
    rng = random.Random(3)
    reference = load_tokenizer(tokenizer.definition)
    rows = EDGE_CASE_ROWS + [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=30))) for doc_id in range(200)
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {name: F.lit(7) for name in ("ids", "ranks", "rare", "row_key")}
    )
    result = tokenizer.decode(tokenizer.encode(docs, broadcast_words=broadcast_words))
    assert result.columns == ["doc_id", "ranks", "rare", "row_key", "ids", "decoded"]

    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, tuple(ids), reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert row_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result.collect()
    ) == row_multiset(expected)


def test_word_table_has_one_row_per_word(spark, tokenizer):
    table = tokenizer.word_table(
        create_documents_df(spark, [(1, "to be or\nnot to be"), (2, "to")])
    )
    assert row_multiset(table.select("word", "count")) == row_multiset(
        [("to", 3), ("be", 2), ("or", 1), ("not", 1)]
    )


def test_decode_skips_null_and_invalid_token_ids(spark, tokenizer):
    ids_df = create_df(
        spark, "ids array<int>", [([320, None, -1, 10**6, 49407],), (None,), ([],)]
    )
    assert [row.decoded for row in tokenizer.decode(ids_df).collect()] == [
        "a</w> <|endoftext|>",
        "",
        "",
    ]


def test_handles_empty_input(spark, tokenizer):
    assert (
        tokenizer.decode(tokenizer.encode(create_documents_df(spark, []))).collect()
        == []
    )


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="word-level"):
        WordTokenizer.from_file(BYTE_TOKENIZER)

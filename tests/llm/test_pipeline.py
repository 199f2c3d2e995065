from __future__ import annotations

import random

import pytest

import corpus_pipeline
from statmart.llm.frames import stored
from statmart.llm.queries import WORD_TOKENIZER
from statmart.llm.tokenizer_files import load_tokenizer, read_tokenizer_definition
from tests.frames import create_df
from tests.llm.corpus import random_text, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rejected string, others string"
GIBBERISH = "qwrx plfgh jjjy xcvnn " * 20


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(documents, benchmark_items):
        rows = [
            (
                doc_id,
                text,
                None if text == GIBBERISH else "aa",
                None,
                len(text or ""),
                "mine",
                "mine",
            )
            for doc_id, text in documents
        ]
        create_df(spark, SCHEMA, rows).coalesce(2).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        create_df(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_changes_only_its_target_documents(spark, write_corpus):
    rng = random.Random(13)
    words = vocabulary(13, 5000)
    texts = {
        doc_id: "\n".join(random_text(rng, words, 40) for _ in range(3))
        for doc_id in range(100)
    }
    benchmark_item, unique_line, clean_prefix = (
        random_text(rng, words, length) for length in (15, 30, 50)
    )
    dirty_texts = {
        200: GIBBERISH,
        201: None,
        202: f"{unique_line}\n{texts[0].splitlines()[1]}",
        203: texts[1],
        204: texts[2].replace("\n", " ") + " ba",
        205: f"{clean_prefix} {benchmark_item}",
    }
    corpus_dir = write_corpus(
        [*texts.items(), *dirty_texts.items(), (3, texts[3])], [benchmark_item]
    )
    changes_by_stage = {
        "language_id": {200: None, 201: None},
        "line_dedup": {202: unique_line, 203: None},
        "near_duplicates": {204: None},
        "decontamination": {205: f"{clean_prefix} "},
    }

    docs_df, expected = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        texts | dirty_texts,
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        expected = {
            doc_id: text
            for doc_id, text in (expected | changes_by_stage[name]).items()
            if text is not None
        }
        assert docs_df.dtypes == input_dtypes
        expected_rows = {
            (doc_id, text, "aa", None, len(text), "mine", "mine")
            for doc_id, text in expected.items()
        }
        assert set(map(tuple, docs_df.collect())) == expected_rows, name

    tokenizer = load_tokenizer(read_tokenizer_definition(WORD_TOKENIZER))
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    expected_ids = [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in expected.items()
    ]
    assert sorted((row.doc_id, row.ids) for row in encoded_rows) == sorted(expected_ids)


def test_pipeline_handles_empty_corpus(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [])).collect() == []

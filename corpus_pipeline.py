"""Corpus preprocessing pipeline: language filter, line dedup, near-duplicate removal, decontamination, BPE.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage except the
last preserves its input columns and recomputes ``n_chars`` when the text changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.bpe import WordTokenizer
from statmart.llm.decontamination import decontaminate
from statmart.llm.frames import read_table, stored
from statmart.llm.jaccard import drop_near_duplicates
from statmart.llm.language import LanguageIdentifier
from statmart.llm.lines import deduplicate_lines
from statmart.llm.queries import WORD_TOKENIZER


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    identified_df = LanguageIdentifier.fit(docs).identify(_nest_metadata_columns(docs))
    return _restore_metadata_columns(identified_df.filter("NOT rejected"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar lines, keeping the first occurrence, and drop documents this leaves blank."""
    deduplicated_df = deduplicate_lines(_nest_metadata_columns(docs))
    return _restore_metadata_columns(
        deduplicated_df.filter(
            (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
        ),
        docs,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated."""
    return _restore_metadata_columns(
        decontaminate(
            _nest_metadata_columns(docs), read_table(spark, sf_dir, "benchmark")
        ),
        docs,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, the token count ``n_tokens``, and the SHA-256 of the decoded text."""
    tokenized_df = WordTokenizer.from_file(WORD_TOKENIZER).encode(docs, decode=True)
    derived_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return tokenized_df.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _nest_metadata_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _restore_metadata_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs` from `nested_df`, using the updated text and recomputing its length."""
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return nested_df.select(*(column.alias(name) for name, column in columns.items()))

"""Predefined jobs over a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Each job applies one operator to all documents and returns per-document results. Large values, such as lists of ids,
are reduced to digests so that runs can be compared. Jobs that train a model hold out a fixed fraction of the
documents so that model quality can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.bpe import WordTokenizer
from statmart.llm.decontamination import find_contamination
from statmart.llm.frames import read_table
from statmart.llm.jaccard import jaccard_join
from statmart.llm.language import LanguageIdentifier
from statmart.llm.lines import deduplicate_lines
from statmart.llm.ngram_model import NgramModel
from statmart.llm.token_store import read_token_store, write_token_store
from statmart.llm.toxicity import ToxicityModel
from statmart.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo `num_folds`, is `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _packed_id_count() -> Column:
    return F.expr("octet_length(ids) div 4 AS n_tokens")


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's word-level BPE token count, with digests of its token ids and decoded text."""
    encoded_df = WordTokenizer.from_file(tokenizer_file).encode(
        _texts(spark, source), packed=True, decode=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", _packed_id_count(), *digests)


def jaccard_components(
    spark: SparkSession, source: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count, near-duplicate cluster and number of similarity links."""
    return jaccard_join(_texts(spark, source), width, threshold).drop(
        "doc", "first_doc"
    )


def toxicity_scores(spark: SparkSession, source: str, cutoff: float = 0.3) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of a quarter of the documents."""
    docs_df = _texts(spark, source)
    is_held_out = in_fold(2, 4)
    model = ToxicityModel.fit(
        docs_df, read_table(spark, source, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= cutoff).cast("int")
    return model.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, source: str, window: int = 10) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    contamination_df = find_contamination(
        _texts(spark, source), read_table(spark, source, "benchmark"), window
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs_df = read_table(spark, source, "documents")
    is_held_out = in_fold(1, 3)
    predictions_df = LanguageIdentifier.fit(docs_df.filter(~is_held_out)).identify(
        docs_df.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def token_store_round_trip(
    spark: SparkSession,
    source: str,
    path: str | None = None,
    tokenizer_file: str = BYTE_TOKENIZER,
    end_id: int = 0,
) -> DataFrame:
    """Write all documents to a token store, by default in the shared scratch directory, and summarize its contents."""
    path = path or new_scratch_path(spark, "tokens")
    write_token_store(_texts(spark, source), path, tokenizer_file, end_id)
    tokens_df = read_token_store(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", _packed_id_count(), F.crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(_texts(spark, source))


def ngram_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's trigram log-probability, holding out a tenth of the documents from training."""
    docs_df = _texts(spark, source)
    is_held_out = in_fold(0, 10)
    model = NgramModel.fit(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )

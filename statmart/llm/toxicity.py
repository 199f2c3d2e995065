"""Scores toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The features measure the density of terms from two lexicons, their proximity to a second-person pronoun, and the
rates of capitals, punctuation and obfuscated spelling. One lexicon is a fixed list of insults. The other is
learned from the words associated with toxic training documents, regardless of language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.llm.arrays import (
    SortedHashIndex,
    offsets_to_row_indices,
    sorted_unique_per_row,
    run_start_mask,
    to_lists,
    as_uint64,
)
from statmart.llm.frames import (
    with_batch_columns,
    map_batches,
    is_holdout_text,
    slice_batches,
    stored,
    unique_column_name,
)
from statmart.llm.words import ALPHANUMERIC, TokenizedTexts, utf8_bytes

# Common English insults, and the second-person pronouns of English, Spanish, French and German.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "fool",
    "freak",
    "fuck",
    "garbage",
    "hate",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "shit",
    "stupid",
    "trash",
    "ugly",
    "useless",
    "worthless",
)
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "tú",
    "usted",
    "ustedes",
    "tu",
    "toi",
    "vous",
    "dich",
    "dir",
    "dein",
    "euch",
)
# Leetspeak characters and the letters they replace.
_DISGUISES = b"013457@$"
_DISGUISED_LETTERS = b"oieastas"

FEATURES = (
    "log_words",
    *(
        f"{lexicon}_{metric}"
        for lexicon in ("listed", "learnt")
        for metric in ("hits", "density", "kinds", "burst")
    ),
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "disguised_hit_density",
)

_WORD_BYTES = bytes(ALPHANUMERIC[byte] or byte in _DISGUISES for byte in range(256))
_DEOBFUSCATION_TABLE = bytes.maketrans(_DISGUISES, _DISGUISED_LETTERS)
_BURST_WORDS = 50
_CALIBRATION_FOLDS = 4
_MIN_TOXIC_DOCUMENTS = 3
_MIN_LOG_ODDS = 2.0
# G-test critical value: a word independent of the label reaches it with a probability of about 1e-6.
_MIN_TEST_STATISTIC = 24.0
# Approximate upper bound on a split's gain, summed over its rows, from a few mislabelled examples alone.
_CHANCE_GAIN_THRESHOLD = 8.0


def _build_hash_index(words: Sequence[str]) -> SortedHashIndex:
    return SortedHashIndex(
        np.unique(TokenizedTexts.of(pa.array([" ".join(words)]), _WORD_BYTES).hashes())
    )


def _byte_mask(data: bytes, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )


def _hash_deobfuscated_words(words: TokenizedTexts) -> np.ndarray:
    """Hash each word after replacing leetspeak characters with letters."""
    return replace(words, data=words.data.translate(_DEOBFUSCATION_TABLE)).hashes()


@dataclass(frozen=True)
class FeatureExtractor:
    """Computes `FEATURES` for batches of texts."""

    listed: SortedHashIndex
    learnt: SortedHashIndex
    second_person: SortedHashIndex

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts.of(texts, _WORD_BYTES)
        hashes = _hash_deobfuscated_words(words)
        text_indices = offsets_to_row_indices(words.offsets)
        word_counts = np.maximum(words.counts, 1)

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices[positions], minlength=len(texts))

        def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
            result = np.zeros(len(texts))
            np.maximum.at(result, text_indices[positions], values)
            return result

        columns = [np.log1p(words.counts)]
        hits_by_lexicon = []
        for lexicon in (self.listed, self.learnt):
            hits = np.flatnonzero(lexicon.find(hashes) >= 0)
            sorted_hits = hits[np.lexsort((hashes[hits], text_indices[hits]))]
            distinct_hits = sorted_hits[
                run_start_mask(text_indices[sorted_hits], hashes[sorted_hits])
            ]
            window_ends = np.minimum(
                hits + _BURST_WORDS, words.offsets[text_indices[hits] + 1]
            )
            burst_counts = np.searchsorted(hits, window_ends) - np.arange(len(hits))
            columns += [
                count_per_text(hits),
                count_per_text(hits) / word_counts,
                count_per_text(distinct_hits),
                max_per_text(hits, burst_counts),
            ]
            hits_by_lexicon.append(hits)

        hits = np.union1d(*hits_by_lexicon)
        pronouns = np.flatnonzero(self.second_person.find(hashes) >= 0)
        columns += [
            count_per_text(pronouns) / word_counts,
            max_per_text(hits, _pronoun_proximity(hits, pronouns, text_indices)),
        ]

        data, byte_offsets = utf8_bytes(texts)
        for chars in (string.ascii_uppercase, string.punctuation, "!"):
            char_positions = np.flatnonzero(_byte_mask(data, chars.encode()))
            columns.append(
                np.diff(np.searchsorted(char_positions, byte_offsets))
                / np.maximum(np.diff(byte_offsets), 1)
            )

        obfuscated = _find_obfuscated_words(words)
        columns += [
            count_per_text(obfuscated) / word_counts,
            count_per_text(np.intersect1d(obfuscated, hits)) / word_counts,
        ]
        return np.column_stack(columns)


def _pronoun_proximity(
    hits: np.ndarray, pronouns: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse word distance to the nearest pronoun in the same text, or 0 if there is none."""
    if not len(pronouns):
        return np.zeros(len(hits))
    next_indices = np.searchsorted(pronouns, hits)
    neighbors = pronouns.take([next_indices - 1, next_indices], mode="clip")
    return (
        (text_indices[neighbors] == text_indices[hits])
        / np.maximum(abs(neighbors - hits), 1)
    ).max(axis=0)


def _find_obfuscated_words(words: TokenizedTexts) -> np.ndarray:
    """Return the indices of words with a letter next to a leetspeak character or followed by an asterisk."""
    is_letter = _byte_mask(words.data, string.ascii_lowercase.encode())
    after_letter = np.flatnonzero(
        is_letter[:-1] & _byte_mask(words.data, _DISGUISES + b"*")[1:]
    )
    before_letter = np.flatnonzero(
        _byte_mask(words.data, _DISGUISES)[:-1] & is_letter[1:]
    )
    return np.unique(
        np.searchsorted(
            words.starts, np.append(after_letter, before_letter), side="right"
        )
        - 1
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier combining feature extraction, gradient-boosted trees and probability calibration."""

    features: FeatureExtractor
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = 100_000,
        max_terms: int = 5_000,
        trees: int = 12,
        max_depth: int = 3,
        insults: Sequence[str] = INSULTS,
    ) -> ToxicityModel:
        """Train on the documents that `labels` marks by ``doc_id`` as ``toxic`` (1) or not (0).

        At most `max_labels` labels are sampled by a hash of the id. Null labels and ids are ignored, and
        conflicting labels resolve to toxic. Three quarters of the texts are used to learn the lexicon (at most
        `max_terms` words) and train the trees; the rest are held out for calibration. With no training data,
        every score is 0.
        """
        labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        sample = labels_by_doc.agg(
            F.max(F.col("toxic").cast("int") > 0).cast("double").alias("label")
        )
        sample = stored(sample.orderBy(F.xxhash64("doc_id")).limit(max_labels))
        examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        examples = examples.select(
            "text", "label", is_holdout_text(_CALIBRATION_FOLDS).alias("aside")
        )

        learned_hashes = _learn_toxic_lexicon(examples.filter("NOT aside"), max_terms)
        extractor = FeatureExtractor(
            _build_hash_index(insults),
            SortedHashIndex(learned_hashes),
            _build_hash_index(SECOND_PERSON),
        )
        # Add an empty, non-toxic example to the training and holdout sets so that neither is ever empty.
        placeholders = docs.sparkSession.sql(
            "SELECT '' AS text, 0d AS label, explode(array(false, true)) AS aside"
        )
        features_df = stored(
            _with_features(examples.union(placeholders), extractor, "features").drop(
                "text"
            )
        )
        train_df = features_df.filter("NOT aside")
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=3,
            seed=0,
        )
        gbt_model = classifier.setMinInfoGain(
            _CHANCE_GAIN_THRESHOLD / train_df.count()
        ).fit(train_df)
        predictions = _with_raw_probability(
            features_df.filter("aside"), gbt_model, "features", "output"
        )
        toxic_rates = predictions.groupBy("output").agg(
            F.avg("label").alias("label"), F.count("*").alias("examples")
        )
        return cls(
            extractor,
            gbt_model,
            IsotonicRegression(featuresCol="output", weightCol="examples").fit(
                toxic_rates
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic. Null text is scored as an empty string."""
        features_col, output_col, calibrated_col = (
            unique_column_name(docs, name)
            for name in ("features", "output", "calibrated")
        )
        predictions = _with_raw_probability(
            _with_features(docs, self.features, features_col),
            self.trees,
            features_col,
            output_col,
        )
        params = {
            self.calibration.featuresCol: output_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored = self.calibration.transform(predictions, params)
        return scored.withColumn("score", F.col(calibrated_col)).drop(
            features_col, output_col, calibrated_col
        )


def _with_features(
    docs: DataFrame, extractor: FeatureExtractor, output_col: str
) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> list:
        return [
            to_lists(
                extractor(batch["text"]).ravel(),
                len(FEATURES) * np.arange(len(batch) + 1),
            )
        ]

    return with_batch_columns(
        docs, extract_features, f"{output_col} array<double>"
    ).withColumn(output_col, array_to_vector(F.col(output_col)))


def _with_raw_probability(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    """Add the uncalibrated probability, rounded so that calibration does not overfit to negligible differences."""
    disabled_outputs = {trees.rawPredictionCol: "", trees.predictionCol: ""}
    predictions = trees.transform(
        df,
        {
            trees.featuresCol: features_col,
            trees.probabilityCol: output_col,
            **disabled_outputs,
        },
    )
    return predictions.withColumn(
        output_col, F.round(vector_to_array(F.col(output_col))[1], 2)
    )


def _learn_toxic_lexicon(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of words associated with toxic documents, selected by log odds ratio and G-test."""

    def count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "text", 2**22):
            words = TokenizedTexts.of(batch["text"], _WORD_BYTES)
            hashes, offsets = sorted_unique_per_row(
                _hash_deobfuscated_words(words), words.offsets
            )
            terms, term_indices, doc_counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                term_indices,
                np.repeat(batch["label"].to_numpy(), np.diff(offsets)),
                len(terms),
            )
            yield [terms, toxic_counts, doc_counts - toxic_counts]

    label_counts = dict(examples.groupBy("label").count().collect())
    total_toxic = label_counts.get(1.0, 0)
    total_clean = label_counts.get(0.0, 0)
    partial_counts = map_batches(
        examples.select("text", "label"),
        count_document_frequencies,
        "term long, toxic double, clean double",
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    cells = [toxic, clean, total_toxic - toxic, total_clean - clean]
    marginals = [
        cells[0] + cells[1],
        cells[2] + cells[3],
        F.lit(total_toxic),
        F.lit(total_clean),
    ]
    g_statistic = 2 * (
        sum(map(_x_log_x, cells))
        - sum(map(_x_log_x, marginals))
        + _x_log_x(F.lit(total_toxic + total_clean))
    )
    log_odds = F.log(
        (cells[0] + 0.5) * (cells[3] + 0.5) / ((cells[1] + 0.5) * (cells[2] + 0.5))
    )
    is_toxic_term = (
        (toxic >= _MIN_TOXIC_DOCUMENTS)
        & (log_odds >= _MIN_LOG_ODDS)
        & (g_statistic >= _MIN_TEST_STATISTIC)
    )
    return np.sort(
        as_uint64(
            term_counts.filter(is_toxic_term)
            .orderBy(g_statistic.desc(), "term")
            .limit(max_terms)
            .toArrow()["term"]
        )
    )


def _x_log_x(count: Column) -> Column:
    return F.when(count > 0, count * F.log(count)).otherwise(0.0)

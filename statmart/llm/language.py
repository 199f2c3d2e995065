"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy, in bits per character. It is
rejected if even that model fits it worse than nearly all of the holdout documents used for calibration.

Texts are normalised by lowercasing letters and collapsing each run of other characters to one space. N-grams are
stored as sorted hash arrays with a weight for each language that contains them, so one lookup covers all languages.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_lists,
)
from statmart.llm.frames import (
    with_batch_columns,
    map_batches,
    is_holdout_text,
    slice_batches,
    stored,
    stored_narrow,
)

UNDETERMINED = "und"
_SPACE, _BEFORE_TEXT = 0x20, 0x02
_NUM_CODE_POINTS = 0x110000
_CALIBRATION_FOLDS = 10
_DISCOUNT = 0.75
_BUFFERED_NGRAMS = 2**20
# Above roughly this many characters, variation in cross-entropy comes from topic rather than sampling noise.
_STABLE_ENTROPY_LENGTH = 200
# Minimum excess bits per character allowed for a long text, even if the calibration documents are very uniform.
_MIN_TOLERANCE = 0.5


@dataclass(frozen=True)
class _SymbolStream:
    """Normalised texts concatenated into one symbol stream. N-gram ``i`` is ``symbols[i : i + order]``.

    Each text is preceded by ``order - 1`` padding symbols. N-grams that end in padding do not belong to any text.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray
    order: int

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _SymbolStream:
        padding = " " * (order - 1)
        decoded = (
            text.decode(errors="replace")
            for text in texts.fill_null("").cast(pa.binary()).to_pylist()
        )
        padded = [f"{padding}{text} " for text in decoded]
        code_points = np.frombuffer(
            ("".join(padded) + padding).encode("utf-32-le"), np.int32
        )
        offsets = lengths_to_offsets([len(text) for text in padded])

        symbol_lookup = np.full(code_points.max() + 1, _SPACE, np.uint32)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            if unicodedata.category(chr(code_point))[0] in "LM":
                symbol_lookup[code_point] = ord(chr(code_point).lower()[0])
        symbols = symbol_lookup.take(code_points)
        symbols[concat_ranges(offsets, np.full(len(offsets), order - 1))] = _BEFORE_TEXT
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= symbols[:-1] != _SPACE
        has_letter = np.array([any(map(str.isalpha, text)) for text in padded])
        return cls(
            symbols[keep_mask],
            lengths_to_offsets(row_sums(keep_mask[: offsets[-1]], offsets)),
            has_letter,
            order,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - (self.order - 1)

    def distinct_ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams, one per row, and the row index of the n-gram at each position."""
        return _factorize_rows(
            np.lib.stride_tricks.sliding_window_view(self.symbols, self.order)
        )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_hashes = pd.factorize(_hash_rows(rows), size_hint=2**14)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return rows[unique_indices], codes


@dataclass(frozen=True)
class _NgramCounts:
    """Positive counts of distinct rows, where each row is a language index followed by an n-gram's symbols."""

    rows: np.ndarray
    values: np.ndarray

    def context_totals(self) -> _NgramCounts:
        contexts, context_indices = _factorize_rows(self.rows[:, :-1])
        return _NgramCounts(contexts, np.bincount(context_indices, self.values))

    def continuations(self) -> _NgramCounts:
        """Return continuation counts: the number of distinct symbols that precede each (n-1)-gram suffix."""
        suffixes, suffix_indices = _factorize_rows(np.delete(self.rows, 1, axis=1))
        return _NgramCounts(suffixes, np.bincount(suffix_indices))


@dataclass(frozen=True)
class _WeightTable:
    """Per-language weights for rows of symbols, sorted by row hash. Missing entries use the language's default."""

    index: SortedHashIndex
    offsets: np.ndarray
    languages: np.ndarray
    weights: np.ndarray
    defaults: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, weights: np.ndarray, defaults: np.ndarray
    ) -> _WeightTable:
        """Build a table from rows in the `_NgramCounts` layout."""
        hashes = mix64(_hash_rows(rows[:, 1:]))
        order = np.argsort(hashes)
        unique_hashes, sizes = np.unique(hashes, return_counts=True)
        weights = weights[order].astype(np.float32)
        defaults = defaults.astype(np.float32)
        return cls(
            SortedHashIndex(unique_hashes),
            lengths_to_offsets(sizes),
            rows[order, 0],
            weights,
            defaults,
        )

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        positions = self.index.find(mix64(_hash_rows(rows)))
        matched_rows = np.flatnonzero(positions >= 0)
        starts = self.offsets[positions[matched_rows]]
        sizes = self.offsets[positions[matched_rows] + 1] - starts
        entries = concat_ranges(starts, sizes)
        weights = np.tile(self.defaults, (len(rows), 1))
        weights[np.repeat(matched_rows, sizes), self.languages[entries]] = self.weights[
            entries
        ]
        return weights


@dataclass(frozen=True)
class KneserNey:
    """Kneser-Ney model where, at each order, ``P(c | h) = discounted[h c] + interpolation[h] * P(c | h[1:])``."""

    discounted: list[_WeightTable]
    interpolation: list[_WeightTable]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Estimate a model from distinct n-grams (one per row) and their counts (one column per language).

        Lower orders use continuation counts (distinct preceding symbols) instead of occurrence counts.
        """
        ngram_indices, language_indices = np.nonzero(counts)
        top_counts = _NgramCounts(
            np.column_stack([language_indices, ngrams[ngram_indices]]).astype(
                np.uint32
            ),
            counts[ngram_indices, language_indices],
        )
        return cls._smoothed(
            top_counts,
            top_counts.context_totals(),
            top_counts.continuations(),
            counts.shape[1],
        )

    @classmethod
    def _smoothed(
        cls,
        top_counts: _NgramCounts,
        context_totals: _NgramCounts,
        continuations: _NgramCounts,
        num_languages: int,
    ) -> KneserNey:
        """Smooth possibly pruned top-order counts, using the unpruned context totals and continuation counts.

        A context's interpolation weight is the probability mass not assigned to its retained n-grams.
        """
        levels = [(top_counts, context_totals)]
        while continuations.rows.shape[1] > 1:
            levels.insert(0, (continuations, continuations.context_totals()))
            continuations = continuations.continuations()
        discounted, interpolation = [], []
        for ngrams, contexts in levels:
            context_indices = pd.Index(_hash_rows(contexts.rows)).get_indexer(
                _hash_rows(ngrams.rows[:, :-1])
            )
            discounted_probs = (ngrams.values - _DISCOUNT) / contexts.values[
                context_indices
            ]
            remaining_mass = 1 - np.bincount(
                context_indices, discounted_probs, len(contexts.rows)
            )
            discounted.append(
                _WeightTable.of(ngrams.rows, discounted_probs, np.zeros(num_languages))
            )
            interpolation.append(
                _WeightTable.of(contexts.rows, remaining_mass, np.ones(num_languages))
            )
        return cls(discounted, interpolation)

    @property
    def order(self) -> int:
        return len(self.discounted)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context, for each language."""
        probabilities = 1 / _NUM_CODE_POINTS
        for length, (discounted, interpolation) in enumerate(
            zip(self.discounted, self.interpolation), start=1
        ):
            probabilities = (
                discounted[ngrams[:, -length:]]
                + interpolation[ngrams[:, -length:-1]] * probabilities
            )
        return probabilities

    def cross_entropies(self, stream: _SymbolStream) -> np.ndarray:
        """Return the cross-entropy in bits per symbol for each text and language."""
        ngrams, ngram_indices = stream.distinct_ngrams()
        bits = -np.log2(
            np.maximum(self.probabilities(ngrams), np.finfo(np.float32).tiny)
        )
        bits[ngrams[:, -1] == _BEFORE_TEXT] = 0
        bits_by_language = bits.T.astype(np.float64, "C")
        total_bits = [
            row_sums(ngram_bits.take(ngram_indices), stream.offsets, np.float64)
            for ngram_bits in bits_by_language
        ]
        return np.column_stack(total_bits) / stream.lengths[:, None]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with a baseline cross-entropy per language and a tolerance above it for rejecting texts."""

    languages: list[str]
    models: KneserNey
    usual_bits: np.ndarray
    tolerance: float = math.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        false_rejection_rate: float = 0.002,
        max_weights: int = 2**22,
    ) -> LanguageIdentifier:
        """Train on all documents that have both ``text`` and ``lang``.

        Calibration models are trained on 90% of the texts and score the 10% holdout, and the tolerance is set to
        reject `false_rejection_rate` of that holdout. The final models are trained on all texts. They hold at most
        `max_weights` top-order weights (n-grams times languages); above that, the n-grams that are rarest within
        their language are pruned and back off to lower orders. Context totals and lower orders are computed from
        all n-grams and never pruned. With no training data, every text is classified as undetermined.
        """
        if order < 2:
            raise ValueError(f"order must be at least 2, not {order}")
        labelled_docs = docs.where(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"),
            "text",
            is_holdout_text(_CALIBRATION_FOLDS).alias("aside"),
        )
        ngram_counts = stored_narrow(_count_ngrams(labelled_docs, order))
        languages = sorted(
            row.lang for row in ngram_counts.select("lang").distinct().collect()
        )
        if not languages:
            empty_models = KneserNey.estimate(
                np.zeros((0, 2), np.uint32), np.zeros((0, 1))
            )
            return cls([UNDETERMINED], empty_models, np.full(1, np.inf))
        model_counts = _collect_model_counts(
            ngram_counts, languages, order, max_weights
        )
        final_models, calibration_models = (
            KneserNey._smoothed(*counts, len(languages))
            for counts in zip(*model_counts)
        )
        uncalibrated = cls(
            languages, calibration_models, np.full(len(languages), np.inf)
        )
        calibrated = uncalibrated._calibrated(
            labelled_docs.where("aside").select("text"), false_rejection_rate
        )
        return replace(calibrated, models=final_models)

    def _calibrated(
        self, holdout_docs: DataFrame, false_rejection_rate: float
    ) -> LanguageIdentifier:
        predictions = stored(
            self.identify(holdout_docs)
            .drop("text")
            .where(F.col("lang_pred") != UNDETERMINED)
        )
        medians = predictions.groupBy("lang_pred").agg(
            F.percentile_approx("cross_entropy", 0.5).alias("usual")
        )
        median_by_language = dict(medians.collect())
        if not median_by_language:
            return self
        excess = _excess_cross_entropy(
            F.col("cross_entropy"), F.col("usual"), F.col("n_symbols")
        )
        quantile = (
            predictions.join(medians, "lang_pred")
            .agg(F.percentile_approx(excess, 1 - false_rejection_rate))
            .first()[0]
        )
        baseline_bits = np.array(
            [median_by_language.get(language, np.inf) for language in self.languages]
        )
        return replace(
            self, usual_bits=baseline_bits, tolerance=max(quantile, _MIN_TOLERANCE)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language and confidence columns, using only ``text``.

        ``lang_pred`` is the language with the lowest ``cross_entropy``, in bits per symbol over ``n_symbols``; ties
        are broken by language name. ``score`` is its confidence from 0 to 1, normalised across languages.
        ``rejected`` means no language fits well enough; a language without calibration documents never rejects. A
        text that is null or has no letters is ``und`` and rejected, with a score of 0 and a null cross-entropy.
        """
        schema = "lang_pred string, score double, cross_entropy double, n_symbols long, rejected boolean"
        return with_batch_columns(
            docs, lambda batch: self._identify(batch["text"]), schema
        )

    def _identify(self, texts: pa.Array) -> list:
        stream = _SymbolStream.of(texts, self.models.order)
        entropies = self.models.cross_entropies(stream)
        lengths = stream.lengths
        has_letter = stream.has_letter
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        # Neighbouring characters are highly correlated, so scale the evidence by the square root of the length.
        score = 1 / np.exp2(
            (min_entropies[:, None] - entropies) * np.sqrt(lengths)[:, None]
        ).sum(axis=1)
        rejected = ~has_letter | (
            _excess_cross_entropy(min_entropies, self.usual_bits[best_indices], lengths)
            > self.tolerance
        )
        labels = np.where(
            has_letter, np.array(self.languages, object)[best_indices], UNDETERMINED
        )
        return [
            labels,
            np.where(labels == UNDETERMINED, 0.0, score),
            pa.array(min_entropies, mask=~has_letter),
            lengths,
            rejected,
        ]


def _excess_cross_entropy(bits, baseline_bits, length):
    """Return bits per symbol above the baseline, scaled down for short texts, whose cross-entropy varies more."""
    return (bits - baseline_bits) * (length / (length + _STABLE_ENTROPY_LENGTH)) ** 0.5


def _count_ngrams(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Count occurrences by ``lang`` and ``ngram``, in all texts (``count``) and the holdout (``count_aside``)."""

    def merge_counts(group_key: tuple, buffer: list[tuple]) -> list:
        ngrams, ngram_indices = _factorize_rows(
            np.concatenate([rows for rows, _ in buffer])
        )
        counts = np.bincount(
            ngram_indices, np.concatenate([counts for _, counts in buffer])
        ).astype(np.int64)
        symbols = to_lists(
            ngrams.ravel().astype(np.int32), order * np.arange(len(ngrams) + 1)
        )
        return [
            *(pa.repeat(value, len(ngrams)) for value in group_key),
            symbols,
            counts,
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            groups = (
                batch.select(["lang", "aside"])
                .to_pandas()
                .groupby(["lang", "aside"])
                .indices
            )
            for (lang, is_holdout), row_indices in groups.items():
                buffer = []
                for batch_slice in slice_batches([batch.take(row_indices)], "text"):
                    stream = _SymbolStream.of(batch_slice["text"], order)
                    ngrams, ngram_indices = stream.distinct_ngrams()
                    in_valid_text = np.repeat(
                        stream.has_letter, np.diff(stream.offsets)
                    )
                    counts = np.bincount(
                        ngram_indices[in_valid_text], minlength=len(ngrams)
                    )
                    is_observed = (ngrams[:, -1] != _BEFORE_TEXT) & (counts > 0)
                    buffer.append((ngrams[is_observed], counts[is_observed]))
                    if sum(len(counts) for _, counts in buffer) >= _BUFFERED_NGRAMS:
                        yield merge_counts((lang, bool(is_holdout)), buffer)
                        buffer = []
                if buffer:
                    yield merge_counts((lang, bool(is_holdout)), buffer)

    partial_counts = map_batches(
        labelled_docs,
        count_partition,
        "lang string, aside boolean, ngram array<int>, count long",
    )
    holdout_count = F.when(F.col("aside"), F.col("count")).otherwise(0)
    return partial_counts.groupBy("lang", "ngram").agg(
        F.sum("count").alias("count"), F.sum(holdout_count).alias("count_aside")
    )


def _collect_model_counts(
    ngram_counts: DataFrame, languages: list[str], order: int, max_weights: int
) -> list[list[_NgramCounts]]:
    """Collect n-gram counts pruned to `max_weights`, plus the unpruned context totals and continuation counts.

    Each is returned as a pair: counts over all texts, and counts excluding the holdout.
    """
    counts = ngram_counts.select(
        "lang",
        "ngram",
        "count",
        (F.col("count") - F.col("count_aside")).alias("count_trial"),
    )
    count_cols = ["count", "count_trial"]

    def aggregate_by_slice(
        start: int, aggregate: Callable[[Column], Column]
    ) -> DataFrame:
        ngram_slice = F.slice("ngram", start, order - 1).alias("ngram")
        return counts.groupBy("lang", ngram_slice).agg(
            *(aggregate(F.col(name)).alias(name) for name in count_cols)
        )

    def collect_counts(df: DataFrame, ngram_length: int) -> list[_NgramCounts]:
        table = df.toArrow()
        symbols = (
            table["ngram"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, ngram_length)
        )
        rows = np.column_stack(
            [pd.Index(languages).get_indexer(table["lang"].to_pandas()), symbols]
        ).astype(np.uint32)
        return [
            _NgramCounts(rows[values > 0], values[values > 0])
            for values in (table[name].to_numpy() for name in count_cols)
        ]

    language_totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    max_relative_freq = F.max(F.col("count") / F.col("total")).alias("weight")
    ranked_ngrams = (
        counts.join(language_totals, "lang")
        .groupBy("ngram")
        .agg(max_relative_freq)
        .orderBy(F.desc("weight"), "ngram")
    )
    retained_counts = counts.join(
        ranked_ngrams.limit(max_weights // len(languages)), "ngram", "left_semi"
    )
    context_totals = aggregate_by_slice(1, F.sum)
    continuations = aggregate_by_slice(2, lambda count: F.count_if(count > 0))
    return [
        collect_counts(retained_counts, order),
        collect_counts(context_totals, order - 1),
        collect_counts(continuations, order - 1),
    ]

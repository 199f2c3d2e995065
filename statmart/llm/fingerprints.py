"""I-Match document fingerprints with randomised lexicons.

The lexicon contains the terms whose inverse document frequency (IDF) falls within a range: more frequent terms
are uninformative, and rarer ones are mostly typos and identifiers. A signature is the hash of a document's sorted
distinct lexicon terms (Chowdhury et al., 2002). Additional signatures use random subsets of the lexicon and are
unaffected by edits to terms outside their subset (Kolcz et al., 2004). Subset sizes range from two thirds of the
lexicon to a tiny fraction, so some signatures still match after heavy edits to long documents.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.llm.arrays import (
    SortedHashIndex,
    chain,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    sorted_unique_per_row,
    as_uint64,
)
from statmart.llm.counting import count_keys
from statmart.llm.frames import slice_batches, stored
from statmart.llm.words import ALPHANUMERIC, TokenizedTexts

MAX_LEXICON_TERMS = 2**22
_SIGNATURE_DIGITS = 16
_EMPTY_SIGNATURE = "0" * _SIGNATURE_DIGITS
_DENSEST_SUBSET = 2 / 3
_SPARSEST_SUBSET = 1 / 1024


def _hash_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    return sorted_unique_per_row(words.hashes(), words.offsets)


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the selected terms. Bit ``s`` of a term's `membership` mask is set if it is in subset ``s``."""

    terms: SortedHashIndex
    membership: np.ndarray
    subsets: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        min_idf: float = 2.0,
        max_idf: float = 9.0,
        num_subsets: int = 48,
        seed: int = 0,
    ) -> Lexicon:
        """Build a lexicon from the terms with ``min_idf <= ln(document count / document frequency) <= max_idf``.

        Regardless of corpus size, the lexicon has at most ``exp(max_idf)`` times the average number of distinct
        terms per document. Raises ValueError if it exceeds `MAX_LEXICON_TERMS`. Subset 0 is the full lexicon.
        """
        if not 1 <= num_subsets <= 64:
            raise ValueError(f"subsets must be from 1 to 64, not {num_subsets}")
        num_docs = docs.count()
        min_doc_freq = int(num_docs * np.exp(-max_idf))
        doc_freqs = count_keys(
            docs, lambda texts: _hash_distinct_terms(texts)[:1], ["term"], min_doc_freq
        )
        selected_terms = stored(
            doc_freqs.filter(
                F.log(num_docs / F.col("count")).between(min_idf, max_idf)
            ).select("term")
        )
        if (num_terms := selected_terms.count()) > MAX_LEXICON_TERMS:
            raise ValueError(
                f"the band keeps {num_terms} terms, more than {MAX_LEXICON_TERMS}; lower max_idf"
            )
        terms = np.sort(as_uint64(selected_terms.toArrow()["term"]))
        membership = np.ones(len(terms), np.uint64)
        for subset, fraction in enumerate(
            np.geomspace(_DENSEST_SUBSET, _SPARSEST_SUBSET, num_subsets - 1), start=1
        ):
            membership[
                chain(terms, np.uint64(64 * seed + subset)) < int(fraction * 2**64)
            ] |= np.uint64(1 << subset)
        return cls(SortedHashIndex(terms), membership, num_subsets)

    def fingerprint(self, text: Column | str) -> Column:
        """Return a deterministic fingerprint of the text: dash-separated signatures of 16 hex digits each.

        A signature is all zeros if the text has no terms in that subset. If the text has no lexicon terms at all,
        the first signature hashes all of its terms instead, so it only matches texts with the same terms.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch([texts], ["text"])], "text")
            rows = (
                row
                for batch in batches
                for row in self._signatures(batch["text"]).astype(">u8")
            )
            return pa.array([row.tobytes().hex("-", 8) for row in rows], pa.string())

        return F.arrow_udf(compute_fingerprints, "string")(text)

    def _signatures(self, texts: pa.Array) -> np.ndarray:
        terms, offsets = _hash_distinct_terms(texts)
        term_indices = self.terms.find(terms)
        matched_terms = terms[term_indices >= 0]
        matched_offsets = lengths_to_offsets(row_sums(term_indices >= 0, offsets))
        membership = self.membership[term_indices[term_indices >= 0]]
        signatures = np.empty((len(texts), self.subsets), np.uint64)
        for subset in range(self.subsets):
            member_indices = np.flatnonzero((membership & np.uint64(1 << subset)) != 0)
            subset_offsets = np.searchsorted(member_indices, matched_offsets)
            ranks = concat_ranges(1, np.diff(subset_offsets)).view(np.uint64)
            signatures[:, subset] = row_sums(
                chain(ranks, matched_terms[member_indices]), subset_offsets, np.uint64
            )
        for row in np.flatnonzero(np.diff(matched_offsets) == 0):
            signatures[row, 0] = xxhash.xxh64_intdigest(
                terms[offsets[row] : offsets[row + 1]].tobytes()
            )
        return signatures


def fingerprint_documents(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Add a ``fingerprint`` column, fitting a lexicon on `docs` if none is given."""
    return docs.withColumn(
        "fingerprint", (lexicon or Lexicon.fit(docs)).fingerprint("text")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets in which neither text has a term."""
    matches = F.zip_with(
        F.split(left, "-"),
        F.split(right, "-"),
        lambda a, b: F.when((a != _EMPTY_SIGNATURE) | (b != _EMPTY_SIGNATURE), a == b),
    )
    comparisons = F.array_compact(matches)
    return F.size(F.array_remove(comparisons, False)) / F.size(comparisons)

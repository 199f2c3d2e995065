"""Task-local index-level and answer-level skipping for the Jaccard join.

Both follow Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). Sets are sorted arrays of
64-bit tokens, and thresholds are `Fraction` values so that all comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from fractions import Fraction

import numpy as np

from statmart.llm.arrays import (
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    weighted_slices,
)

_PAIRS_PER_STEP = 2**19
_TOKENS_PER_PRODUCT = 2**12


def _ceil_multiply(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-values * factor.numerator // factor.denominator)


def min_prefix_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the number of prefix tokens a set must share with a larger set to form a candidate pair.

    Unrelated long texts often share one rare shingle, but seldom several.
    """
    return np.minimum(
        1 + np.sqrt(sizes).astype(np.int64) // 4, _ceil_multiply(sizes, threshold)
    )


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix lengths guaranteed to contain `min_prefix_overlap` tokens of any similar set."""
    return (
        sizes - _ceil_multiply(sizes, threshold) + min_prefix_overlap(sizes, threshold)
    )


def probe_posting_lists(
    tokens: np.ndarray,
    family_ids: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    threshold: Fraction,
) -> Iterator[list[np.ndarray]]:
    """Generate candidate pairs of set families that share a prefix token, given complete posting lists.

    Each posting records a family, the size of one of its sets and the token's position in that set. Each list is
    split into blocks by set size and sorted by position. A posting probes only the blocks of larger sets allowed by
    its own position, and skips the rest of a block once too few tokens remain to reach the required overlap.
    Yields the columns ``one``, ``other`` and ``needed`` (the pair's minimum prefix overlap).
    """
    list_ids = np.cumsum(run_start_mask(tokens))
    order = np.lexsort((positions, family_ids, sizes, list_ids))
    order = order[run_start_mask(list_ids[order], sizes[order], family_ids[order])]
    order = order[np.lexsort((positions[order], sizes[order], list_ids[order]))]
    list_ids = list_ids[order]
    family_ids = family_ids[order]
    sizes = sizes[order]
    positions = positions[order]

    is_block_start = run_start_mask(list_ids, sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    block_keys = (list_ids << 32 | sizes)[block_starts]
    posting_keys = block_ids << 32 | positions

    min_overlaps = min_prefix_overlap(sizes, threshold)
    overlap_ratio = threshold / (1 + threshold)
    max_overlaps = sizes - positions + min_overlaps - 1
    max_sizes = np.minimum(
        -_ceil_multiply(-sizes, 1 / threshold),
        -_ceil_multiply(-max_overlaps, 1 / overlap_ratio) - sizes,
    )
    end_blocks = np.searchsorted(
        block_keys, list_ids << 32 | np.clip(max_sizes, 0, 2**32 - 1), side="right"
    )
    block_counts = np.maximum(end_blocks - block_ids, 0)

    for posting_slice in weighted_slices(block_counts, _PAIRS_PER_STEP):
        probes = np.repeat(
            np.arange(posting_slice.start, posting_slice.stop),
            block_counts[posting_slice],
        )
        blocks = concat_ranges(block_ids[posting_slice], block_counts[posting_slice])
        other_sizes = sizes[block_starts[blocks]]
        max_positions = (
            other_sizes
            - _ceil_multiply(sizes[probes] + other_sizes, overlap_ratio)
            + min_overlaps[probes]
            - 1
        )
        starts = np.maximum(block_starts[blocks], probes + 1)
        counts = np.maximum(
            np.searchsorted(posting_keys, blocks << 32 | max_positions, side="right")
            - starts,
            0,
        )
        for probe_slice in weighted_slices(counts, _PAIRS_PER_STEP):
            pair_probes = np.repeat(probes[probe_slice], counts[probe_slice])
            left = family_ids[pair_probes]
            right = family_ids[concat_ranges(starts[probe_slice], counts[probe_slice])]
            pairs = np.stack(
                [
                    min_overlaps[pair_probes],
                    list_ids[pair_probes],
                    np.maximum(left, right),
                    np.minimum(left, right),
                ]
            )
            pairs = pairs[:, np.lexsort(pairs)]
            pairs = pairs[:, run_start_mask(*pairs[1:]) & (pairs[2] != pairs[3])]
            yield [pairs[3], pairs[2], pairs[0]]


@dataclass(frozen=True)
class Tile:
    """A group of similar sets, delta-encoded against one of them (the anchor).

    Delta ``i`` adds ``tokens[i]`` to set ``members[i]`` if ``signs[i]`` is 1, and removes it if the sign is -1.
    All fields are arrays of 64-bit integers.
    """

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    anchor: np.ndarray
    members: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(
        cls,
        set_ids: np.ndarray,
        copies: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
    ) -> Tile:
        """Delta-encode a ragged array of non-empty sets, using the first set as the anchor."""
        anchor = np.sort(tokens[: offsets[1]])
        row_indices = offsets_to_row_indices(offsets)
        anchor_indices = np.searchsorted(anchor, tokens)
        in_anchor = anchor.take(anchor_indices, mode="clip") == tokens
        is_missing = np.ones((len(set_ids), len(anchor)), bool)
        is_missing[row_indices[in_anchor], anchor_indices[in_anchor]] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        members = np.append(row_indices[~in_anchor], missing_rows)
        delta_tokens = np.append(tokens[~in_anchor], anchor[missing_cols])
        signs = np.repeat(
            [1, -1], [len(members) - len(missing_rows), len(missing_rows)]
        )
        order = np.argsort(delta_tokens)
        return cls(
            set_ids,
            copies,
            np.diff(offsets),
            anchor,
            members[order],
            delta_tokens[order],
            signs[order],
        )

    @classmethod
    def from_fields(cls, fields: list[bytes]) -> Tile:
        return cls(*(np.frombuffer(field, np.int64) for field in fields))

    def to_fields(self) -> list[bytes]:
        return [field.astype(np.int64).tobytes() for field in astuple(self)]

    def overlaps(self, other: Tile) -> np.ndarray:
        """Return the pairwise intersection sizes between the sets of this tile and those of `other`.

        The anchors are intersected once. Each pair's overlap is derived from that result by matching each side's
        deltas against the other side's anchor and deltas.
        """
        anchor_overlap = _isin_sorted(other.anchor, self.anchor).sum()
        overlaps = (
            anchor_overlap
            + self._gain_against(other.anchor)[:, None]
            + other._gain_against(self.anchor)
        )
        if other is self:
            # A delta unique to one set only affects that set's overlap with itself, which is simply its size.
            overlaps += self._gain_between_differences(
                self, np.unique(self.tokens[~run_start_mask(self.tokens)])
            )
            np.fill_diagonal(overlaps, self.sizes)
            return overlaps
        return overlaps + self._gain_between_differences(
            other, np.intersect1d(self.tokens, other.tokens)
        )

    def links(self, other: Tile, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the set pairs whose Jaccard similarity meets `threshold`, excluding self-pairs."""
        overlaps = self.overlaps(other)
        union_sizes = self.sizes[:, None] + other.sizes - overlaps
        is_similar = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        return is_similar & (self.set_ids[:, None] != other.set_ids)

    def _gain_against(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.members,
            self.signs * _isin_sorted(tokens, self.tokens),
            len(self.sizes),
        ).astype(np.int64)

    def _gain_between_differences(
        self, other: Tile, common_tokens: np.ndarray
    ) -> np.ndarray:
        gain = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(common_tokens), _TOKENS_PER_PRODUCT):
            tokens = common_tokens[start : start + _TOKENS_PER_PRODUCT]
            gain += (self._sign_matrix(tokens) @ other._sign_matrix(tokens).T).astype(
                np.int64
            )
        return gain

    def _sign_matrix(self, tokens: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self.tokens, tokens)
        counts = np.searchsorted(self.tokens, tokens, side="right") - starts
        delta_indices = concat_ranges(starts, counts)
        matrix = np.zeros((len(self.sizes), len(tokens)), np.float32)
        matrix[
            self.members[delta_indices], np.repeat(np.arange(len(tokens)), counts)
        ] = self.signs[delta_indices]
        return matrix


def _isin_sorted(sorted_tokens: np.ndarray, query_tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, query_tokens), mode="clip")
        == query_tokens
    )


def summarize_links(left: Tile, right: Tile, threshold: Fraction) -> list[np.ndarray]:
    """Summarize the similarity links between two tiles as connected components.

    Returns each linked set's id, the smallest set id in its component and its number of linked documents. This
    preserves connectivity and link counts with one row per set instead of one per pair.
    """
    links = left.links(right, threshold)
    sentinel = np.iinfo(np.int64).max
    left_roots = left.set_ids
    right_roots = right.set_ids
    while True:
        right_roots = np.minimum(
            right_roots, np.where(links, left_roots[:, None], sentinel).min(axis=0)
        )
        updated_roots = np.minimum(
            left_roots, np.where(links, right_roots, sentinel).min(axis=1)
        )
        if (updated_roots == left_roots).all():
            break
        left_roots = updated_roots
    summary = np.stack([left.set_ids, left_roots, links @ right.copies])
    if right is not left:
        summary = np.hstack(
            [summary, [right.set_ids, right_roots, left.copies @ links]]
        )
    return list(summary[:, summary[2] > 0])

"""Exact Jaccard similarity self-join of documents on word shingles, using set-relation skipping.

1. Order shingles globally, rarest first, and deduplicate documents with identical shingle sets.
2. Group sets with similar prefixes into families, and split each family into tiles of bounded size. Any number of
   near duplicates falls into the same few families, and the prefix index references families rather than sets.
3. Probe the index for candidate family pairs, using positional filtering to skip whole blocks of posting lists.
4. Verify each pair of their tiles in one step, deriving the results for all sets from those of two anchors.

Families are only an optimisation. Every similar pair of sets is within a family or a candidate pair, so no link is
missed. Document pairs are never enumerated; tasks emit each set's link count and one set that it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.arrays import (
    GOLDEN_GAMMA,
    chain,
    from_arrow_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    sorted_unique_per_row,
    run_start_mask,
    to_lists,
)
from statmart.llm.components import connected_components
from statmart.llm.counting import count_hash_buckets
from statmart.llm.frames import (
    with_batch_columns,
    map_batches,
    row_key,
    stored,
    stored_narrow,
    unique_column_name,
    with_group_aggregates,
)
from statmart.llm.set_relations import (
    Tile,
    prefix_lengths,
    probe_posting_lists,
    summarize_links,
)
from statmart.llm.words import NON_SPACE, TokenizedTexts

_CLASS_SHIFT = 59
_REPEATED_CLASSES = 12
_UNREPEATED_CLASSES = 2 ** (64 - _CLASS_SHIFT) - _REPEATED_CLASSES
_SHINGLES_PER_TILE = 2**18


@dataclass(frozen=True)
class _Shingles:
    """Shingles of `width` consecutive words for a batch of texts. A shorter non-empty text forms one shingle."""

    words: TokenizedTexts
    width: int

    @property
    def counts(self) -> np.ndarray:
        return np.maximum(self.words.counts - self.width + 1, self.words.counts > 0)

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        return mix64(self.polynomials(word_hashes, GOLDEN_GAMMA))

    def polynomials(self, word_values: np.ndarray, base: int) -> np.ndarray:
        """Evaluate a polynomial at `base` for each shingle, using its word values as coefficients."""
        # Zero-pad each text so that a short final shingle does not read into the next text.
        padded = np.insert(
            word_values, np.repeat(self.words.offsets[1:], self.width), 0
        )
        sums = padded[: len(padded) - self.width + 1].copy()
        for shift in range(1, self.width):
            sums *= base
            sums += padded[shift : shift + len(sums)]
        return sums[
            concat_ranges(
                self.words.offsets[:-1] + self.width * np.arange(len(self.counts)),
                self.counts,
            )
        ]


@dataclass(frozen=True)
class _Shingler:
    """Converts texts to sorted token sets. A token is a shingle's frequency class followed by 59 bits of its hash.

    A fixed-size counter table identifies frequent words and shingles. It cannot rank the remaining shingles of a
    large corpus, so those are assigned to the lower classes based on the frequency of their words.
    """

    width: int
    levels: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, width: int, counter_bits: int) -> _Shingler:
        """Fit frequency levels. Level 0 covers hash collision noise; each higher level spans a factor of four."""

        def hash_words_and_shingles(texts: pa.Array) -> np.ndarray:
            words = TokenizedTexts.of(texts, NON_SPACE)
            word_hashes = words.hashes()
            return np.append(word_hashes, _Shingles(words, width).hashes(word_hashes))

        counts = count_hash_buckets(docs, hash_words_and_shingles, counter_bits)
        levels = np.zeros(len(counts), np.uint8)
        noise_floor = counts.mean() + 4 * counts.mean() ** 0.5 + 4
        for level in range(_REPEATED_CLASSES):
            levels += counts > min(int(noise_floor * 4**level), 2**32 - 1)
        return cls(width, levels)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles = _Shingles(TokenizedTexts.of(texts, NON_SPACE), self.width)
        word_hashes = shingles.words.hashes()
        hashes = shingles.hashes(word_hashes)
        levels = self._levels_of(hashes)
        fallback_classes = (
            2
            * shingles.polynomials(self._levels_of(word_hashes).astype(np.int32), 1)
            // self.width
        )
        classes = np.where(
            levels > 0,
            _UNREPEATED_CLASSES - 1 + levels,
            np.minimum(fallback_classes, _UNREPEATED_CLASSES - 1),
        )
        tokens = classes.astype(np.uint64) << _CLASS_SHIFT | hashes >> (
            64 - _CLASS_SHIFT
        )
        return sorted_unique_per_row(tokens, lengths_to_offsets(shingles.counts))

    def _levels_of(self, hashes: np.ndarray) -> np.ndarray:
        return self.levels.take((hashes & (len(self.levels) - 1)).view(np.int64))

    def profiles(self, texts: pa.Array, threshold: Fraction) -> list:
        """Return each set's size, digest, family and prefix.

        The family key hashes the first two tokens of the frequency class in which the prefix ends. For a document
        with many near duplicates, this skips the rare shingles introduced by its own edits.
        """
        tokens, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(token_set.tobytes())
            for token_set in np.split(tokens, offsets[1:-1])
        ]
        lengths = prefix_lengths(sizes, threshold)
        prefixes = tokens[concat_ranges(offsets[:-1], lengths)]
        prefix_offsets = lengths_to_offsets(lengths)
        classes = prefixes >> _CLASS_SHIFT
        non_empty = sizes > 0
        num_skipped = row_sums(
            classes
            < np.repeat(classes[prefix_offsets[1:][non_empty] - 1], lengths[non_empty]),
            prefix_offsets,
        )
        first = (offsets[:-1] + num_skipped)[non_empty]
        last = offsets[1:][non_empty] - 1
        families = np.zeros(len(sizes), np.uint64)
        families[non_empty] = chain(tokens[first], tokens[np.minimum(first + 1, last)])
        return [sizes, digests, families, to_lists(prefixes, prefix_offsets)]


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    counter_bits: int = 24,
    sets_per_tile: int = 256,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: ``doc_id``; ``n_shingles``; ``n_links``, the number of other rows linked to it;
    ``component_id``, the smallest ``doc_id`` in its connected component; and ``doc`` and ``first_doc``, the row
    keys of the document and of the first document in its component. Other input columns are ignored.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words forms a single
    shingle. A text that is null or has no words has an empty set and no links. Shingles are ordered using a table
    of ``2 ** counter_bits`` counters. `counter_bits` and `sets_per_tile` affect performance but not the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"width must be at least 1 and threshold in (0, 1], not {width} and {threshold}"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    keyed_docs = docs.select("doc_id", row_key().alias("doc"), "text")
    shingler = _Shingler.fit(keyed_docs, width, counter_bits)
    schema = "size long, digest binary, family long, prefix array<long>"
    profiles = stored(
        with_batch_columns(
            keyed_docs,
            lambda batch: shingler.profiles(batch["text"], threshold_ratio),
            schema,
            drop=["text"],
        )
    )

    sets = stored_narrow(_deduplicate_sets(profiles, sets_per_tile))
    candidate_pairs = stored_narrow(
        _find_candidate_family_pairs(profiles, sets, threshold_ratio)
    )
    links = stored(
        _verify_tile_pairs(
            candidate_pairs,
            stored(_build_tiles(keyed_docs, sets, candidate_pairs, shingler)),
            threshold_ratio,
        )
    )

    components = connected_components(links.select("set_id", "reaches")).toDF(
        "set_id", "component"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("linked").alias("linked"))
    set_components = sets.join(components, "set_id", "left").join(
        link_counts, "set_id", "left"
    )
    set_components = set_components.select(
        "digest",
        "doc",
        "doc_id",
        F.coalesce("component", "set_id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
    )
    component_aggs = F.min("doc_id").alias("component_id"), F.min("doc").alias(
        "first_doc"
    )
    set_results = with_group_aggregates(
        stored_narrow(set_components), "component", *component_aggs
    ).drop("doc", "doc_id")
    return profiles.join(set_results, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "doc",
        F.coalesce("first_doc", "doc").alias("first_doc"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **join_options: int
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each connected component from `jaccard_join`.

    Documents without words have no links and are kept. Rows with the same id and text are deduplicated.
    """
    representatives = jaccard_join(docs, width, threshold, **join_options).filter(
        "doc = first_doc"
    )
    join_key = unique_column_name(docs, "row_key")
    # Join and deduplicate on the same key so that the texts are shuffled only once.
    retained_docs = docs.withColumn(join_key, row_key()).join(
        stored_narrow(representatives.select(F.col("doc").alias(join_key))),
        join_key,
        "left_semi",
    )
    return retained_docs.dropDuplicates([join_key]).drop(join_key)


def _deduplicate_sets(profiles: DataFrame, sets_per_tile: int) -> DataFrame:
    """Return each distinct non-empty set with its first document, number of ``copies`` and ``tile`` in its family."""
    sets = stored_narrow(
        profiles.filter("size > 0")
        .groupBy("digest", "family", "size")
        .agg(
            F.min("doc").alias("doc"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )
    effective_size = F.greatest(
        F.col("size"), F.lit(_SHINGLES_PER_TILE // sets_per_tile)
    )
    num_tiles = F.ceil(F.sum(effective_size) / _SHINGLES_PER_TILE).alias("tiles")
    id_columns = {
        "tile": F.pmod(F.xxhash64("digest"), F.col("tiles")),
        "set_id": F.monotonically_increasing_id(),
    }
    return (
        with_group_aggregates(sets, "family", num_tiles)
        .withColumns(id_columns)
        .drop("tiles")
    )


def _find_candidate_family_pairs(
    profiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the family pairs (``one <= other``) that may contain similar sets."""

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for postings in _rebatch_posting_lists(batches):
            is_list_start = run_start_mask(postings[0])
            is_shared_token = ~(is_list_start & np.append(is_list_start[1:], True))
            yield from probe_posting_lists(*postings[:, is_shared_token], threshold)

    prefixes = profiles.select("doc", "prefix").join(
        sets.select("doc", "family", "tile", "size"), "doc"
    )
    postings = (
        prefixes.repartition("family", "tile")
        .select(
            "family", "tile", "size", F.posexplode("prefix").alias("position", "token")
        )
        .groupBy("family", "tile", "size", "token")
        .agg(F.min("position").cast("long").alias("position"))
        .select("token", "family", "size", "position")
    )
    inverted_index = postings.repartition("token").sortWithinPartitions("token")
    hits = map_batches(
        inverted_index, probe_partition, "one long, other long, needed long"
    )
    candidate_pairs = (
        hits.groupBy("one", "other")
        .agg((F.count("*") >= F.min("needed")).alias("enough"))
        .filter("enough")
    )
    multi_set_families = sets.groupBy("family").count().filter("count > 1")
    return candidate_pairs.select("one", "other").union(
        multi_set_families.select("family", "family")
    )


def _rebatch_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch postings sorted by token (the first column) so that no posting list is split across batches."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        postings = np.stack([column.to_numpy() for column in batch.columns])
        if last_list_start := int(np.searchsorted(postings[0], postings[0, -1])):
            yield np.hstack([*buffer, postings[:, :last_list_start]])
            buffer = []
        buffer.append(postings[:, last_list_start:])
    if buffer:
        yield np.hstack(buffer)


def _build_tiles(
    keyed_docs: DataFrame,
    sets: DataFrame,
    candidate_pairs: DataFrame,
    shingler: _Shingler,
) -> DataFrame:
    """Build the serialised ``content`` of each tile whose family appears in a candidate pair."""

    def serialize_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            members, member_offsets = from_arrow_lists(batch["members"])
            contents = []
            for start, end in zip(member_offsets[:-1], member_offsets[1:]):
                set_ids, copies, texts = members[start:end].flatten()
                tokens, offsets = shingler.sets(texts)
                tile = Tile.of(
                    set_ids.to_numpy(),
                    copies.to_numpy(),
                    tokens.view(np.int64),
                    offsets,
                )
                contents.append(tile.to_fields())
            yield [batch["family"], batch["tile"], contents]

    candidate_sets = sets.join(
        candidate_pairs.select(F.explode(F.array("one", "other")).alias("family")),
        "family",
        "left_semi",
    )
    texts = (
        keyed_docs.select("doc", "text")
        .join(candidate_sets, "doc")
        .dropDuplicates(["doc"])
    )
    member = F.struct("set_id", "copies", "text")
    tile_members = texts.groupBy("family", "tile").agg(
        F.collect_list(member).alias("members")
    )
    return map_batches(
        tile_members, serialize_tiles, "family long, tile long, content array<binary>"
    )


def _verify_tile_pairs(
    candidate_pairs: DataFrame, tiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each tile pair's linked sets, with a connected set (``reaches``) and a ``linked`` document count."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            summaries = []
            for left_content, right_content in zip(*batch.columns):
                left_tile = Tile.from_fields(left_content.as_py())
                right_tile = (
                    Tile.from_fields(right_content.as_py())
                    if right_content.is_valid
                    else left_tile
                )
                summaries.append(summarize_links(left_tile, right_tile, threshold))
            yield [np.concatenate(column) for column in zip(*summaries)]

    left_tiles = tiles.toDF("one", "one_tile", "one_content")
    right_tiles = tiles.toDF("other", "other_tile", "other_content")
    # Pair tile keys before joining their content, so that a large family is spread across many tasks.
    pair_keys = candidate_pairs.join(left_tiles.drop("one_content"), "one").join(
        right_tiles.drop("other_content"), "other"
    )
    pair_keys = pair_keys.filter("one <> other OR one_tile <= other_tile")
    tile_pairs = pair_keys.join(left_tiles, ["one", "one_tile"]).join(
        right_tiles, ["other", "other_tile"]
    )
    right_content_or_null = F.expr(
        "CASE WHEN one <> other OR one_tile <> other_tile THEN other_content END AS other_content"
    )
    return map_batches(
        tile_pairs.select("one_content", right_content_or_null),
        verify_partition,
        "set_id long, reaches long, linked long",
    )

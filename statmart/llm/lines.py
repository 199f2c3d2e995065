"""Removes duplicate and near-duplicate lines across a corpus, using only built-in DataFrame functions.

Each line is normalised to its lower-cased words, which are runs of letters, marks and digits. Its SimHash has 32 blocks
of 64 bits and is a sparse projection: each block independently samples four of the line's words and sets its bits by
majority vote. With a fifth of the words replaced, a block keeps the same sample about one time in six regardless of
line length, so over 99% of such lines still match on at least one block. Each block is used as a bucket key.

Short lines have too few words to sample. They also get a SimHash over character n-grams, and a bucket for each
variant formed by deleting up to two words or, for very short lines, up to two characters.

Lines that share a bucket are connected by an edge if their edit similarity, ``1 - distance / longer length``, meets
the threshold. In each connected component (group), the first occurrence by ``doc_id`` and position is kept.

Exact duplicates are merged before any join. When many lines of similar length share a bucket, they are first compared
with one representative, which connects a cluster of near duplicates in linear time. Lines in different groups are then
compared, using each cluster's centre for pruning: edit distance obeys the triangle inequality, so a line far from the
centre is far from every member. A line is compared only with clusters of compatible length, and with only a few of the
small ones; members of the remaining clusters are compared individually. No edge that would merge two groups is lost.

Dissimilar lines can also skew a bucket, for instance when they all quote the same passage. Comparing them takes
quadratic time, but their pairs are not materialised: the bucket is split into tiles of bounded size, and tasks
compare two tiles at a time and return only the edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.llm.components import connected_components
from statmart.llm.frames import (
    attach,
    row_key,
    stored,
    stored_narrow,
    unique_column_name,
    with_group_aggregates,
)
from statmart.session import temporary_settings

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Matches any word separator other than a single space. Listing a-z avoids most Unicode category lookups.
_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{M}\p{N}](?:[^a-z\p{L}\p{M}\p{N}]+|(?<! ))"
SIMHASH_BLOCKS = 32
_BLOCKS_PER_PASS = 16
# Equal samples map to the same bucket across this many consecutive word blocks; more mostly adds false positives.
_BLOCKS_SHARING_BUCKETS = 8
_FEATURES_PER_BLOCK = 4
# Spark interprets lambdas, so ranking of a line's first features is unrolled in chunks to benefit from codegen.
_COMPILED_FEATURES, _FEATURES_PER_RUN = 160, 8
_LAST_RANK, _PLACE_MASK = 2**63 - 1, 2**31 - 1
# The low bits of a feature's hash store its length in characters, capped at this value.
_WEIGHT_MASK = 15
# A word is dominant if it makes up more than 1/divisor of a line's words. An edit rarely crosses every threshold.
_DOMINANT_WORD_DIVISORS = [4, 8, 16, 32]
_SHORT_LINE_WORDS = 12
_SHORT_LINE_CHARS = 24
_CHAR_NGRAM_PATTERN = "(?=(.{4}))"
# Above this average word length, as in scripts without spaces, a line has too few words to sample.
_TYPICAL_WORD_CHARS = 12
_CHAR_HISTOGRAM_BINS = 32
_LOOK_AHEAD = 4
_PIECE_CHARACTERS, _PROBE_CHARACTERS = 256, 32
# Up to this length, the exact edit distance costs no more than the piecewise estimate.
_LONG_LINE_CHARS = 2048
_TRIM_STEPS = tuple(2**bit for bit in range(20, 3, -1))
# Length bands lie between consecutive powers of this ratio. A cluster needs at least this many lines in one band.
_BAND_RATIO, _CROWD_LINES = 1.1, 4
# This many clusters per bucket and length band are compared via their centres, regardless of their size.
_MAX_CLUSTERS_PER_BAND = 2
# Shuffle overhead per line excluding its text, and the total size of pairs that never justifies a second pass.
_ROW_CHARACTERS = 128
_LEAST_PASS_CHARACTERS = 2**28
# A bucket with more candidate pairs than this is split into tiles of roughly this size.
_LISTED_PAIRS, _TILE_CHARACTERS = 2**12, 2**15
# Tiles are small but CPU-intensive, so coalescing partitions by size would leave most cores idle.
_TILE_SPARK_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def deduplicate_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text``; add ``n_lines`` (before removal) and ``n_lines_removed``.

    Every row is kept, though its text may become empty. Lines are split on ``\\n``. Lines without words, such as blank
    lines and horizontal rules, are always kept, and null text stays null. Rows with the same id and text are treated
    as one document and get the same result.

    A line is removed only if an identical or similar line exists. The similarity search is randomised and tuned for
    a `min_similarity` of 0.8 or more; recall drops for pairs that differ in well over a fifth of their words.
    """
    first_occurrences = (
        _extract_normalised_lines(docs)
        .groupBy("content")
        .agg(F.min(F.struct("line", "text")).alias("first"))
    )
    columns = [
        "content AS line",
        "first.line AS place",
        "first.text",
        "length(first.text) AS length",
    ]
    texts = stored(first_occurrences.selectExpr(*columns))

    # Process each line's buckets in several passes, so only some of the entries are in shuffle files at once.
    passes = (
        stored(_filter_entries_with_candidates(batch, min_similarity))
        for batch in _build_bucket_entries(texts)
    )
    groups = _group_near_duplicates(
        reduce(DataFrame.union, passes), texts, min_similarity
    )

    retained_positions = (
        _with_group(texts, groups).groupBy("group").agg(F.min("place").alias("place"))
    )
    return _filter_lines_by_position(docs, retained_positions.select("place.*"))


def compute_line_signatures(docs: DataFrame) -> DataFrame:
    """Return the ``doc``, ``position``, normalised ``content`` hash and ``simhash`` of each line containing words."""
    unique_docs = docs.select(row_key()["id"].alias("doc_id"), "text").distinct()
    hashed = _extract_normalised_lines(unique_docs).select(
        "line", "content", _hash_features(F.split("text", " "))
    )
    ordered_buckets = F.sort_array(F.collect_list(F.struct("block", "bucket")))[
        "bucket"
    ]
    signatures = (
        _compute_simhash_blocks(hashed, range(SIMHASH_BLOCKS))
        .groupBy("line", "content")
        .agg(ordered_buckets.alias("simhash"))
    )
    return signatures.select("line.*", "content", "simhash")


def _extract_normalised_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``line`` containing words, with its normalised ``text`` and a hash of that text."""
    lines = docs.select(row_key().alias("doc"), "text").select(
        "doc", F.posexplode(F.split("text", "\n"))
    )
    text = F.trim(F.regexp_replace(F.lower("col"), _SEPARATOR_PATTERN, " "))
    # The explode blocks predicate pushdown, which would evaluate the text expression twice.
    normalised = lines.select(
        F.struct("doc", F.col("pos").alias("position")).alias("line"),
        F.explode(F.array(text)).alias("text"),
    )
    return normalised.filter("text != ''").withColumn("content", F.xxhash64("text"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however many times `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _if_else(condition: Column, if_true: Column, if_false: Column) -> Column:
    """Call SQL's ``if``, which is cheaper than `when` inside a lambda."""
    return F.call_function("if", condition, if_true, if_false)


def _hash_features(tokens: Column) -> Column:
    """Hash each distinct token into a ``features`` array, storing the token's weight in the low bits."""

    def weighted_hash(token: Column) -> Column:
        return (
            F.xxhash64(token)
            .bitwiseAND(~_WEIGHT_MASK)
            .bitwiseOR(F.least(F.length(token), F.lit(_WEIGHT_MASK)))
        )

    return F.array_distinct(F.transform(tokens, weighted_hash)).alias("features")


def _min_rank_sql(*indices: int | str) -> str:
    """Build SQL for a ``block``'s minimum rank among the ``features`` at `indices`. The low 32 bits hold the index."""

    def rank_sql(index: int | str) -> str:
        feature = f"get(features, {index})"
        # Double division is precise enough for 31-bit values, and several times faster than 64-bit integer division.
        priority = f"floor(shiftrightunsigned(xxhash64({feature}, block), 33) / ({feature} & {_WEIGHT_MASK}))"
        return f"shiftleft({priority}, 32) | ({index})"

    return f"least({', '.join(map(rank_sql, indices))}, {_LAST_RANK})"


def _with_unfused_column(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add or replace a column, evaluating it in a separate generated method.

    Spark fuses plain projections into one method, which the JVM does not JIT-compile once it is too large. Each
    explode starts a new method.
    """
    return df.withColumn(name, F.expr(f"explode(array({sql}))"))


def _with_sampled_features(df: DataFrame) -> DataFrame:
    """Add ``places``, the sorted indices of a ``block``'s four lowest-ranked ``features``. Empty slots sort last.

    Uses tournament selection: features are split into chunks of four, and only the chunk minima are sorted. A sampled
    feature that is not its chunk's minimum shares the chunk with another one, so it is in one of the top three chunks.
    """
    tail_min_sql = _min_rank_sql(*(f"heat + {offset}" for offset in range(4)))
    tail_minima_sql = f"transform(sequence({_COMPILED_FEATURES}, size(features), 4), heat -> {tail_min_sql})"
    df = df.withColumn(
        "winners",
        F.expr(
            f"if(size(features) > {_COMPILED_FEATURES}, {tail_minima_sql}, array())"
        ),
    )
    for start in range(0, _COMPILED_FEATURES, _FEATURES_PER_RUN):
        minima_sql = ", ".join(
            _min_rank_sql(*range(first, first + 4))
            for first in range(start, start + _FEATURES_PER_RUN, 4)
        )
        df = _with_unfused_column(
            df,
            "winners",
            f"if(size(features) > {start}, concat(winners, array({minima_sql})), winners)",
        )
    df = df.withColumn("winners", F.sort_array("winners"))

    # Spark sorts an array without boxing only if its elements are non-nullable.
    top_ranks = (
        f"coalesce(get(winners, {slot}), {_LAST_RANK})"
        for slot in range(_FEATURES_PER_BLOCK)
    )
    df = _with_unfused_column(df, "finalists", f"array({', '.join(top_ranks)})")
    for slot in range(_FEATURES_PER_BLOCK - 1):
        sibling_ranks = (
            _min_rank_sql(f"int(finalists[{slot}] & {_PLACE_MASK}) ^ {offset}")
            for offset in (1, 2, 3)
        )
        df = _with_unfused_column(
            df, "finalists", f"concat(finalists, array({', '.join(sibling_ranks)}))"
        )
    df = df.withColumn("finalists", F.sort_array("finalists"))
    indices = (
        f"coalesce(int(get(finalists, {slot}) & {_PLACE_MASK}), 0)"
        for slot in range(_FEATURES_PER_BLOCK)
    )
    return _with_unfused_column(
        df, "places", f"sort_array(array({', '.join(indices)}))"
    )


def _compute_simhash_blocks(lines: DataFrame, blocks: range) -> DataFrame:
    """Replace ``features`` with one row per SimHash ``block``, whose ``bucket`` is the bitwise majority of its sample.

    Longer features are more likely to be sampled, as they contribute more to the edit distance. Each is hashed with
    its position in the sample, so lines that merely share common words rarely collide.
    """
    output_columns = [*lines.drop("features").columns, "block"]
    sampled = _with_sampled_features(
        lines.withColumn("block", F.explode(F.lit(list(blocks))))
    )
    hashes = (
        F.xxhash64(F.get("features", F.col("places")[slot]), F.lit(slot))
        for slot in range(_FEATURES_PER_BLOCK)
    )
    majority = F.expr("(a & b & (c | d)) | (c & d & (a | b)) AS bucket")
    return sampled.withColumns(dict(zip("abcd", hashes))).select(
        *output_columns, majority
    )


def _build_bucket_entries(texts: DataFrame) -> list[DataFrame]:
    """Build DataFrames of (``line``, ``length``, ``bucket``) entries. Candidates are found only within each one."""
    text = F.col("text")
    length = F.col("length")
    words = F.split("text", " ")
    n_words = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1

    def bucket_by_simhash(
        hashed: DataFrame, blocks: range, shared_blocks: int = _BLOCKS_SHARING_BUCKETS
    ) -> DataFrame:
        block_hashes = _compute_simhash_blocks(hashed, blocks)
        return block_hashes.withColumn(
            "bucket", F.expr(f"bucket ^ xxhash64(block div {shared_blocks})")
        )

    entry_columns = ["line", "length", "bucket"]
    first_pass, *later_passes = (
        range(start, start + _BLOCKS_PER_PASS)
        for start in range(0, SIMHASH_BLOCKS, _BLOCKS_PER_PASS)
    )
    hashed = texts.select("line", "length", "text", _hash_features(words))
    # Emit repeated-word buckets with the first block, where the distinct words are already computed.
    first_entries = bucket_by_simhash(
        hashed.withColumn("refrains", _repeated_word_buckets(words, n_words)).drop(
            "text"
        ),
        first_pass,
    )
    buckets_sql = "if(block = 0 AND refrains IS NOT NULL, array_append(refrains, bucket), array(bucket))"
    word_entries = [
        first_entries.withColumn("bucket", F.expr(f"explode({buckets_sql})")).select(
            entry_columns
        )
    ]
    word_entries += [
        bucket_by_simhash(hashed.drop("text"), blocks).select(entry_columns)
        for blocks in later_passes
    ]

    is_short = n_words <= _SHORT_LINE_WORDS
    has_few_words = is_short | (length > _TYPICAL_WORD_CHARS * n_words)
    ngrams = F.regexp_extract_all(text, F.lit(_CHAR_NGRAM_PATTERN), 1)
    characters = F.regexp_extract_all(text, F.lit("."), 0)
    hashed_ngrams = texts.filter(
        has_few_words & text.rlike(_CHAR_NGRAM_PATTERN)
    ).select("line", "length", _hash_features(ngrams))
    ngram_entries = bucket_by_simhash(
        hashed_ngrams, range(SIMHASH_BLOCKS), shared_blocks=SIMHASH_BLOCKS
    ).select(entry_columns)
    word_deletions = _build_deletion_variants(texts.filter(is_short), words, " ")
    char_deletions = _build_deletion_variants(
        texts.filter(length <= _SHORT_LINE_CHARS), characters, ""
    )
    return [
        *word_entries,
        reduce(DataFrame.union, [ngram_entries, word_deletions, char_deletions]),
    ]


def _build_deletion_variants(
    texts: DataFrame, tokens: Column, separator: str
) -> DataFrame:
    """Build a bucket entry for each way of deleting up to two tokens that leaves over half of a text's length.

    Two texts share a variant if at most two tokens were substituted, deleted or inserted. Deletion indices are
    exploded into rows so that Spark can use codegen; the index past the last token means no deletion.
    """
    deletions = texts.select("line", "length", tokens.alias("units"))
    deletions = deletions.withColumn("one", F.expr("explode(sequence(0, size(units)))"))
    deletions = deletions.withColumn(
        "two", F.expr("explode(sequence(one, size(units)))")
    )
    spans = ["1, one", "one + 2, greatest(two - one - 1, 0)", "two + 2, size(units)"]
    variant = F.concat_ws(
        separator, *(F.expr(f"slice(units, {span})") for span in spans)
    )
    # Filtering directly on the variant expression would evaluate it twice.
    variants = deletions.select(
        "line", "length", F.explode(F.array(variant)).alias("rest")
    )
    return variants.filter("2 * length(rest) > length").select(
        "line", "length", F.xxhash64("rest").alias("bucket")
    )


def _repeated_word_buckets(words: Column, n_words: Column) -> Column:
    """Return buckets for a line dominated by a few repeated words, which rare words would outvote in ``features``."""

    def build_buckets(hashes: Column) -> Column:
        def find_dominant(divisor: Column) -> Column:
            offset = F.greatest(F.lit(1), (F.size(hashes) / divisor).cast("int"))
            return F.filter(
                hashes,
                lambda word_hash, index: F.get(hashes, index + offset) == word_hash,
            )

        def has_min_coverage(size: Column) -> Column:
            return 3 * size >= F.size(hashes)

        dominant_hashes = F.filter(
            F.transform(F.lit(_DOMINANT_WORD_DIVISORS), find_dominant),
            lambda subset: has_min_coverage(F.size(subset)),
        )
        return F.transform(
            dominant_hashes, lambda subset: F.xxhash64(F.array_distinct(subset))
        )

    is_repetitive = 3 * F.size("features") <= 2 * n_words
    sorted_hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    return F.when(is_repetitive, F.array_distinct(_let(sorted_hashes, build_buckets)))


def _with_other_prefix(entries: DataFrame) -> DataFrame:
    return entries.toDF(
        *(name if name == "bucket" else f"other_{name}" for name in entries.columns)
    )


def _max_edit_distance(length: Column, min_similarity: float) -> Column:
    # The epsilon prevents floating-point error from flooring a product such as 0.2 * 10 to below 2.
    return F.floor(length * (1 - min_similarity) + 1e-9).cast("int")


def _lengths_are_close(
    length: Column, other_length: Column, min_similarity: float
) -> Column:
    return F.abs(length - other_length) <= _max_edit_distance(
        F.greatest(length, other_length), min_similarity
    )


def _length_ranges_are_close(min_similarity: float) -> Column:
    """Check whether any length from ``shortest`` to ``longest`` is close to a length in the ``other_`` range."""
    start = F.greatest("shortest", "other_shortest")
    end = F.least("longest", "other_longest")
    return (start <= end) | _lengths_are_close(start, end, min_similarity)


def _is_candidate_pair(min_similarity: float, other_prefix: str = "other_") -> Column:
    """Check that a line and the one in the `other_prefix` columns differ, with lengths close enough to be similar."""
    is_different = F.col("line") != F.col(f"{other_prefix}line")
    return is_different & _lengths_are_close(
        F.col("length"), F.col(f"{other_prefix}length"), min_similarity
    )


def _filter_entries_with_candidates(
    entries: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep the distinct entries whose bucket holds another line of similar length. Most lines have no candidate."""
    entry = F.struct("line", "length")
    by_length = Window.partitionBy("bucket").orderBy("length", "line")
    with_neighbours = entries.withColumns(
        {
            "shorter": F.lag(entry).over(by_length),
            "longer": F.lead(entry).over(by_length),
        }
    )
    has_candidate = _is_candidate_pair(min_similarity, "shorter.") | _is_candidate_pair(
        min_similarity, "longer."
    )
    return with_neighbours.filter(has_candidate).select(entries.columns).distinct()


def _length_band(length_column: str = "length") -> Column:
    return F.floor(F.log(_BAND_RATIO, length_column))


def _with_group(df: DataFrame, groups: DataFrame, prefix: str = "") -> DataFrame:
    """Add each ``line``'s ``group``, with `prefix` on both column names. A line with no edges is its own group."""
    line_column = f"{prefix}line"
    group_column = f"{prefix}group"
    return df.join(
        groups.toDF(line_column, group_column), line_column, "left"
    ).withColumn(group_column, F.coalesce(group_column, line_column))


def _filter_unconnected_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the pairs whose lines are still in different groups."""
    return (
        _with_group(_with_group(pairs, groups), groups, "other_")
        .filter("group != other_group")
        .select(pairs.columns)
    )


@dataclass(frozen=True)
class _LinePairComparator:
    """Compares (``line``, ``other_line``) pairs, fetching about `pass_characters` characters of `texts` per pass."""

    texts: DataFrame
    min_similarity: float
    pass_characters: int

    @classmethod
    def of(
        cls, entries: DataFrame, texts: DataFrame, min_similarity: float
    ) -> _LinePairComparator:
        candidate_texts = texts.join(
            entries.select("line").distinct(), "line", "left_semi"
        )
        with_histograms = stored(
            candidate_texts.select(
                "line", "length", "text", _char_histogram(F.col("text")).alias("tally")
            )
        )
        total_chars = texts.agg(F.sum("length")).first()[0] or 0
        return cls(
            with_histograms,
            min_similarity,
            max(total_chars // 2, _LEAST_PASS_CHARACTERS),
        )

    @property
    def allowed(self) -> Column:
        return _max_edit_distance(
            F.greatest("length", "other_length"), self.min_similarity
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that are similar. The input has one row per pair and shared bucket, with both lengths."""
        pair_keys = F.least("line", "other_line").alias("line"), F.greatest(
            "line", "other_line"
        ).alias("other_line")
        aggregates = (F.count("*") > 1).alias("likely"), (
            F.max("length") + _ROW_CHARACTERS
        ).alias("weight")
        pairs = stored_narrow(
            pairs.filter(_is_candidate_pair(self.min_similarity))
            .groupBy(*pair_keys)
            .agg(*aggregates)
        )

        is_similar = _is_similar(
            F.col("text"), F.col("other_text"), self.min_similarity, F.col("likely")
        )
        is_match = F.when(
            _edit_distance_lower_bound(F.col("tally"), F.col("other_tally"))
            <= self.allowed,
            is_similar,
        )
        batches = map(self._with_texts, self._passes(pairs, "line"))
        edges = (
            stored(batch.filter(is_match).select("line", "other_line"))
            for batch in batches
        )
        return reduce(
            DataFrame.union, edges, pairs.select("line", "other_line").limit(0)
        )

    def tiled_links(self, candidates: DataFrame) -> DataFrame:
        """Return pairs of groups with similar lines in one bucket, where at least one line is a probe (``seeks``)."""
        empty_edges = candidates.selectExpr("group", "group AS other_group").limit(0)
        if candidates.isEmpty():
            return empty_edges
        assignments = stored_narrow(_with_tile(candidates))
        pairs = stored_narrow(
            _find_candidate_tile_pairs(assignments, self.min_similarity)
        )
        tiles = _build_tiles(assignments, self.texts)

        def compare_tiles(batch: DataFrame) -> DataFrame:
            joined = batch.join(tiles, "tile").join(
                _with_other_prefix(tiles), "other_tile"
            )
            # With an inner explode, Spark would infer a filter on the array size and compare the lines twice.
            matches = joined.select(
                F.inline_outer(F.transform("lines", self._with_linked_groups))
            )
            with temporary_settings(batch.sparkSession, _TILE_SPARK_CONF):
                return stored(
                    matches.select(
                        "group", F.explode("other_groups").alias("other_group")
                    )
                )

        return reduce(
            DataFrame.union,
            map(compare_tiles, self._passes(pairs, "tile")),
            empty_edges,
        )

    def _with_linked_groups(self, entry: Column) -> Column:
        """Return a line's ``group`` and matching ``other_groups``. A pair is compared only in its first bucket."""

        def is_match(other: Column) -> Column:
            is_canonical_order = (F.col("tile") != F.col("other_tile")) | (
                entry["line"] < other["line"]
            )
            should_compare = (
                (entry["group"] != other["group"])
                & (entry["seeks"] | other["seeks"])
                & is_canonical_order
            )
            is_close = _lengths_are_close(
                entry["length"], other["length"], self.min_similarity
            )
            already_compared = F.arrays_overlap(
                entry["sought"], other["earlier"]
            ) | F.arrays_overlap(other["sought"], entry["earlier"])
            max_edits = _max_edit_distance(
                F.greatest(entry["length"], other["length"]), self.min_similarity
            )
            is_candidate = (
                should_compare
                & is_close
                & ~already_compared
                & (
                    _edit_distance_lower_bound(entry["tally"], other["tally"])
                    <= max_edits
                )
            )
            return F.when(
                is_candidate,
                _is_similar(
                    entry["text"], other["text"], self.min_similarity, likely=False
                ),
            )

        other_groups = F.array_distinct(F.filter("other_lines", is_match)["group"])
        return F.struct(
            entry["group"].alias("group"), other_groups.alias("other_groups")
        )

    def distances(self, pairs: DataFrame) -> DataFrame:
        """Return the distance (``edits``) and lengths of pairs at most ``reach`` edits over the allowed distance."""
        limit = self.allowed + F.col("reach")
        is_candidate = (
            _edit_distance_lower_bound(F.col("tally"), F.col("other_tally")) <= limit
        )
        # Cost grows with the limit, so cap it at the upper bound, which is much lower for a near duplicate.
        texts = F.col("text"), F.col("other_text")
        edits = _let(
            F.least(limit, _edit_distance_upper_bound(*texts)),
            lambda threshold: _edit_distance(*texts, threshold),
        )
        edits = F.when(is_candidate, edits).alias("edits")
        pair_distances = self._with_texts(pairs).select(
            "line", "length", "other_line", "other_length", edits
        )
        return stored(pair_distances).filter("edits >= 0")

    def _passes(self, pairs: DataFrame, key: str) -> Iterator[DataFrame]:
        n_passes = math.ceil(
            (pairs.agg(F.sum("weight")).first()[0] or 0) / self.pass_characters
        )
        return (
            pairs.filter(f"pmod({key}, {n_passes}) = {index}")
            for index in range(n_passes)
        )

    def _with_texts(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self.texts, "line").join(
            _with_other_prefix(self.texts), "other_line"
        )


def _group_near_duplicates(
    entries: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Map lines to the root of their group, as `connected_components` does."""
    comparator = _LinePairComparator.of(entries, texts, min_similarity)
    groups = connected_components(comparator.links(_pair_with_representatives(entries)))

    assignments = stored_narrow(
        _with_group(entries, groups).join(
            _build_clusters(groups, comparator), "line", "left"
        )
    )
    group_sizes = assignments.groupBy("bucket", "group").count()
    aggregates = F.max(F.struct("count", "group"))["group"].alias("largest"), F.count(
        "*"
    ).alias("groups")
    multi_group_entries = stored_narrow(
        assignments.join(
            stored_narrow(
                group_sizes.groupBy("bucket").agg(*aggregates).filter("groups > 1")
            ),
            "bucket",
        )
    )

    # Every remaining pair includes a probe line (`seeks`); a bucket's other lines are compared only with probes.
    candidate_columns = ["bucket", "line", "length", "group != largest AS seeks"]
    unclustered = multi_group_entries.filter("centre IS NULL")
    members = multi_group_entries.filter("centre IS NOT NULL")
    candidates = unclustered.selectExpr(*candidate_columns)
    if not members.isEmpty():
        clusters = stored_narrow(_select_top_clusters(members))
        members = members.join(
            clusters.selectExpr("bucket", "centre", "true AS main"),
            ["bucket", "centre"],
            "left",
        )
        members = stored_narrow(members)
        unclustered = unclustered.unionByName(
            members.filter("main IS NULL").drop("main")
        )
        members = members.filter("main").drop("main")
        probes = unclustered.unionByName(members.filter("group != largest"))
        groups, unresolved = _compare_with_cluster_centres(
            _pair_with_cluster_centres(probes, clusters, min_similarity),
            members,
            groups,
            comparator,
        )
        candidates = unclustered.selectExpr(*candidate_columns).union(unresolved)
    return connected_components(
        _find_remaining_edges(_with_group(candidates, groups), comparator).union(groups)
    )


def _find_remaining_edges(
    candidates: DataFrame, comparator: _LinePairComparator
) -> DataFrame:
    """Compare each probe (``seeks``) with other groups' lines in its bucket, by self-join or, if large, in tiles."""
    deduplicated = candidates.groupBy("bucket", "line", "length", "group").agg(
        F.bool_or("seeks").alias("seeks")
    )
    by_bucket = Window.partitionBy("bucket")
    with_pair_counts = deduplicated.withColumn(
        "pairs", F.count_if("seeks").over(by_bucket) * F.count("*").over(by_bucket)
    )
    with_pair_counts = stored_narrow(with_pair_counts)

    small_buckets = with_pair_counts.filter(F.col("pairs") <= _LISTED_PAIRS)
    pairs = small_buckets.filter("seeks").join(
        _with_other_prefix(small_buckets), "bucket"
    )
    pairs = pairs.filter(
        "group != other_group AND (line < other_line OR NOT other_seeks)"
    )
    return comparator.links(pairs).union(
        comparator.tiled_links(with_pair_counts.filter(F.col("pairs") > _LISTED_PAIRS))
    )


def _with_tile(candidates: DataFrame) -> DataFrame:
    """Add a ``weight`` and a ``tile`` id. Probes and large groups are each kept contiguous, then ordered by length."""
    weighted = candidates.withColumn("weight", F.col("length") + _ROW_CHARACTERS)
    is_large = (
        F.sum("weight").over(Window.partitionBy("bucket", "group")) > _TILE_CHARACTERS
    )
    tile_window = Window.partitionBy("bucket").orderBy(
        "seeks", "large_group", "length", "line"
    )
    tile_index = F.floor(
        (F.sum("weight").over(tile_window) - F.col("weight")) / _TILE_CHARACTERS
    )
    with_large_group = weighted.withColumn(
        "large_group", F.when(is_large, F.col("group"))
    )
    return with_large_group.select(
        *weighted.columns, F.xxhash64("bucket", tile_index).alias("tile")
    )


def _find_candidate_tile_pairs(
    assignments: DataFrame, min_similarity: float
) -> DataFrame:
    """Return same-bucket (``tile``, ``other_tile``) pairs that may yield a new edge, with the first's ``weight``."""
    tile_stats = assignments.groupBy("bucket", "tile").agg(
        F.bool_or("seeks").alias("seeks"),
        F.when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.sum("weight").alias("weight"),
    )
    pairs = tile_stats.join(_with_other_prefix(tile_stats), "bucket")
    pairs = pairs.filter(
        "tile <= other_tile AND (seeks OR other_seeks) AND (only_group = other_only_group) IS NOT TRUE"
    )
    return pairs.filter(_length_ranges_are_close(min_similarity)).select(
        "tile", "other_tile", "weight"
    )


def _build_tiles(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect ``lines`` per ``tile``. Each line lists its ``earlier`` tiled buckets and those it probed (``sought``)."""
    by_line = assignments.groupBy("line", "group").agg(
        F.collect_list(F.struct("bucket", "tile", "seeks")).alias("seats")
    )
    exploded = by_line.join(texts, "line").select("*", F.inline("seats"))
    earlier = F.filter(
        "seats", lambda assignment: assignment["bucket"] < F.col("bucket")
    )
    history = earlier["bucket"].alias("earlier"), F.filter(
        earlier, lambda assignment: assignment["seeks"]
    )["bucket"].alias("sought")
    entries = exploded.select(
        "tile", F.struct(*texts.columns, "group", "seeks", *history).alias("entry")
    )
    return (
        entries.repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list("entry").alias("lines"))
    )


def _pair_with_representatives(entries: DataFrame) -> DataFrame:
    """Pair each line with a representative of its bucket and length band, if the band has enough lines."""
    banded = entries.withColumn("band", _length_band())
    aggregates = F.min_by("length", "line").alias("other_length"), F.min("line").alias(
        "other_line"
    )
    representatives = banded.groupBy("bucket", "band").agg(
        *aggregates, F.count("*").alias("lines")
    )
    return banded.join(
        stored_narrow(representatives.filter(F.col("lines") >= _CROWD_LINES)),
        ["bucket", "band"],
    )


def _build_clusters(groups: DataFrame, comparator: _LinePairComparator) -> DataFrame:
    """Cluster by group and length band. Return each ``line`` similar to its ``centre``, ``radius`` edits away."""
    members = groups.toDF("line", "group").join(comparator.texts, "line")
    members = members.select(
        "line", F.struct("group", _length_band().alias("band")).alias("crowd")
    )
    members = with_group_aggregates(
        members, "crowd", F.min("line").alias("other_line"), F.count("*").alias("lines")
    )
    centre_pairs = members.filter(F.col("lines") >= _CROWD_LINES).selectExpr(
        "line", "other_line", "0 AS reach"
    )
    return comparator.distances(centre_pairs).selectExpr(
        "line", "other_line AS centre", "edits AS radius"
    )


def _select_top_clusters(members: DataFrame) -> DataFrame:
    """Select and summarise the clusters in each bucket that are compared via their ``centre``.

    Each cluster costs one row per line compared with it. Selection is therefore limited to the largest few per length
    band, plus any that would fill a tile, where that one row saves a whole tile of comparisons.
    """
    clusters = members.groupBy(
        "bucket", "centre", F.col("group").alias("other_group")
    ).agg(
        F.max("radius").alias("reach"),
        F.bool_or(F.col("line") == F.col("centre")).alias("centre_is_here"),
        F.min("length").alias("other_shortest"),
        F.max("length").alias("other_longest"),
        F.sum(F.col("length") + _ROW_CHARACTERS).alias("weight"),
    )
    by_weight = Window.partitionBy("bucket", _length_band("other_shortest")).orderBy(
        F.desc("weight"), "centre"
    )
    ranked = clusters.withColumn("rank", F.row_number().over(by_weight))
    is_selected = (F.col("rank") <= _MAX_CLUSTERS_PER_BAND) | (
        F.col("weight") > _TILE_CHARACTERS
    )
    return ranked.filter(is_selected).drop("rank", "weight")


def _pair_with_cluster_centres(
    probes: DataFrame, clusters: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each line with the centre of every cluster in its bucket with a different group and compatible length."""
    length_ranges = probes.selectExpr(
        "bucket", "line", "group", "length AS shortest", "length AS longest"
    )
    pairs = (
        length_ranges.join(clusters, "bucket")
        .filter("group != other_group")
        .filter(_length_ranges_are_close(min_similarity))
    )
    return stored_narrow(
        pairs.selectExpr(
            "bucket", "line", "centre AS other_line", "reach", "centre_is_here"
        )
    )


def _compare_with_cluster_centres(
    centre_pairs: DataFrame,
    members: DataFrame,
    groups: DataFrame,
    comparator: _LinePairComparator,
) -> tuple[DataFrame, DataFrame]:
    """Compare lines with the cluster centres they are paired with.

    Returns the groups updated with edges to centres, and the lines that the distances leave unresolved: the remaining
    probes (``seeks``), and the cluster members that may be similar to one of them.
    """
    pair_keys = ["line", "other_line"]
    nearby_pairs = centre_pairs.join(
        comparator.distances(
            centre_pairs.groupBy(*pair_keys).agg(F.max("reach").alias("reach"))
        ),
        pair_keys,
    )

    edges = stored_narrow(
        nearby_pairs.filter(
            F.col("centre_is_here") & (F.col("edits") <= comparator.allowed)
        ).select(*pair_keys)
    )
    groups = groups if edges.isEmpty() else connected_components(edges.union(groups))

    unresolved = _filter_unconnected_pairs(nearby_pairs, groups).selectExpr(
        "bucket", "line", "length", "other_line AS centre", "edits"
    )
    unresolved = stored_narrow(unresolved)
    max_edits = _max_edit_distance(F.col("length"), comparator.min_similarity)
    # The longer line determines the allowed edit distance, and it may be either the probe or the cluster member.
    aggregates = F.min("edits").alias("edits"), F.min(F.col("edits") - max_edits).alias(
        "excess"
    )
    candidate_members = members.join(
        stored_narrow(unresolved.groupBy("bucket", "centre").agg(*aggregates)),
        ["bucket", "centre"],
    )
    candidate_members = candidate_members.filter(
        F.least("excess", F.col("edits") - max_edits) <= F.col("radius")
    )
    entry_columns = ["bucket", "line", "length"]
    return groups, unresolved.selectExpr(*entry_columns, "true AS seeks").union(
        candidate_members.selectExpr(*entry_columns, "false")
    )


def _char_histogram(text: Column) -> Column:
    """Count a text's characters per bin, binning by code point modulo the number of bins."""
    # Bins are labelled with the characters from "`" onwards, so a-z are counted without per-character mapping.
    bin_labels = [chr(ord("`") + index) for index in range(_CHAR_HISTOGRAM_BINS)]

    def count_per_bin(binned_text: Column) -> Column:
        size = F.octet_length(binned_text)
        return F.transform(
            F.lit(bin_labels),
            lambda name: size - F.octet_length(F.replace(binned_text, name)),
        )

    other_chars = F.regexp_extract_all(
        text, F.lit(f"[^ {bin_labels[0]}-{bin_labels[-1]}]"), 0
    )
    binned_chars = F.transform(
        other_chars,
        lambda char: F.char(ord(bin_labels[0]) + F.ascii(char) % _CHAR_HISTOGRAM_BINS),
    )
    return _let(
        F.concat(
            F.replace(text, F.lit(" "), F.lit(bin_labels[0])),
            F.array_join(binned_chars, ""),
        ),
        count_per_bin,
    )


def _edit_distance_lower_bound(histogram: Column, other_histogram: Column) -> Column:
    """Return a lower bound on edit distance: each edit decrements at most one bin and increments at most one."""

    def sum_excess(left: Column, right: Column) -> Column:
        excess_counts = F.zip_with(
            left,
            right,
            lambda count, other_count: F.greatest(count - other_count, F.lit(0)),
        )
        return F.aggregate(
            excess_counts, F.lit(0), lambda total, excess: total + excess
        )

    return F.greatest(
        sum_excess(histogram, other_histogram), sum_excess(other_histogram, histogram)
    )


def _is_similar(
    left: Column, right: Column, min_similarity: float, likely: Column | bool = True
) -> Column:
    """Check whether two texts are similar. `likely` is a performance hint and never affects the result."""
    max_length = F.greatest(F.length(left), F.length(right))
    max_edits = _max_edit_distance(max_length, min_similarity)
    is_long = max_length > _LONG_LINE_CHARS
    # The exact distance takes quadratic time. Two cheap upper bounds short-circuit it for most similar pairs.
    matches_by_words = (is_long | likely) & (
        _edit_distance_upper_bound(left, right) <= max_edits
    )
    matches_by_chunks = is_long & (_piecewise_edit_distance(left, right) <= max_edits)
    return (
        matches_by_words
        | matches_by_chunks
        | (_edit_distance(left, right, max_edits) >= 0)
    )


def _edit_distance(left: Column, right: Column, limit: Column) -> Column:
    """Return the edit distance, or -1 if it exceeds `limit`. Common prefixes and suffixes are trimmed to save work."""

    def common_affix_length(
        texts: Column, take: Callable[[Column, Column], Column]
    ) -> Column:
        def extend(length: Column, step: Column) -> Column:
            next_length = length + step
            is_common = (next_length <= F.octet_length(texts[0])) & (
                take(texts[0], next_length) == take(texts[1], next_length)
            )
            return F.when(is_common, next_length).otherwise(length)

        return F.aggregate(F.expr(f"array{_TRIM_STEPS}"), F.lit(0), extend)

    def trim_prefix(texts: Column) -> Column:
        return _let(
            common_affix_length(texts, F.left),
            lambda prefix_length: F.transform(
                texts, lambda text: F.substr(text, prefix_length + 1)
            ),
        )

    def compute_distance(texts: Column) -> Column:
        def distance_without_suffix(suffix_length: Column) -> Column:
            trimmed_texts = F.transform(
                texts, lambda text: F.left(text, F.length(text) - suffix_length)
            )
            return _let(
                trimmed_texts,
                lambda pair: _directional_edit_distance(pair[0], pair[1], limit),
            )

        return _let(common_affix_length(texts, F.right), distance_without_suffix)

    trimmed_distance = _let(trim_prefix(F.array(left, right)), compute_distance)
    min_affix_length = F.lit(_TRIM_STEPS[-1])
    has_common_affix = left.startswith(F.left(right, min_affix_length)) | left.endswith(
        F.right(right, min_affix_length)
    )
    return F.when(has_common_affix, trimmed_distance).otherwise(
        _directional_edit_distance(left, right, limit)
    )


def _directional_edit_distance(left: Column, right: Column, limit: Column) -> Column:
    """Compute edit distance from the end that differs more, since Spark exits early once `limit` is exceeded."""
    sample_length = F.lit(_PROBE_CHARACTERS)
    prefix_distance, suffix_distance = (
        F.levenshtein(take(left, sample_length), take(right, sample_length))
        for take in (F.left, F.right)
    )
    reversed_distance = F.call_function(
        "levenshtein", F.reverse(left), F.reverse(right), limit
    )
    should_reverse = (F.octet_length(left) > _PIECE_CHARACTERS) & (
        suffix_distance > prefix_distance
    )
    return F.when(should_reverse, reversed_distance).otherwise(
        F.call_function("levenshtein", left, right, limit)
    )


def _edit_distance_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on edit distance by summing the longer side of each gap in a common word subsequence.

    The subsequence is found greedily in one pass. Each word is searched for in a short look-ahead window after the
    last match, which grows by one word per miss. Every word, including the last, is counted with a trailing space.
    """

    # The state stores the offset between the texts rather than an index, so a run of equal words leaves it unchanged.
    def make_state(
        offset: Column, look_ahead: Column, gap: Column, edits: Column
    ) -> Column:
        return F.array(offset, look_ahead, gap, edits)

    def alignment_cost(words: Column, other_words: Column) -> Column:
        def span_length(start: Column, count: Column) -> Column:
            return F.length(
                F.concat_ws(" ", F.slice(other_words, start + 1, count), F.lit(""))
            )

        def advance(state: Column, index: Column) -> Column:
            offset, look_ahead, gap, edits = (state[field] for field in range(4))
            word, other_index = words[index], index + offset

            def record_match(offset: Column, cost: Column) -> Column:
                return make_state(offset, F.lit(_LOOK_AHEAD), F.lit(0), edits + cost)

            def match_or_extend_gap(match_position: Column) -> Column:
                matched_state = record_match(
                    offset + match_position - 1,
                    F.greatest(gap, span_length(other_index, match_position - 1)),
                )
                return _if_else(
                    match_position > 0,
                    matched_state,
                    make_state(
                        offset - 1, look_ahead + 1, gap + F.length(word) + 1, edits
                    ),
                )

            look_ahead_state = _let(
                F.array_position(
                    F.slice(other_words, other_index + 1, look_ahead), word
                ).cast("int"),
                match_or_extend_gap,
            )
            return _if_else(
                F.get(other_words, other_index) == word,
                _if_else(gap == 0, state, record_match(offset, gap)),
                look_ahead_state,
            )

        def finish(state: Column) -> Column:
            offset, _, gap, edits = (state[field] for field in range(4))
            return edits + F.greatest(
                gap, span_length(F.size(words) + offset, F.size(other_words))
            )

        initial_state = make_state(F.lit(0), F.lit(_LOOK_AHEAD), F.lit(0), F.lit(0))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(words) - 1), initial_state, advance, finish
        )

    return _let(
        F.split(left, " "),
        lambda words: _let(
            F.split(right, " "), lambda other_words: alignment_cost(words, other_words)
        ),
    )


def _piecewise_edit_distance(left: Column, right: Column) -> Column:
    """Sum the edit distances between corresponding chunks of two texts."""
    n_chunks = F.ceil(F.length(left) / _PIECE_CHARACTERS)

    def split_into_chunks(text: Column) -> Column:
        return F.regexp_extract_all(
            text, F.format_string(".{1,%d}", F.ceil(F.length(text) / n_chunks)), 0
        )

    def chunk_distance(chunk: Column, other_chunk: Column) -> Column:
        return F.levenshtein(
            F.coalesce(chunk, F.lit("")), F.coalesce(other_chunk, F.lit(""))
        )

    return F.aggregate(
        F.zip_with(split_into_chunks(left), split_into_chunks(right), chunk_distance),
        F.lit(0),
        lambda total, edits: total + edits,
    )


def _filter_lines_by_position(
    docs: DataFrame, retained_positions: DataFrame
) -> DataFrame:
    """Remove all lines containing words except those at the given ``doc`` and ``position``."""
    temp_column = unique_column_name(docs, "kept")
    with_positions = attach(
        docs,
        stored_narrow(
            retained_positions.groupBy("doc").agg(
                F.collect_list("position").alias("kept")
            )
        ),
        temp_column,
    )

    def filter_lines(lines: Column) -> Column:
        positions = F.sequence(F.lit(0), F.array_size(lines) - 1)
        unlisted_positions = F.array_except(
            positions, F.coalesce(temp_column, F.array())
        )
        duplicate_positions = F.filter(
            unlisted_positions,
            lambda position: F.lower(lines[position]).rlike(_WORD_PATTERN),
        )
        return F.transform(
            F.array_except(positions, duplicate_positions),
            lambda position: lines[position],
        )

    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    n_removed = F.coalesce(n_newlines + 1 - F.array_size(temp_column), F.lit(0))
    output_columns = {
        "text": F.when(n_removed == 0, F.col("text")).otherwise(
            F.array_join(temp_column, "\n")
        ),
        "n_lines": F.when(F.col("text") != "", n_newlines + 1)
        .otherwise(0)
        .cast("long"),
        "n_lines_removed": n_removed.cast("long"),
    }
    return (
        with_positions.withColumn(
            temp_column, _let(F.split("text", "\n"), filter_lines)
        )
        .withColumns(output_columns)
        .drop(temp_column)
    )

"""BPE encoding and decoding through word-to-ids and id-to-token lookup tables.

A corpus has far fewer distinct words than word occurrences, so each distinct word is encoded once and its ids are
joined back to its positions. Word frequencies are heavily skewed, so the join is split in two: a bounded number of
the most frequent words is broadcast, and only the occurrences of the remaining words are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmart.llm.arrays import (
    from_arrow_lists,
    interleave,
    lengths_to_offsets,
    compress_ints,
    row_sums,
    to_lists,
    to_packed_ids,
    decompress_ints,
)
from statmart.llm.counting import find_count_threshold
from statmart.llm.frames import (
    with_batch_columns,
    map_batches,
    row_key,
    slice_batches,
    stored,
    unique_column_name,
)
from statmart.llm.tokenizer_files import (
    encode_texts,
    load_tokenizer,
    read_tokenizer_definition,
)

_ASCII_WHITESPACE_PATTERN = r"[ \t-\r]+"
_MAX_BROADCAST_WORD_LENGTH = 64
_WORDS_PER_LOOKUP = 2**21
_RARE_WORD_RANK = 0


@dataclass(frozen=True)
class WordTokenizer:
    """A BPE tokenizer that drops whitespace, so a text's ids are the concatenated ids of its words."""

    definition: str

    @classmethod
    def from_file(cls, file: str) -> WordTokenizer:
        """Load a tokenizer file. Raise ValueError if the tokenizer encodes whitespace or defines a decoder."""
        definition = read_tokenizer_definition(file)
        combined_ids, first_ids, second_ids = encode_texts(
            load_tokenizer(definition), [" one \t\n\v\f\r two ", "one", "two"]
        )
        if (
            combined_ids != first_ids + second_ids
            or json.loads(definition)["decoder"] is not None
        ):
            raise ValueError(
                f"{file} is no word-level tokenizer: it must drop white space and have no decoder"
            )
        return cls(definition)

    def word_table(self, docs: DataFrame) -> DataFrame:
        """Split texts on ASCII whitespace and return each distinct ``word`` with its ``count`` and ``ids``."""
        definition = self.definition

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            tokenizer = load_tokenizer(definition)
            for batch in slice_batches(batches, "word"):
                yield [
                    batch["word"],
                    batch["count"],
                    encode_texts(tokenizer, batch["word"].to_pylist()),
                ]

        word_counts_df = (
            docs.select(F.explode(_split_words()).alias("word")).groupBy("word").count()
        )
        return map_batches(
            word_counts_df, encode_partition, "word string, count long, ids array<int>"
        )

    def encode(
        self,
        docs: DataFrame,
        packed: bool = False,
        decode: bool = False,
        broadcast_words: int = 2**19,
    ) -> DataFrame:
        """Replace ``text`` with its token ``ids``, without adding special tokens.

        Null, empty and blank texts have no ids. The ids are an array, or little-endian uint32 bytes if `packed` is
        set. If `decode` is set, the ``decoded`` column of the `decode` method is added in the same pass.
        `broadcast_words` caps the number of frequent words sent to every executor; it never affects the result.
        """
        word_table_df = stored(self.word_table(docs))
        is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
        is_frequent = is_short & (
            F.col("count")
            >= find_count_threshold(word_table_df.filter(is_short), broadcast_words)
        )
        frequent_table = (
            word_table_df.filter(is_frequent)
            .toArrow()
            .sort_by([("count", "descending")])
        )
        frequent_ids = frequent_table["ids"].combine_chunks()

        key_col, ranks_col, rare_col = (
            unique_column_name(docs, name) for name in ("row_key", "ranks", "rare")
        )
        words_df = docs.withColumn(key_col, row_key()).withColumn(
            "text", _split_words()
        )
        ranker = _WordRanker(frequent_table["word"].combine_chunks())
        rare_words_df = ranker.rare_words(
            words_df.select(F.col(key_col).alias("doc"), "text")
        )
        rare_ids_df = _lookup_token_ids(
            rare_words_df, word_table_df.filter(~is_frequent)
        ).toDF(key_col, rare_col)
        vocab = self._piece_table() if decode else None

        def assemble_batch(batch: pa.RecordBatch) -> list:
            rank_rows = [
                decompress_ints(row, np.uint32) for row in batch[ranks_col].to_pylist()
            ]
            ids, offsets = _assemble_token_ids(rank_rows, frequent_ids, batch[rare_col])
            ids_array = (to_packed_ids if packed else to_lists)(ids, offsets)
            return (
                [ids_array, _decode_token_ids(ids, offsets, vocab)]
                if decode
                else [ids_array]
            )

        joined_df = (
            ranker.packed_ranks(words_df, ranks_col)
            .join(rare_ids_df, key_col, "left")
            .drop(key_col)
        )
        schema = ("ids binary" if packed else "ids array<int>") + (
            ", decoded string" if decode else ""
        )
        return with_batch_columns(
            joined_df, assemble_batch, schema, by=ranks_col, drop=[ranks_col, rare_col]
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``decoded``: the tokens of ``ids`` joined by spaces, including special tokens and end-of-word markers.

        The id-to-token table is only as large as the vocabulary, so the lookup runs map-side without a shuffle.
        Null and unknown ids are skipped, and a null array decodes to an empty string.
        """
        vocab = self._piece_table()

        def decode_batch(batch: pa.RecordBatch) -> list:
            ids, offsets = from_arrow_lists(batch["ids"])
            return [_decode_token_ids(ids.fill_null(-1).to_numpy(), offsets, vocab)]

        return with_batch_columns(encoded_df, decode_batch, "decoded string", by="ids")

    def _piece_table(self) -> pa.Array:
        """Return the tokens indexed by id, with a trailing null sentinel for out-of-range ids."""
        id_to_token = {
            token_id: token
            for token, token_id in load_tokenizer(self.definition).get_vocab().items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )


def _split_words() -> Column:
    return F.split(F.coalesce("text", F.lit("")), _ASCII_WHITESPACE_PATTERN)


@dataclass(frozen=True)
class _WordRanker:
    """Maps the word arrays in ``text`` to 1-based frequency ranks. Words not in `frequent_words` get rank 0."""

    frequent_words: pa.Array

    def rare_words(self, words_df: DataFrame) -> DataFrame:
        """Return each ``doc`` with its rare ``words``, in their original order."""

        def filter_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch, words, ranks, offsets in self._ranked(batches):
                is_rare = ranks == _RARE_WORD_RANK
                yield [
                    batch["doc"],
                    to_lists(
                        words.filter(is_rare),
                        lengths_to_offsets(row_sums(is_rare, offsets)),
                    ),
                ]

        return map_batches(
            words_df,
            filter_rare_words,
            words_df.withColumnRenamed("text", "words").schema,
        )

    def packed_ranks(self, words_df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``text`` with its compressed ranks, which cost less than half as much to shuffle."""

        def compress_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch, _, ranks, offsets in self._ranked(batches):
                yield [
                    *batch.drop_columns("text").columns,
                    [compress_ints(row) for row in np.split(ranks, offsets[1:-1])],
                ]

        return map_batches(
            words_df,
            compress_ranks,
            StructType(words_df.drop("text").schema.fields).add(output_col, "binary"),
        )

    def _ranked(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text", _WORDS_PER_LOOKUP):
            words, offsets = from_arrow_lists(batch["text"])
            indices = pc.index_in(words, self.frequent_words).fill_null(-1).to_numpy()
            yield batch, words, (indices + 1).astype(np.uint32), offsets


def _lookup_token_ids(words_df: DataFrame, word_table_df: DataFrame) -> DataFrame:
    """Return the ordered ids of ``words`` per distinct ``doc``. Materializing the join frees its shuffle files."""
    occurrences_df = words_df.select(
        "doc", F.posexplode("words").alias("position", "word")
    )
    joined_df = stored(
        occurrences_df.join(word_table_df, "word").select("doc", "position", "ids")
    )
    sorted_by_position = F.sort_array(F.collect_set(F.struct("position", "ids")))
    return stored(joined_df.groupBy("doc").agg(sorted_by_position["ids"].alias("ids")))


def _assemble_token_ids(
    rank_rows: list[np.ndarray], frequent_ids: pa.ListArray, rare_ids: pa.ListArray
) -> tuple:
    """Build a ragged array of ids per document, taking frequent words by rank and the rest from `rare_ids`."""
    ranks = np.concatenate(rank_rows)
    is_rare = ranks == _RARE_WORD_RANK
    ids_by_word = interleave(
        is_rare, rare_ids.flatten(), frequent_ids.take(ranks[~is_rare] - 1)
    )
    ids, word_offsets = from_arrow_lists(ids_by_word)
    return (
        ids.to_numpy(),
        word_offsets[lengths_to_offsets([len(row) for row in rank_rows])],
    )


def _decode_token_ids(
    ids: np.ndarray, offsets: np.ndarray, vocab: pa.Array
) -> pa.Array:
    tokens = vocab.take(np.minimum(ids.astype(np.uint64), len(vocab) - 1))
    if tokens.null_count:
        offsets = lengths_to_offsets(
            row_sums(tokens.is_valid().to_numpy(zero_copy_only=False), offsets)
        )
    return pc.binary_join(to_lists(tokens.drop_null(), offsets), " ")

"""Tokenizes a batch of texts and hashes the words without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statmart.llm.arrays import chain, lengths_to_offsets, concat_ranges

# Word-byte lookup tables for lowercased UTF-8: everything except ASCII whitespace; or a-z, 0-9 and non-ASCII bytes.
NON_SPACE = bytes(not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and contains the words
    from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
        """Tokenize `texts` into maximal runs of the bytes flagged in `word_bytes`."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, byte_offsets = utf8_bytes(
            pc.binary_join_element_wise(empty, texts.fill_null(""), space)
        )
        data = data.lower() + b" " * 8
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
            byte_offsets[:-1] + 1,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        chunks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = chain(
            lengths.view(np.uint64),
            chunks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"),
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        word_indices = np.repeat(long_words, tail_chunk_counts)
        tail_chunks = chunks[
            self.starts[word_indices] + chunk_offsets
        ] & _LOW_BYTE_MASKS.take(lengths[word_indices] - chunk_offsets, mode="clip")
        hashes[long_words] += np.add.reduceat(
            chain(hashes[word_indices] + chunk_offsets.view(np.uint64), tail_chunks),
            lengths_to_offsets(tail_chunk_counts)[:-1],
        )
        return hashes

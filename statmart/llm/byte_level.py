"""Encodes batches of texts with a byte-level BPE tokenizer, calling it once per distinct chunk.

The pre-tokenizer regex always splits before a space that follows a non-whitespace character, and between an ASCII
letter and a comma or period. Splitting a text into chunks at those boundaries does not change its token ids.
"""

from __future__ import annotations

import re
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statmart.llm.arrays import from_arrow_lists, interleave, to_lists
from statmart.llm.tokenizer_files import encode_texts, load_tokenizer
from statmart.llm.words import utf8_bytes

_REMEMBERED_CHUNKS = 2**19

# Split between two bytes when the first byte's split-after flags overlap the second byte's split-before flags.
_AT_SPACE, _AT_STOP = 1, 2
_WHITESPACE_FINAL_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_SPLIT_AFTER_FLAGS = bytes(
    _AT_SPACE * (byte not in _WHITESPACE_FINAL_BYTES)
    + _AT_STOP * (chr(byte) in string.ascii_letters)
    for byte in range(256)
)
_SPLIT_BEFORE_FLAGS = bytes(
    {" ": _AT_SPACE, ",": _AT_STOP, ".": _AT_STOP}.get(chr(byte), 0)
    for byte in range(256)
)

# A chunk of Latin or Cyrillic letters is a single pre-token, so it can skip pre-tokenization and go to the model.
_SINGLE_PRETOKEN_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# The model maps printable bytes (except space) to their Latin-1 characters, and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def validate_byte_level_tokenizer(config: dict) -> None:
    """Raise ValueError if splitting a text into chunks could change the ids this tokenizer produces."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_standard_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_safe_added_tokens = all(
        re.fullmatch(r"<[^ ,.]+>", token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"] is not None
        or not has_standard_split
        or not has_safe_added_tokens
    ):
        raise ValueError(
            "the tokenizer must be a byte-level one with the standard split pattern and no normalizer"
        )


class ByteLevelEncoder:
    """A byte-level BPE encoder that caches the ids of a bounded number of chunks across batches."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        data, text_offsets = utf8_bytes(texts)
        after_flags, before_flags = (
            np.frombuffer(data.translate(table), np.uint8)
            for table in (_SPLIT_AFTER_FLAGS, _SPLIT_BEFORE_FLAGS)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = after_flags[:-1] & before_flags[1:]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )

        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        ids_by_chunk = pa.concat_arrays(
            [self._ids, self._encode_chunks(dict_encoded.dictionary[num_cached:])]
        )
        self._chunks, self._ids = (
            dict_encoded.dictionary[:_REMEMBERED_CHUNKS],
            ids_by_chunk[:_REMEMBERED_CHUNKS],
        )

        ids, chunk_offsets = from_arrow_lists(
            ids_by_chunk.take(dict_encoded.indices[num_cached:])
        )
        return to_lists(ids, chunk_offsets[np.searchsorted(boundaries, text_offsets)])

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_pretoken = pc.match_substring_regex(
            chunks, _SINGLE_PRETOKEN_PATTERN
        ).to_numpy(zero_copy_only=False)
        data, byte_offsets = utf8_bytes(chunks.filter(is_pretoken))
        mapped_text = data.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for start, end in pairwise(byte_offsets.tolist()):
            ids += [token.id for token in tokenize(mapped_text[start:end])]
            offsets.append(len(ids))
        fallback_ids = encode_texts(
            self._tokenizer, chunks.filter(~is_pretoken).to_pylist()
        )
        return interleave(
            is_pretoken,
            to_lists(pa.array(ids, pa.int32()), offsets),
            pa.array(fallback_ids, self._ids.type),
        )

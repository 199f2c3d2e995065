"""Load tokenizer definitions in the Hugging Face ``tokenizers`` JSON format."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_TEXTS_PER_CALL = 4096


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file as text. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set.

    Only the driver reads the file; tasks receive its contents.
    """
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default since each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    """Encode each text as token ids without adding special tokens."""
    return [
        encoding.ids
        for start in range(0, len(texts), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
    ]

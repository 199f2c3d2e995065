"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.frames import create_df

# Null and duplicate IDs, a duplicate row, and texts that are null, blank, very long or contain special characters.
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\n\r "),
    (9003, "Solo"),
    (9004, "ÉCOLE ΟΔΟΣ İstanbul e\u0301 ß 😀😀 中文 a\u00a0b\u2003c\u0085d\x1ce\x00f"),
    (9005, "it's  <|endoftext|> we'll,  go... 3.14,\n\n  x \n"),
    (9006, "one row that comes twice"),
    (9006, "one row that comes twice"),
    (9007, "one id, first text"),
    (9007, "the same id with other words"),
    (None, "a text without any id"),
    (-3, "z" * 3000 + " " + " ".join(f"w{i % 1500}x{i % 7}" for i in range(20_000))),
]


def vocabulary(
    seed: int, size: int, syllables: str = "ba de ki lo mu ra se ti vo zu"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(size)
    ]


def random_text(rng: random.Random, words: list[str], length: int) -> str:
    return " ".join(rng.choices(words, k=length))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"n{rng.randrange(10**4)}"] * (
            rng.randint(0, 1) or len(words) == 1
        )
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).coalesce(2)


def ascii_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split the text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def smallest_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in parents}

"""A backoff n-gram model as a weighted automaton with failure arcs, as it runs inside a task.

Each n-gram of the model is a state. It is entered by one arc, from the state of its first ``n - 1`` words, and the
arc's weight is the log-probability of the last word. A state without an arc for the next word pays its backoff
weight and takes its failure arc, to the state of its last ``n - 1`` words (Allauzen et al., 2003). States are named
by the hashes of their n-grams, so an arc is found by extending its source's hash with the word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from statmart.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    chain,
    row_sums,
    sort_hashes,
    run_start_mask,
    as_uint64,
)
from statmart.llm.words import NON_SPACE, TokenizedTexts

# The empty history, and the token that ends a text and is the history of its first word.
ROOT_STATE = 0
BOUNDARY_TOKEN = GOLDEN_GAMMA
STATE_COLUMNS = ("key", "failure", "count", "weight", "backoff")

_STEPS_PER_LANE = 16


@dataclass(frozen=True)
class Tokens:
    """The hashed words of several texts, each text followed by `BOUNDARY`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = TokenizedTexts.of(texts, NON_SPACE)
        return cls(
            np.insert(words.hashes(), words.offsets[1:], BOUNDARY_TOKEN),
            words.offsets + np.arange(len(texts) + 1),
        )

    def ngram_keys(self, order: int) -> list[np.ndarray]:
        """For each length up to `order`, the key of the n-gram that ends at each token.

        The key is `ROOT` where the n-gram would begin before the boundary that precedes its text.
        """
        keys = [self.hashes]
        while len(keys) < order:
            contexts = self.context_keys(keys)
            keys.append(
                np.where(
                    contexts == ROOT_STATE,
                    np.uint64(ROOT_STATE),
                    chain(contexts, self.hashes),
                )
            )
        return keys

    def context_keys(self, keys: list[np.ndarray]) -> np.ndarray:
        """For each token, the longest of the n-grams in `keys` that ends just before it."""
        contexts = np.roll(keys[-1], 1)
        if len(keys) > 1:
            contexts[self.offsets[:-1]] = ROOT_STATE
        return contexts


@dataclass(frozen=True)
class States:
    """Some states of an automaton, in the order of their keys."""

    index: SortedHashIndex
    rows: np.ndarray

    @classmethod
    def of(cls, columns: list) -> States:
        """Take Arrow columns in the order of `STATE_COLUMNS`. A state may be listed more than once."""
        order, keys = sort_hashes(as_uint64(columns[0]))
        is_first = run_start_mask(keys)
        keys, first = keys[is_first], order[is_first]
        # The extra row of zeros is what position -1 gives for a state that is not here.
        rows = np.zeros(
            len(keys) + 1,
            [("failure", "u8"), ("count", "i8"), ("weight", "f4"), ("backoff", "f4")],
        )
        for name, column in zip(STATE_COLUMNS[1:], columns[1:]):
            rows[name][:-1] = column.to_numpy()[first]
        return cls(SortedHashIndex(keys), rows)


@dataclass(frozen=True)
class BackoffAutomaton:
    """The states that a batch of texts can reach: the resident ones, and those fetched for this batch."""

    resident: States
    fetched: States
    order: int
    unknown_weight: float

    def traverse(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log-probability, and each token's count in the training texts.

        The stream is cut into lanes that advance in step, each carrying its state from left to right. A state
        depends on the last ``order - 1`` tokens alone, so a lane finds its first state by reading those first.
        """
        size, lead = len(tokens.hashes), self.order - 1
        lane_starts = np.arange(0, size, _STEPS_PER_LANE)
        is_known, word_states = self._find(tokens.hashes)
        word_keys = np.where(is_known, tokens.hashes, np.uint64(ROOT_STATE))
        word_states["weight"][~is_known] = self.unknown_weight

        keys = np.full(len(lane_starts), ROOT_STATE, np.uint64)
        states = np.zeros(len(lane_starts), word_states.dtype)
        weights = np.zeros((lead + _STEPS_PER_LANE, len(lane_starts)))
        for step, weight in enumerate(weights):
            # The stream ends in a boundary, so wrapping around gives the first lane its history.
            at = (lane_starts + step - lead) % size
            words = tokens.hashes.take(at)
            next_keys = word_keys.take(at)
            next_states = word_states.take(at)
            seeking = np.flatnonzero(keys != ROOT_STATE)
            keys = keys.take(seeking)
            states = states.take(seeking)
            while len(seeking):
                targets = chain(keys, words.take(seeking))
                has_arc, entered = self._find(targets)
                moved = np.flatnonzero(has_arc)
                stuck = np.flatnonzero(~has_arc)
                # `take` and `put` copy whole records, where indexing would copy them field by field.
                next_keys.put(seeking.take(moved), targets.take(moved))
                next_states.put(seeking.take(moved), entered.take(moved))
                seeking = seeking.take(stuck)
                states = states.take(stuck)
                weight[seeking] += states["backoff"]
                falls = np.flatnonzero(states["failure"] != ROOT_STATE)
                seeking = seeking.take(falls)
                keys = states["failure"][falls]
                states = self._find(keys)[1]
            weight += next_states["weight"]
            ended = np.flatnonzero(words == BOUNDARY_TOKEN)
            next_keys[ended], next_states[ended] = (
                word_keys[at[ended]],
                word_states[at[ended]],
            )
            keys, states = next_keys, next_states
        return (
            row_sums(weights[lead:].T.ravel()[:size], tokens.offsets, np.float64),
            word_states["count"],
        )

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key names a state, and that state's row, or else zeros."""
        at = self.resident.index.find(keys)
        rows = self.resident.rows.take(at)
        elsewhere = np.flatnonzero(at < 0)
        fetched = self.fetched.index.find(keys.take(elsewhere))
        at.put(elsewhere, fetched)
        rows.put(elsewhere, self.fetched.rows.take(fetched))
        return at >= 0, rows

"""A generalized suffix automaton for matching sliding windows of word sequences against a stream.

Each state represents the substrings that share the same end positions. These are the suffixes of its longest
substring that are longer than the longest substring of its suffix link's target (Blumer et al., 1985).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Indexes every run of `window` consecutive words in the sequences. Shorter sequences are indexed whole.

    The automaton has fewer than two states per word and scans a stream in constant time per word and match.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]], window: int):
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for sequence in sequences:
            state = _ROOT
            for word in sequence:
                state = self._extend(state, word)

        states_by_length = sorted(
            range(1, len(self._links)), key=self._lengths.__getitem__
        )
        # Map each state to the state that represents its suffix of `window` words.
        window_states = list(range(len(self._links)))
        for state in states_by_length:
            if self._lengths[self._links[state]] >= window:
                window_states[state] = window_states[self._links[state]]
        sequence_ids_by_window = defaultdict(set)
        for sequence_id, sequence in enumerate(sequences):
            length, state = min(window, len(sequence)), _ROOT
            for prefix_length, word in enumerate(sequence, start=1):
                state = self._moves[state][word]
                if prefix_length >= length:
                    sequence_ids_by_window[window_states[state], length].add(
                        sequence_id
                    )

        self.owners = [
            tuple(sequence_ids) for sequence_ids in sequence_ids_by_window.values()
        ]
        # For each state, store the (length, id) of every window among its substrings and their suffixes.
        self._windows: list[tuple] = [()] * len(self._links)
        for window_id, (state, length) in enumerate(sequence_ids_by_window):
            self._windows[state] += ((length, window_id),)
        for state in states_by_length:
            self._windows[state] += self._windows[self._links[state]]

    def occurrences(self, words: Iterable[Hashable]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, window_id)`` for each match. ``owners[window_id]`` lists the sequences containing it."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        windows = self._windows
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while state != _ROOT and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length += 1
            for length, window_id in windows[state]:
                if length <= match_length:
                    yield end - length, end, window_id

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state({}, _ROOT, self._lengths[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, source: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `source` plus `word`, cloning a longer state if needed."""
        target = self._moves[source][word]
        if self._lengths[target] == self._lengths[source] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[source] + 1
        )
        self._links[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._links[source]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._links) - 1

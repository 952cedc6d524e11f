"""A sorted vocabulary as a minimal acyclic transducer from words to ordinals.

Words that share an ending share its states, and every edge carries how many words
sort before those behind it. The sum along a word's path is its place in the sorted
vocabulary, so equal states never cost the order.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable
from itertools import accumulate

import numpy as np


class TermTransducer:
    """Built once from words in ascending byte order; looks many words up at a time."""

    def __init__(self, edges: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray, root: int, size: int):
        self._edges, self._targets, self._skipped, self._final = edges, targets, skipped, final
        self._root, self.size = root, size

    @classmethod
    def of(cls, words: Iterable[bytes]) -> TermTransducer:
        """The transducer of distinct ``words`` that come in ascending order."""
        known: dict[tuple, int] = {}
        below: list[int] = []  # words accepted from each state on
        final: list[bool] = []
        edges: list[int] = []
        targets: list[int] = []
        skipped: list[int] = []

        def state_of(ends: bool, labels: list[int], children: list[int]) -> int:
            key = (ends, tuple(labels), tuple(children))
            state = known.get(key)
            if state is None:
                state = known[key] = len(final)
                before = list(accumulate((below[c] for c in children), initial=int(ends)))
                final.append(ends)
                below.append(before.pop())
                edges.extend(state << 8 | label for label in labels)
                targets.extend(children)
                skipped.extend(before)
            return state

        # One open state for each letter of the last word, each still able to get edges.
        path: list[tuple[bool, list[int], list[int]]] = [(False, [], [])]
        last = b""
        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            while len(path) > shared + 1:
                closed = state_of(*path.pop())
                path[-1][2].append(closed)
            for label in word[shared:]:
                path[-1][1].append(label)
                path.append((False, [], []))
            path[-1] = (True, *path[-1][1:])
            last = word
        while len(path) > 1:
            closed = state_of(*path.pop())
            path[-1][2].append(closed)
        root = state_of(*path.pop())
        return cls(
            np.array(edges, np.int64), np.array(targets, np.int32), np.array(skipped, np.int32),
            np.array(final, bool), root, below[root],
        )

    def ordinals(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the vocabulary, -1 for words it doesn't hold."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        found = np.full(len(words), -1, np.int64)
        active, states, places = np.arange(len(words)), np.full(len(words), self._root), np.zeros(len(words), np.int64)
        step = 0
        while len(active):
            over = lengths[active] == step
            ended = over & self._final[states]
            found[active[ended]] = places[ended]
            active, states, places = active[~over], states[~over], places[~over]
            if not len(active) or not len(self._edges):
                break
            wanted = states.astype(np.int64) << 8 | letters[starts[active] + step]
            edge = np.minimum(np.searchsorted(self._edges, wanted), len(self._edges) - 1)
            there = self._edges[edge] == wanted
            edge = edge[there]
            active, states, places = active[there], self._targets[edge], places[there] + self._skipped[edge]
            step += 1
        return found

    def to_bytes(self) -> bytes:
        return pickle.dumps(self, pickle.HIGHEST_PROTOCOL)

    @staticmethod
    def from_bytes(data: bytes) -> TermTransducer:
        return pickle.loads(data)

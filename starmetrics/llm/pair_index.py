"""Vectorised byte-pair encoding (BPE) merges, using an inverted index from each pair to its positions."""

import heapq
from typing import NamedTuple, Self

import numpy as np

from starmetrics.llm.arrays import find_in_sorted, run_offsets

# Sentinel for word boundaries and for symbols merged into their left neighbour. Never part of a pair.
GAP = -1


class Merges(NamedTuple):
    """BPE merge table: ``lefts``, ``rights`` and ``results`` by rank, plus sorted ``pairs`` and their ``ranks``."""

    lefts: np.ndarray
    rights: np.ndarray
    results: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def in_order(cls, rules: list[tuple[int, int, int]]) -> Self:
        lefts, rights, results = np.array(rules, np.int64).reshape(-1, 3).T
        rank_by_result = {result: rank for rank, (_, _, result) in enumerate(rules)}
        if any(
            rank_by_result.get(token, -1) > rank
            for rank, rule in enumerate(rules)
            for token in rule[:2]
        ):
            raise ValueError("a merge uses a token that a later merge makes")
        pairs, ranks = np.unique(lefts << 32 | rights, return_index=True)
        return cls(lefts, rights, results, pairs, ranks)


class PairIndex:
    """A batch of words stored as one doubly linked list of symbols, which must begin and end with ``GAP``.

    Each active merge rank maps to the positions of its pair. An entry becomes stale when a lower-ranked merge
    consumes one of its symbols, and is discarded lazily when its own rank is processed.
    """

    def __init__(self, symbols: np.ndarray, merges: Merges) -> None:
        self._symbols = symbols.astype(np.int64)
        self._merges = merges
        self._previous = np.arange(len(symbols)) - 1
        self._next = np.arange(len(symbols)) + 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(np.arange(len(symbols) - 1))

    def merge_all(self) -> np.ndarray:
        """Apply merges in ascending rank order. Each token is stored at the position of its first symbol."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            if len(positions := self._positions(rank)):
                right_positions = self._next[positions]
                self._symbols[positions], self._symbols[right_positions] = (
                    self._merges.results[rank],
                    GAP,
                )
                self._next[positions] = self._next[right_positions]
                self._previous[self._next[right_positions]] = positions
                self._enter(np.concatenate([self._previous[positions], positions]))
        return self._symbols

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at the given positions by merge rank."""
        pair_idx = find_in_sorted(
            self._merges.pairs,
            self._symbols[positions] << 32 | self._symbols[self._next[positions]],
        )
        entries = np.sort(
            (self._merges.ranks[pair_idx[pair_idx >= 0]] << 32)
            | positions[pair_idx >= 0]
        )
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        offsets = run_offsets(ranks).tolist()
        for start, stop in zip(offsets, offsets[1:]):
            if (rank := int(ranks[start])) not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:stop])

    def _positions(self, rank: int) -> np.ndarray:
        """Pop a rank's positions, skipping stale entries. In a run of equal symbols, only alternate pairs merge."""
        left = self._merges.lefts[rank]
        right = self._merges.rights[rank]
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        if left != right or not len(positions):
            return positions
        positions = np.unique(positions)
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

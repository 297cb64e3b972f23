"""Batched byte-pair encoding (BPE) merges, using an inverted index from each token pair to its positions."""

import heapq
from typing import NamedTuple

import numpy as np

from fundsight.llm.arrays import (
    find_equal_runs,
    parent_indices,
    concat_ranges,
    find_runs,
)

# Sentinel for word boundaries and for tokens that have been merged into their predecessor.
_NO_TOKEN = -1


class Merges(NamedTuple):
    """A tokenizer's merge rules. The rank of a rule is its position in ``rules``."""

    rules: np.ndarray  # rows of (left token, right token, merged token)
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        table = np.array(rules, np.int64).reshape(-1, 3)
        pairs = _pair_keys(table[:, 0], table[:, 1])
        order = np.argsort(pairs, kind="stable")
        return cls(table, np.append(pairs[order], np.iinfo(np.int64).max), order)


def merge_words(
    tokens: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word ``tokens[offsets[i]:offsets[i + 1]]`` until no rule applies. Return new tokens and offsets."""
    index = _PairIndex(tokens, offsets, merges)
    while index.active_ranks:
        index.apply(heapq.heappop(index.active_ranks))
    remaining = np.flatnonzero(index.tokens != _NO_TOKEN)
    return index.tokens[remaining], np.searchsorted(
        remaining, offsets + np.arange(len(offsets))
    )


class _PairIndex:
    """A doubly linked list of all words' tokens, with an index from each merge rank to the positions of its pair."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, merges: Merges):
        self.merges = merges
        self.tokens = np.full(len(tokens) + len(offsets), _NO_TOKEN, np.int32)
        positions = np.arange(len(tokens)) + parent_indices(offsets) + 1
        self.tokens[positions] = tokens
        self.previous, self.following = (
            np.arange(len(self.tokens)) - 1,
            np.arange(len(self.tokens)) + 1,
        )
        self.occurrences: dict[int, bytearray] = {}
        self.active_ranks: list[int] = []
        self._enter(positions)

    def apply(self, rank: int) -> None:
        """Merge every occurrence of the pair with this rank and index the resulting pairs."""
        left, right, merged = self.merges.rules[rank]
        positions = np.sort(np.frombuffer(self.occurrences.pop(rank), np.int64))
        # Skip stale entries: occurrences invalidated by earlier merges are not removed from the index.
        positions = positions[
            (self.tokens[positions] == left)
            & (self.tokens[self.following[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            # Occurrences overlap in a run of identical tokens, so merge every other one, starting from the left.
            starts, lengths = find_runs(positions[1:] == self.following[positions[:-1]])
            positions = positions[
                concat_ranges(np.zeros_like(starts), lengths) % 2 == 0
            ]
        right_positions = self.following[positions]
        self.tokens[positions], self.tokens[right_positions] = merged, _NO_TOKEN
        self.following[positions] = successors = self.following[right_positions]
        self.previous[successors] = positions
        predecessors = self.previous[positions]
        self._enter(
            np.concatenate(
                (
                    predecessors[:1],
                    predecessors[1:][predecessors[1:] != positions[:-1]],
                    positions,
                )
            )
        )

    def _enter(self, positions: np.ndarray) -> None:
        pairs = _pair_keys(
            self.tokens[positions], self.tokens[self.following[positions]]
        )
        pair_idx = np.searchsorted(self.merges.sorted_pairs, pairs)
        has_rule = self.merges.sorted_pairs[pair_idx] == pairs
        if not len(ranks := self.merges.sorted_ranks[pair_idx[has_rule]]):
            return
        order = np.argsort(ranks)
        starts, lengths = find_equal_runs(ranks[order])
        positions_by_rank = memoryview(positions[has_rule][order])
        for rank, start, length in zip(
            ranks[order[starts]].tolist(), starts.tolist(), lengths.tolist()
        ):
            if rank not in self.occurrences:
                self.occurrences[rank] = bytearray()
                heapq.heappush(self.active_ranks, rank)
            self.occurrences[rank] += positions_by_rank[start : start + length]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each token pair into an int64 key, which is negative if either token is ``_NO_TOKEN``."""
    return left.astype(np.int64) << 32 | right

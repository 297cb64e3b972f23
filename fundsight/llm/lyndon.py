"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", CPM 2016).

Phase 1 groups suffixes by their longest Lyndon prefix, and phase 2 sorts within each group. Both process groups
sequentially, so many short texts are batched together to make each vectorized step worthwhile.
The few suffixes moved in each step are ordered with NumPy's sort instead of the paper's bucket passes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fundsight.llm.arrays import (
    find_equal_runs,
    parent_indices,
    concat_ranges,
    find_runs,
)

# Three positions are packed into one sort key.
_BITS = 21
MAX_SYMBOLS = (1 << _BITS) - 1


def suffix_arrays(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build each text's suffix array, as indices into ``symbols`` concatenated at the same offsets as the texts.

    Text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. It must end with a zero sentinel and contain no other zero.
    """
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"at most {MAX_SYMBOLS} symbols can be sorted in one call")
    groups = _SuffixGroups(symbols, offsets)
    steps = list(groups.descend())

    # A suffix consists of repetitions of its Lyndon prefix followed by a suffix from a lower group, whose rank is
    # already known. Sort by ascending repetition count and break ties with that rank.
    rank = groups.slot_of
    for slots, members, repeats, tails in reversed(steps):
        remaining_repeats = np.repeat(np.cumsum(repeats), repeats) - np.arange(
            len(members)
        )
        keys = _pack_bits(
            groups.group_of[members], remaining_repeats, np.repeat(rank[tails], repeats)
        )
        rank[members[np.argsort(keys)]] = slots
    order = np.empty_like(rank)
    order[rank] = np.arange(len(rank))
    return order


class _GroupingStep(NamedTuple):
    """One finalized group per text. Members with adjacent Lyndon prefixes form a chain."""

    slots: np.ndarray  # the groups' indices in the suffix arrays
    members: np.ndarray  # in text order
    repeats: np.ndarray  # the length of each chain
    tails: np.ndarray  # the suffix after each chain


class _SuffixGroups:
    """Suffixes partitioned into ordered groups. A group is a range of suffix array slots; its ID is its first slot."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        positions = np.arange(len(symbols))
        self.offsets = offsets
        self.suffix_at, self.slot_of, self.group_of, self.group_end = (
            np.empty_like(positions) for _ in range(4)
        )
        self._place(
            np.sort(
                _pack_bits(parent_indices(offsets), symbols.astype(np.int64), positions)
            ),
            positions,
        )

        # Doubly linked list of the suffixes in unprocessed groups. When a suffix's own group is finalized, its links
        # point to the previous and next suffix in an equal or lower group.
        self.previous = positions - 1
        self.following = positions + 1
        self.previous[offsets[:-1]] = offsets[1:] - 1

    def descend(self) -> Iterator[_GroupingStep]:
        """Finalize and yield the groups in descending order, stopping before the sentinel's group."""
        lower = self.offsets[:-1] + 1
        upper = self.offsets[1:]
        while (active := upper > lower).any():
            lower, upper = lower[active], upper[active]
            groups = self.group_of[self.suffix_at[upper - 1]]
            slots = concat_ranges(groups, upper - groups)
            members = np.sort(self.suffix_at[slots])
            predecessors = self.previous[members]
            heads, repeats = find_runs(predecessors[1:] == members[:-1])
            previous_smaller = predecessors[heads]
            tails = self.following[members[heads + repeats - 1]]
            self.following[previous_smaller], self.previous[tails] = (
                tails,
                previous_smaller,
            )
            self._promote(previous_smaller, repeats)
            yield _GroupingStep(slots, members, repeats, tails)
            upper = groups

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes whose Lyndon prefix was extended into new groups at the end of their old groups."""
        keys = np.sort(_pack_bits(self.group_of[suffixes], repeats, suffixes))
        suffixes = keys & MAX_SYMBOLS
        old_groups = keys >> 2 * _BITS
        run_starts, sizes = find_equal_runs(old_groups)
        new_ends = self.group_end[old_groups[run_starts]] - sizes
        self.group_end[old_groups[run_starts]] = new_ends
        target_slots = concat_ranges(new_ends, sizes)

        vacated_slots = self.slot_of[suffixes]
        vacated_slots = vacated_slots[vacated_slots < np.repeat(new_ends, sizes)]
        self.slot_of[suffixes] = -1
        displaced = self.suffix_at[target_slots]
        displaced = displaced[self.slot_of[displaced] >= 0]
        self.suffix_at[vacated_slots], self.slot_of[displaced] = (
            displaced,
            vacated_slots,
        )
        self._place(keys, target_slots)

    def _place(self, keys: np.ndarray, slots: np.ndarray) -> None:
        """Assign the suffixes in the low bits of the sorted keys to ``slots``, grouping them by the remaining bits."""
        suffixes = keys & MAX_SYMBOLS
        self.suffix_at[slots], self.slot_of[suffixes] = suffixes, slots
        run_starts, sizes = find_equal_runs(keys >> _BITS)
        groups = slots[run_starts]
        self.group_of[suffixes], self.group_end[groups] = (
            np.repeat(groups, sizes),
            groups + sizes,
        )


def _pack_bits(high: np.ndarray, middle: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 2 * _BITS | middle << _BITS | low

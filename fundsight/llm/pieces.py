"""Content-defined splitting of texts into pieces, such that identical windows fall in pieces with identical anchors.

Each window selects a minimizer: the position with the smallest content hash among its first ``reach`` positions
(winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). The ``window - reach + 1`` bytes from there are its anchor.
Adjacent windows usually share a minimizer and together form a piece: left context, anchor, right context.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fundsight.llm.arrays import (
    Texts,
    find_equal_runs,
    find_marked_runs,
    lengths_to_offsets,
    parent_indices_at,
    parent_indices,
    concat_ranges,
)
from fundsight.llm.lyndon import suffix_arrays

_CHUNK_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Suffix array alphabet: 0 terminates a group, 1 represents its anchor, and byte values start at 2.
_ANCHOR_SYMBOL, _FIRST_BYTE_SYMBOL = 1, 2


class Pieces(NamedTuple):
    """Pieces stored as byte offsets into a batch of texts."""

    text_no: np.ndarray
    start: np.ndarray
    anchor_start: np.ndarray
    anchor_end: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: Texts, window: int, reach: int) -> "Pieces":
        """Split the texts so that every window within a single text belongs to exactly one piece."""
        eligible_idx = np.flatnonzero(texts.lengths >= window)
        if not len(eligible_idx):
            return cls(*[eligible_idx] * 5)
        run_starts, minimizers = map(
            np.concatenate, zip(*_select_minimizers(texts.data, window, reach))
        )
        boundaries = np.union1d(
            run_starts,
            [texts.offsets[eligible_idx], texts.offsets[eligible_idx + 1] - window + 1],
        )
        text_idx = parent_indices_at(texts.offsets, boundaries[:-1])
        anchors = minimizers[parent_indices_at(run_starts, boundaries[:-1])]
        pieces = cls(
            text_idx,
            boundaries[:-1],
            anchors,
            anchors + window - reach + 1,
            boundaries[1:] + window - 1,
        )
        return pieces.take(pieces.end <= texts.offsets[text_idx + 1])

    def take(self, selection: np.ndarray | slice) -> "Pieces":
        return Pieces(*(values[selection] for values in self))

    def anchors(self, texts: Texts) -> Iterator[memoryview]:
        data = memoryview(texts.data)
        return (
            data[start:end]
            for start, end in zip(self.anchor_start.tolist(), self.anchor_end.tolist())
        )


def find_repeated_windows(
    left: Texts, right: Texts, group_offsets: np.ndarray, reach: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows duplicated within their group, as arrays of piece index, first window and last window.

    ``group_offsets`` delimits groups of pieces that share an anchor. Each group is concatenated into one text with
    the anchor collapsed to a single symbol, which makes a window ``reach`` symbols long. Identical windows are
    adjacent in the suffix array of that text.
    """
    lengths = left.lengths + 1 + right.lengths
    group_idx = parent_indices(group_offsets)
    starts = lengths_to_offsets(lengths)[:-1] + group_idx
    symbols = np.zeros(lengths.sum() + len(group_offsets) - 1, np.uint16)
    symbols[concat_ranges(starts, left.lengths)] = left.data + np.uint16(
        _FIRST_BYTE_SYMBOL
    )
    symbols[starts + left.lengths] = _ANCHOR_SYMBOL
    symbols[concat_ranges(starts + left.lengths + 1, right.lengths)] = (
        right.data + np.uint16(_FIRST_BYTE_SYMBOL)
    )
    order = suffix_arrays(symbols, np.append(starts[group_offsets[:-1]], len(symbols)))

    n_windows = lengths - reach + 1
    group_at = np.full(len(symbols), -1, np.int32)
    group_at[concat_ranges(starts, n_windows)] = np.repeat(group_idx, n_windows)
    order = order[group_at[order] >= 0]
    matches = _shares_prefix_with_previous(symbols, order, reach) & (
        group_at[order[1:]] == group_at[order[:-1]]
    )
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[order[1:][matches]] = is_repeated[order[:-1][matches]] = True

    run_starts, run_ends = find_marked_runs(is_repeated, starts)
    piece_idx = parent_indices_at(starts, run_starts)
    return piece_idx, run_starts - starts[piece_idx], run_ends - 1 - starts[piece_idx]


def _shares_prefix_with_previous(
    symbols: np.ndarray, order: np.ndarray, length: int, batch_size: int = 1024
) -> np.ndarray:
    """Return whether each suffix after the first shares a prefix of ``length`` symbols with its predecessor."""
    prefixes = sliding_window_view(symbols, length)
    matches = np.empty(len(order) - 1, bool)
    for start in range(0, len(matches), batch_size):
        batch = prefixes[order[start : start + batch_size + 1]]
        matches[start : start + batch_size] = (batch[1:] == batch[:-1]).all(axis=1)
    return matches


def _select_minimizers(
    data: np.ndarray, window: int, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk, yield the window offsets where the minimizer changes and the new minimizer positions."""
    last_minimizer = -1
    for base in range(0, len(data) - window + 1, _CHUNK_BYTES):
        hashes = _rolling_reduce(
            data[base : base + _CHUNK_BYTES + window - 1].astype(np.uint32),
            window - reach + 1,
            _combine_hashes,
        )
        min_keys = _rolling_reduce(
            hashes.astype(np.int64) << 31 | np.arange(len(hashes)), reach, np.minimum
        )
        run_starts, _ = find_equal_runs(min_keys)
        minimizers = base + (min_keys[run_starts] & (1 << 31) - 1)
        yield base + run_starts[minimizers != last_minimizer], minimizers[
            minimizers != last_minimizer
        ]
        last_minimizer = minimizers[-1]


def _rolling_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` values with ``combine``, doubling the covered width on each pass."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ first >> 15) * _HASH_MULTIPLIER + second

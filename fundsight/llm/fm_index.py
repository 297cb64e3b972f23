"""An FM-index over a sequence of word IDs (Ferragina and Manzini, FOCS 2000), with vectorized phrase search."""

import numpy as np

from fundsight.llm.arrays import find_equal_runs, lengths_to_offsets

SAMPLE_RATE = 8


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.ones_before = lengths_to_offsets(
            np.bitwise_count(self.words).astype(np.int64)
        )
        self.zeros = len(bits) - self.ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A balanced wavelet tree with one bit vector per level.

    On each level all left children come before all right children, so node boundaries need not be stored
    (the wavelet matrix layout of Claude et al., 2015).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = (symbols & 1 << shift) != 0
            self.levels.append((shift, BitVector(is_right)))
            symbols = np.concatenate(
                (symbols.compress(~is_right), symbols.compress(is_right))
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        bounds = np.stack((np.zeros_like(positions), positions))
        for shift, level in self.levels:
            bounds = self._in_child(level, bounds, (symbols & 1 << shift) != 0)
        return bounds[1] - bounds[0]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        bounds = np.stack((np.zeros_like(positions), positions))
        symbols = np.zeros_like(positions)
        for _, level in self.levels:
            is_right = level[bounds[1]]
            bounds = self._in_child(level, bounds, is_right)
            symbols = symbols << 1 | is_right
        return symbols, bounds[1] - bounds[0]

    @staticmethod
    def _in_child(
        level: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_right, level.zeros + ones, positions - ones)


class FMIndex:
    """An FM-index of a sequence ending in a unique zero sentinel. The sequence and full suffix array are not stored."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        self.smaller = lengths_to_offsets(np.bincount(symbols))
        suffix_array = _build_suffix_array(self.smaller[symbols])
        self.preceding = WaveletTree(symbols[suffix_array - 1], len(self.smaller) - 1)
        is_sampled = suffix_array % sample_rate == 0
        self.is_sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and match count for each phrase ``symbols[start:start + length]``.

        Negative values represent symbols that are absent from the indexed sequence.
        """
        bounds = np.stack(
            (np.zeros_like(starts), np.full_like(starts, self.smaller[-1]))
        )
        active, n_matched = np.arange(len(starts)), 0
        while len(
            active := active[
                (lengths[active] > n_matched) & (bounds[0, active] < bounds[1, active])
            ]
        ):
            n_matched += 1
            next_symbols = symbols[starts[active] + lengths[active] - n_matched]
            bounds[:, active[next_symbols < 0]] = 0
            active = active[next_symbols >= 0]
            next_symbols = next_symbols[next_symbols >= 0]
            bounds[:, active] = self.smaller[next_symbols] + self.preceding.rank(
                next_symbols, bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF-mapping back to a sampled row."""
        positions = np.empty_like(rows)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self.is_sampled[rows]
            positions[active[is_sampled]] = (
                self.samples[self.is_sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.preceding.access(rows[~is_sampled])
            rows = self.smaller[symbols] + ranks
            active = active[~is_sampled]
            steps = steps + 1
        return positions


def _build_suffix_array(rank: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``rank`` starts as the number of smaller symbols for each position."""
    size, prefix_len = len(rank), 1
    suffix_array = np.arange(size)
    tied = np.arange(size)
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + prefix_len, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        run_starts, run_lengths = find_equal_runs(keys[sort_order])
        rank[suffixes] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        prefix_len = 2 * prefix_len
    return suffix_array

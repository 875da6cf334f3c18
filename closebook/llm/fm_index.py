"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000).

All operations are vectorised, so one call advances every pattern or occurrence by one step.
"""

from __future__ import annotations

import numpy as np

from closebook.llm.ragged import lengths_to_offsets, concat_ranges

NO_SYMBOL = -1


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(
            1
        )
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (Claude and Navarro's matrix layout).

    Levels split on the least significant bit first, so the leaves are sorted by symbol. A traversal
    therefore ends at the position given by the count of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries smaller than each symbol, plus equal entries before its position.

        If ``symbols`` is omitted, the symbol stored at each position is used.
        """
        for bit, level in enumerate(self._levels):
            goes_right = level[positions] if symbols is None else (symbols >> bit) & 1
            ones = level.rank(positions)
            positions = np.where(goes_right, level.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_interval == 0
        self._largest = int(text.max())
        self._transform = WaveletTree(text[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every occurrence.

        ``patterns`` has one non-empty pattern per row, padded with ``NO_SYMBOL``.
        """
        pattern_indices, low, high = self._search_backward(patterns)
        return np.repeat(pattern_indices, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def occurring(self, patterns: np.ndarray) -> np.ndarray:
        """Return the indices of the matching patterns without locating their occurrences."""
        return self._search_backward(patterns)[0]

    def _search_backward(self, patterns: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the indices of the matching patterns and their suffix array ranges."""
        active = np.flatnonzero(patterns.max(axis=1) <= self._largest)
        ranges = np.tile(
            [[0], [self._is_sampled.zeros + len(self._samples)]], len(active)
        )
        for column in patterns.T[::-1]:
            symbols = column[active]
            ranges = np.where(
                symbols == NO_SYMBOL,
                ranges,
                self._transform.sorted_rank(ranges, symbols),
            )
            has_match = ranges[0] < ranges[1]
            active = active[has_match]
            ranges = ranges[:, has_match]
        return active, *ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled row."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            starts[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return starts


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel.

    Uses prefix doubling, and each round sorts only the suffixes that are still tied.
    """
    size = len(text)
    order, tied = np.arange(size), np.arange(size)
    rank = lengths_to_offsets(np.bincount(text))[text]
    prefix_length = 1
    while len(tied):
        starts = order[tied]
        keys = rank[starts] * size + rank.take(starts + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        starts, keys = starts[key_order], keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length *= 2
    return order

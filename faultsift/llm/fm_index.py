"""An FM-index over a sequence of word ids (Ferragina and Manzini, FOCS 2000).

All operations are vectorised, so a whole batch of phrases is searched at once.
"""

import numpy as np

from faultsift.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Suffix array sampling interval, in text positions.
SAMPLE_RATE = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique 0 sentinel.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in one integer. Each later
    pass doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        suffix_array[positions] = suffixes
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the matrix layout of Claude and Navarro).

    The root splits on the least significant bit, so the leaves are sorted by symbol. Traversing
    from a position to a leaf therefore gives the symbol's rank at that position plus the count of
    smaller symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            go_right = bits[positions] if symbols is None else symbols >> level & 1
            ones = bits.rank(positions)
            positions = np.where(go_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """A phrase search index over positive symbols that does not store the original sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._size, self._largest = len(text), text.max()
        self._last_column = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all occurrences of the phrases ``symbols[start : start + length]``.

        Returns the phrase index and text position of each match. Phrases must be non-empty.
        """
        first_rows, counts = self._backward_search(symbols, starts, lengths)
        return lengths_to_segment_ids(counts), self._locate(
            concat_ranges(first_rows, counts)
        )

    def _backward_search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.arange(len(starts))
        remaining = lengths
        while len(active):
            remaining = remaining - 1
            query_symbols = symbols[starts[active] + remaining]
            in_range = (query_symbols > 0) & (query_symbols <= self._largest)
            new_bounds = (
                self._last_column.sorted_rank(bounds[:, active], query_symbols)
                * in_range
            )
            bounds[:, active] = new_bounds
            still_active = (new_bounds[0] < new_bounds[1]) & (remaining > 0)
            active = active[still_active]
            remaining = remaining[still_active]
        return bounds[0], bounds[1] - bounds[0]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            sampled = self._sampled[rows]
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            rows = self._last_column.sorted_rank(rows[~sampled])
            pending = pending[~sampled]
            steps += 1
        return positions

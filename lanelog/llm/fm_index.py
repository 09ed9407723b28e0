"""An FM-index over a sequence of word IDs. All query methods are vectorised."""

import numpy as np

from lanelog.llm.arrays import lengths_to_offsets, is_run_start

# Suffix array sampling interval. Every position is fewer than this many steps from a sample.
SAMPLE_INTERVAL = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be the only 0.

    Uses prefix doubling: each pass sorts the still-tied suffixes by twice as many symbols.
    """
    size = len(symbols)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
    prefix_length = 2
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        suffix_array[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] << 32 | rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletTree:
    """Answers symbol rank queries using one bit-vector rank per symbol bit.

    Uses the wavelet matrix layout (Claude and Navarro, 2012) to avoid storing node boundaries: the
    nodes of a level share one bit vector, with all left children before all right children.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        max_symbol = int(symbols.max())
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range(max_symbol.bit_length())):
            bits = symbols & 1 << shift != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(is_run_start(symbols))
        self._leaf_start = np.zeros(max_symbol + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the tree."""
        for shift, level in self._levels:
            positions = self._descend(level, positions, symbols >> shift & 1)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level.at(positions)
            symbols = symbols * 2 + bits
            positions = self._descend(level, positions, bits)
        return symbols, positions - self._leaf_start[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(bits, level.zeros + ones, positions - ones)


class FmIndex:
    """Finds phrases in a sequence of positive symbols without storing the raw sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(terminated)
        self._preceding = WaveletTree(terminated[suffixes - 1])
        self._first_row = lengths_to_offsets(np.bincount(terminated))
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase
        `symbols[start:start + length]`. Uses backward search, stopping early on an empty range.
        """
        alphabet = np.flatnonzero(np.diff(self._first_row))[1:]
        in_alphabet = np.isin(symbols, alphabet)
        rows = np.tile([[0], [self._first_row[-1]]], len(starts))
        active, steps = np.flatnonzero(lengths), 0
        while len(active):
            steps += 1
            positions = starts[active] + lengths[active] - steps
            is_known = in_alphabet[positions]
            rows[:, active[~is_known]] = 0
            active = active[is_known]
            symbol = symbols[positions[is_known]]
            rows[:, active] = self._first_row[symbol] + self._preceding.rank(
                symbol, rows[:, active]
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > steps)
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start of each row's suffix by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbol, rank = self._preceding.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._first_row[symbol] + rank
        return positions

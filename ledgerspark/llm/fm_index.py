"""An FM-index over an integer sequence (Ferragina and Manzini, 2000), with vectorised multi-pattern search."""

import numpy as np

from ledgerspark.llm.batches import is_run_start, is_in_duplicate_run


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A pointerless wavelet tree with one bit vector per level (Claude, Navarro and Ordóñez, 2015).

    Branching starts at the least significant bit, so the leaves are in symbol order. A traversal therefore ends at
    the number of smaller symbols plus the rank of the symbol itself, as required by backward search.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            left = symbols.compress(~bits)
            self._levels.append((BitVector(bits), len(left)))
            symbols = np.concatenate([left, symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols, plus the equal symbols before each position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, (bits, num_zeros) in enumerate(self._levels):
            goes_right = (
                bits[positions] if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                goes_right, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An FM-index over non-negative symbols. The sequence must end with a sentinel 0 that occurs nowhere else."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 8) -> None:
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_interval == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern.

        Each row of `patterns` must use only symbols in the indexed sequence. Shorter patterns are left-padded with -1.
        """
        bounds = np.tile([[0], [self._size]], len(patterns))
        active = np.arange(len(patterns))
        for symbols in patterns.T[::-1]:
            active = active[symbols[active] >= 0]
            bounds[:, active] = self._preceding.sorted_rank(
                bounds[:, active], symbols[active]
            )
            active = active[bounds[0, active] < bounds[1, active]]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to sequence positions by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    padded = np.pad(symbols, (0, prefix_len))
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        order = np.argsort(keys)
        starts = suffixes[tied_rows[order]]
        run_start_mask = is_run_start(keys[order])
        suffixes[tied_rows] = starts
        rank[starts] = np.maximum.accumulate(tied_rows * run_start_mask)
        still_tied = is_in_duplicate_run(run_start_mask)
        tied_rows = tied_rows.compress(still_tied)
        starts = starts.compress(still_tied)
        keys = rank[starts] * size + rank[starts + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes

"""A keyed permutation of [0, n) without a lookup table: a Feistel network with cycle-walking (Black and Rogaway)."""

import hashlib
from collections.abc import Sequence

import numpy as np

from ledgerspark.llm.batches import splitmix64

_PASSES = 6


class Permutation:
    """A pseudorandom permutation of `range(size)`, determined by `key`."""

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = max(1, -(-(size - 1).bit_length() // 2))
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _PASSES), "<u8"
        )

    def slots(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._keys)

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        """Encrypt each value repeatedly until it is back in range, which averages fewer than four iterations."""
        values = values.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"Only numbers from 0 to {self._size - 1} are permuted.")
        pending = np.arange(len(values))
        mask = (1 << self._half_bits) - 1
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

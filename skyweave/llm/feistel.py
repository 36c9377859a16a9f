"""A keyed permutation of 0 to n - 1 that each task can evaluate independently, without a lookup table or a sort."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from skyweave.llm.numerics import splitmix64


@dataclass(frozen=True)
class FeistelPermutation:
    """An eight-round Feistel network over the smallest even number of bits that can represent ``size`` values.

    Out-of-range outputs are permuted again until they are in range (cycle-walking; Black and Rogaway, 2002), which
    takes fewer than four passes on average. It is suitable for shuffling but is not cryptographically secure.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Return the permuted position of each value."""
        return self._walk(values, lambda x: self._network(x, self._layer_keys()))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Invert the permutation, returning the value at each position."""
        return self._walk(
            positions, lambda x: self._network(x, self._layer_keys()[::-1])
        )

    def _layer_keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right + round_key) & mask)
        return right << half_bits | left

    def _walk(
        self, values: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only 0 to {self.size - 1} can be permuted.")
        values = network(values)
        while (out_of_range := values >= self.size).any():
            values[out_of_range] = network(values[out_of_range])
        return values.astype(np.int64)

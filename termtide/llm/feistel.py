"""A keyed, invertible permutation of ``range(size)`` that any task can evaluate independently at any index."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from termtide.llm.arrays import mix64


class FeistelPermutation:
    """An eight-round Feistel network over the smallest even bit width that covers ``range(size)``.

    Out-of-range results are permuted again until they are in range (cycle-walking; Black and Rogaway, 2002), which
    takes at most four steps on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half = max(1, ((size - 1).bit_length() + 1) // 2)
        self._mask = (1 << self._half) - 1
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._encrypt)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._decrypt)

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(indices).astype(np.uint64)
        pending = np.arange(len(indices))
        if np.any(values >= self._size):
            raise ValueError(f"only numbers from 0 to {self._size - 1} are permuted")
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._round_keys:
            left, right = right, left ^ mix64(right ^ key) & self._mask
        return left << self._half | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._round_keys[::-1]:
            left, right = right ^ mix64(left ^ key) & self._mask, left
        return left << self._half | right

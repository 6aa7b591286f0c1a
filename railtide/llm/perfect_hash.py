"""Minimal perfect hash for 128-bit keys, built as a cascade of bit arrays (Limasset et al., 2017).

Each level sets a bit for every key that hashes to a position without collision; colliding keys move to the next level.
A key's slot is the rank of its bit (the number of set bits before it). This takes under four bits per key, and the keys
themselves are not stored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from railtide.llm.arrays import lengths_to_offsets, mix64

_SLOTS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """Maps each of n keys to a unique slot from 0 to n - 1. Keys are rows of two 64-bit integers."""

    def __init__(self, bits: np.ndarray, level_sizes: Sequence[int]) -> None:
        self.bits = bits
        self.level_sizes = list(level_sizes)
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from one or more distinct keys. The result does not depend on key order."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 64 * (_SLOTS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(bits, [len(level) for level in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key returns -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending, level_start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            word_index, bit_index = np.divmod(
                level_start + _hash_positions(keys[pending], level, size), 64
            )
            bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
            found = (self.bits[word_index] & bit_mask) != 0
            rank = self._set_before[word_index] + np.bitwise_count(
                self.bits[word_index] & (bit_mask - 1)
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            level_start = level_start + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + level) ^ keys[:, 1].view(np.uint64)) % size
    ).astype(np.int64)

"""Longest common subsequence (LCS) of two pages' lines, computed in linear space."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of one longest common subsequence of two lists of unsigned 64-bit hashes.

    Lines that appear on only one side are filtered out first, which resolves most page pairs immediately. The rest is
    split recursively where the optimal alignment crosses the midpoint (Hirschberg, 1975).
    """
    common = set(left).intersection(right)
    indices = [i for i, line in enumerate(left) if line in common]
    left, right = [left[i] for i in indices], [line for line in right if line in common]
    right_iter = iter(right)
    if all(line in right_iter for line in left):
        return indices
    mid = len(left) // 2
    split = int(
        (
            _lcs_prefix_lengths(left[:mid], right)
            + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    head = longest_common_subsequence(left[:mid], right[:split])
    tail = longest_common_subsequence(left[mid:], right[split:])
    return [indices[i] for i in head] + [indices[mid + i] for i in tail]


def _lcs_prefix_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``, using a bit-parallel algorithm (Hyyrö, 2004)."""
    right_hashes = np.array(right, np.uint64)
    full_mask = (1 << len(right)) - 1

    @lru_cache(maxsize=256)
    def get_match_mask(line: int) -> int:
        return int.from_bytes(
            np.packbits(right_hashes == line, bitorder="little").tobytes(), "little"
        )

    state = full_mask
    for line in left:
        matched = state & get_match_mask(line)
        state = ((state + matched) | (state - matched)) & full_mask
    increments = np.frombuffer(
        (state ^ full_mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.concatenate(
        [
            [0],
            np.unpackbits(increments, count=len(right), bitorder="little").cumsum(
                dtype=np.int64
            ),
        ]
    )

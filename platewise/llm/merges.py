"""Vectorized byte-pair encoding (BPE) merges over flat arrays of symbols.

Each pass looks up the rank of every adjacent pair, merges the leftmost lowest-rank pair in all
words at once, and compacts the array. Words with no mergeable pair are excluded from later passes.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from platewise.llm.arrays import Ragged

# Symbols are piece ids or, above that range, code points. Two symbols pack into one integer key.
_SYMBOL_BITS = 24
_NO_PAIR = np.iinfo(np.int32).max

# The vectorized path takes one pass per merge, so longer words (e.g. a line of a million identical
# characters) fall back to a heap, which applies the same merges in the same order.
LONGEST_ARRAY_WORD = 256


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of symbols into a single int64 key."""
    return left.astype(np.int64) << _SYMBOL_BITS | right


class MergeTable:
    """BPE merge rules, mapping each symbol pair to its rank (lowest first) and merged symbol."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self._pairs = pd.Index(
            pair_keys(*np.array(list(merges), np.int32).reshape(-1, 2).T)
        )
        # Append a sentinel entry for failed lookups, which return index -1.
        self._ranks, self._products = np.array(
            [*merges.values(), (_NO_PAIR, -1)]
        ).T.copy()

    def apply(self, words: Ragged) -> np.ndarray:
        """Apply merges until no mergeable pair remains.

        Each resulting token is stored at the position of its first symbol; other positions are -1.
        """
        result = np.full(len(words.values), -1, np.int32)
        is_long = words.lengths > LONGEST_ARRAY_WORD
        for word_idx in np.flatnonzero(is_long):
            span = slice(*words.offsets[word_idx : word_idx + 2])
            result[span] = self._merge_by_heap(words.values[span].tolist())

        positions = np.flatnonzero(np.repeat(~is_long, words.lengths))
        symbols = words.values[positions]
        lengths = words.lengths[~is_long]
        pairs = self._find(symbols, np.roll(symbols, -1))
        while len(lengths):
            ends = np.cumsum(lengths)
            pairs[ends - 1] = -1
            # Pack the position into the low bits so the minimum is the leftmost lowest-rank pair.
            sort_keys = self._ranks[pairs] << 32 | np.arange(len(pairs))
            min_keys = np.minimum.reduceat(sort_keys, ends - lengths)
            has_merge = min_keys >> 32 != _NO_PAIR

            keep_mask = np.repeat(has_merge, lengths)
            finished_idx = np.flatnonzero(~keep_mask)
            result[positions[finished_idx]] = symbols[finished_idx]

            merge_idx = min_keys[has_merge] & 0xFFFFFFFF
            symbols[merge_idx] = self._products[pairs[merge_idx]]
            pairs[merge_idx] = self._find(
                symbols[merge_idx], symbols.take(merge_idx + 2, mode="clip")
            )
            pairs[merge_idx - 1] = self._find(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            pairs = pairs[keep_idx]
            positions = positions[keep_idx]
            lengths = lengths[has_merge] - 1
        return result

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(pair_keys(left, right))

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))
        heap = []

        def push_pair(left: int, right: int) -> None:
            if left >= 0 and right < size:
                key = symbols[left] << _SYMBOL_BITS | symbols[right]
                if key in self._pairs:
                    pair = self._pairs.get_loc(key)
                    heapq.heappush(
                        heap, (int(self._ranks[pair]), left, right, key, pair)
                    )

        for left in range(size - 1):
            push_pair(left, left + 1)
        while heap:
            _, left, right, key, pair = heapq.heappop(heap)
            if symbols[left] << _SYMBOL_BITS | symbols[right] == key:
                symbols[left], symbols[right] = int(self._products[pair]), -1
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_pair(prev_idx[left], left)
                push_pair(left, next_idx[left])
        return symbols

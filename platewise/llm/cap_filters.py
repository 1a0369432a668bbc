"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches unit vectors whose inner product with it is at least
``height``. Similar vectors tend to match the same filters. Each direction concatenates one random
codeword from each of three coordinate blocks, so searching a code of ``words ** 3`` filters takes
only ``3 * words`` inner products. Each code first applies its own random projection, which makes
its behaviour independent of the embedding dimension.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from platewise.llm.vectors import normalise_rows

_BLOCKS = 3
_BLOCK_DIMS = 24
_CODE_DIMS = _BLOCKS * _BLOCK_DIMS

# Enough filters per vector that unrelated vectors rarely collide.
_FILTERS_PER_VECTOR = 64
_MIN_WORDS = 32
_TRIAL_CODES, _TRIAL_PAIRS = 16, 500


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes of ``words ** 3`` filters each, all derived from the seed."""

    words: int
    height: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, cosine: float, recall: float, seed: int = 0
    ) -> "CapFilters":
        """Build filters for ``num_vectors`` vectors that achieve ``recall`` at the given cosine.

        A vector matches about one filter per code. After random projection, a pair's collision
        probability depends only on its angle, so it is estimated from synthetic pairs rather than
        from the data.
        """
        if not (0 < cosine <= 1 and 0 < recall < 1):
            raise ValueError("the cosine must be in (0, 1] and the recall in (0, 1)")
        num_words = max(
            _MIN_WORDS, math.ceil((_FILTERS_PER_VECTOR * num_vectors) ** (1 / _BLOCKS))
        )
        trial = cls(
            num_words, _cap_threshold(share=num_words**-_BLOCKS), _TRIAL_CODES, seed
        )

        rng, collisions = np.random.default_rng(seed), 0
        for code in range(trial.codes):
            base, noise = rng.standard_normal((2, _TRIAL_PAIRS, _CODE_DIMS), np.float32)
            perturbed = cosine * base + math.sqrt(1 - cosine**2) * noise
            matches = [
                set(zip(*trial.decode(points, code))) for points in (base, perturbed)
            ]
            collisions += len({pair for pair, _ in matches[0] & matches[1]})
        # Subtract two standard errors so that sampling noise does not lower the recall.
        collision_prob = (collisions - 2 * math.sqrt(collisions)) / (
            _TRIAL_CODES * _TRIAL_PAIRS
        )
        if collision_prob <= 0:
            raise ValueError(
                f"a cosine of {cosine} is too low for near-duplicate filters"
            )
        return replace(trial, codes=math.ceil(math.log(1 - recall, 1 - collision_prob)))

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every vector-filter match across all codes."""
        unit_vectors = normalise_rows(vectors).astype(np.float32)
        matches = []
        for code in range(self.codes):
            rng = np.random.default_rng([self.seed, code, 1])
            projection = rng.standard_normal((vectors.shape[1], _CODE_DIMS), np.float32)
            matches.append(self.decode(unit_vectors @ projection, code))
        return tuple(map(np.concatenate, zip(*matches)))

    def codebook(self, code: int) -> np.ndarray:
        """Return each block's codewords, scaled so that one per block forms a unit vector."""
        rng = np.random.default_rng([self.seed, code, 2])
        codewords = rng.standard_normal((_BLOCKS, self.words, _BLOCK_DIMS), np.float32)
        return normalise_rows(codewords).astype(np.float32) / math.sqrt(_BLOCKS)

    def decode(self, points: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every point-filter match in one code.

        Codeword prefixes are extended block by block, and pruned if even the best remaining
        codewords cannot reach the threshold, so the work is proportional to the number of matches.
        """
        points = points / np.linalg.norm(points, axis=1, keepdims=True)
        blocks = points.reshape(-1, _BLOCKS, _BLOCK_DIMS).transpose(1, 0, 2)
        scores = blocks @ self.codebook(code).transpose(0, 2, 1)
        max_scores = scores.max(axis=2)
        rows = np.flatnonzero(max_scores.sum(axis=0) >= self.height)
        remaining_score = np.full(len(rows), self.height)
        filter_ids = np.full(len(rows), code)
        for block in range(_BLOCKS):
            min_score = remaining_score - max_scores[block + 1 :, rows].sum(axis=0)
            prefix_idx, word_idx = np.nonzero(scores[block, rows] >= min_score[:, None])
            rows = rows[prefix_idx]
            remaining_score = (
                remaining_score[prefix_idx] - scores[block, rows, word_idx]
            )
            filter_ids = filter_ids[prefix_idx] * self.words + word_idx
        return rows, filter_ids


def _cap_threshold(share: float) -> float:
    """Return the inner-product threshold of a cap covering ``share`` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    area = np.cumsum((1 - heights**2) ** ((_CODE_DIMS - 3) / 2))
    return float(heights[np.searchsorted(area, share * area[-1])])

"""Binary quantization of randomly rotated vectors (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and reduced to the signs of its coordinates. Those bits and
one scalar, the cosine similarity between the vector and its sign vector, give an unbiased estimate
of its inner product with a query. The same scalar bounds the error.
"""

import math
from dataclasses import dataclass

import numpy as np

# Query coordinates are quantized to this many bits, so queries also pack into a few bit planes.
_QUERY_BITS = 4


def code_bits(dims: int, min_bits: int) -> int:
    """Return the code length in bits, a power of two. Zero-padding improves a code's accuracy."""
    return 1 << (max(dims, min_bits, 64) - 1).bit_length()


def rotate(vectors: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Rotate into ``bits`` dimensions via three rounds of random signs and Hadamard transforms."""
    result = np.zeros((bits, len(vectors)), np.float32)
    result[: vectors.shape[1]] = vectors.T
    for signs in np.random.default_rng([seed, bits]).choice([-1, 1], (3, bits, 1)):
        result *= signs / math.sqrt(bits)
        for stage in range(bits.bit_length() - 1):
            pairs = result.reshape(1 << stage, 2, -1)
            pairs[:, 0], pairs[:, 1] = (
                pairs[:, 0] + pairs[:, 1],
                pairs[:, 0] - pairs[:, 1],
            )
    return np.ascontiguousarray(result.T)


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each rotated unit vector's packed sign bits and cosine similarity to its signs."""
    alignment = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1), np.where(
        alignment > 0, np.minimum(alignment, 1), 1
    )


@dataclass(frozen=True)
class Codes:
    """Packed binary codes. ``words`` has one row per 64 bits and one column per vector."""

    words: np.ndarray
    alignment: np.ndarray

    @classmethod
    def of(cls, packed: np.ndarray, alignment: np.ndarray) -> "Codes":
        """Build from the output of ``encode``."""
        return cls(np.ascontiguousarray(packed.view(np.uint64).T), alignment)

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate each rotated unit query's inner product and standard error for every vector."""
        bits = queries.shape[1]
        query_min = queries.min(axis=1, keepdims=True)
        step = (queries.max(axis=1, keepdims=True) - query_min) / (
            (1 << _QUERY_BITS) - 1
        )
        levels = np.rint((queries - query_min) / np.where(step > 0, step, 1)).astype(
            np.uint8
        )

        level_sums = np.zeros((len(queries), len(self.alignment)), np.int32)
        for plane in reversed(range(_QUERY_BITS)):
            level_sums <<= 1
            query_words = np.packbits(levels >> plane & 1, axis=1).view(np.uint64).T
            for query_word, word in zip(query_words, self.words):
                level_sums += np.bitwise_count(query_word[:, None] & word)

        popcounts = np.bitwise_count(self.words).sum(axis=0, dtype=np.float32)
        masked_sums = step * level_sums.astype(np.float32) + query_min * popcounts
        query_sums = (step * levels + query_min).sum(axis=1, keepdims=True)
        inner_products = (2 * masked_sums - query_sums) / (
            math.sqrt(bits) * self.alignment
        )
        variance = (1 - self.alignment**2) / (bits - 1) + step**2 / 12
        return inner_products, np.sqrt(variance) / self.alignment

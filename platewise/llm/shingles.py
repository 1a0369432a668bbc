"""Word shingling and MinHash sketches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.arrays import (
    Ragged,
    hash_strings,
    hash_windows,
    mix_bits,
    split_words,
)

TOKEN = np.dtype("<u2")


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles as 64-bit hashes in ascending order.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` yields one shingle,
    and a text with no words yields none.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_hashes = words.with_values(hash_strings(vocabulary)[words.values])
    return hash_windows(word_hashes, shingle_words).distinct()[0]


def minwise_tokens(sets: Ragged, num_permutations: int, seed: int) -> np.ndarray:
    """Compute MinHash sketches: a 16-bit hash of each set's minimum under each random permutation.

    Two sets have the same token with a probability equal to their Jaccard similarity.
    """
    members = sets.values.astype(np.uint32)
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=num_permutations, dtype=np.uint32
        )
        | 1
    )
    min_hashes = np.zeros((len(sets), num_permutations), np.uint64)
    starts = sets.starts
    min_hashes[sets.lengths > 0] = np.transpose(
        [
            np.minimum.reduceat(members * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    return mix_bits(min_hashes).astype(TOKEN)


def unpack_sketches(sketches: pa.Array) -> np.ndarray:
    """Unpack binary sketches into a matrix with one row per sketch."""
    return Ragged.of_bytes(sketches).values.view(TOKEN).reshape(len(sketches), -1)


def count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count matching tokens for each (left, right) pair. Sketch length must be a multiple of 8."""
    packed_matches = (left[:, None, :] == right[None, :, :]).view(np.uint64)
    return np.bitwise_count(packed_matches).sum(axis=2, dtype=np.int16)

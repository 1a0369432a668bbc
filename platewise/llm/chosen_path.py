"""Tree construction for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples a few sketch positions and splits its documents by their tokens at those
positions, so more similar documents are more likely to share a child. Nodes are split until they
are small enough for all-pairs comparison. Splitting cannot isolate a document with high mean
similarity to its node, so such a document stops branching and is compared with all members.

The trees are built one level at a time, as tables of (node, document). No task holds more than
about ``leaf_size`` members of a node.
"""

import itertools
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    explode,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from platewise.llm.frames import map_groups
from platewise.llm.shingles import TOKEN, count_matching_tokens, unpack_sketches
from platewise.operators.joins import lookup_join
from platewise.sources.scratch import materialize

_TOKENS_PER_STEP = 3
# Expected number of a node's children shared by a pair at the similarity threshold.
_EXPECTED_PATHS = 1.65
# A document stops branching once its mean similarity to its node reaches this fraction of the
# threshold.
_CROWDING = 0.6


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity and recall settings, from which the remaining join parameters are derived.

    ``recall`` applies to a single pair exactly at the threshold; it is higher for closer pairs.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise ValueError("a shingle needs a word and a leaf needs two documents")

    @property
    def branches(self) -> int:
        """Number of independent samples of sketch positions per internal node."""
        return math.ceil(_EXPECTED_PATHS / self.threshold**_TOKENS_PER_STEP)

    @property
    def trees(self) -> int:
        """Number of trees needed to use at most half the false-negative budget at any depth."""
        collision_prob = self.threshold**_TOKENS_PER_STEP
        extinction_prob = 0.0
        for _ in range(100):
            extinction_prob = (
                1 - collision_prob + collision_prob * extinction_prob
            ) ** self.branches
        miss_prob = max(1 - collision_prob * (1 - extinction_prob), 1e-12)
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob))

    @property
    def tokens(self) -> int:
        """Sketch length, large enough to give each root its own positions."""
        return 128 * math.ceil(self.trees * _TOKENS_PER_STEP / 128)

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching tokens for a candidate pair.

        This cutoff uses the other half of the false-negative budget.
        """
        match_prob = self.threshold
        num_tokens = self.tokens
        pmf = reduce(
            np.convolve, itertools.repeat([1 - match_prob, match_prob], num_tokens)
        )
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2))


def build_trees(sketches: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Build the trees from (``id``, ``sketch``) rows and return nodes where each may have a match.

    Each output row has the ``node``, the ``id``, and whether the document continues ``branching``.
    Among the candidates compared with it, ``closest`` has the most matching tokens, and ``earlier``
    has the most among those with smaller ids. The ``..._agreement`` columns hold those token
    counts, or 0 if there is no such candidate.
    """
    roots = [
        xxhash64(
            lit(tree), _slice_sketch(lit(tree * _TOKENS_PER_STEP), _TOKENS_PER_STEP)
        )
        for tree in range(config.trees)
    ]
    children = [_child_node(branch, config) for branch in range(config.branches)]

    levels = []
    frontier = sketches.select(explode(array(*roots)).alias("node"), "id")
    while True:
        levels.append(materialize(_compare_blocks(frontier, sketches, config)))
        branching = levels[-1].where("branching").select("node", "id")
        if branching.isEmpty():
            return reduce(DataFrame.union, levels)
        frontier = materialize(
            branching.join(sketches, "id").select(
                explode(array(*children)).alias("node"), "id"
            )
        )


def _slice_sketch(position: Column, count: int = 1) -> Column:
    return substring(
        "sketch", position * TOKEN.itemsize + 1, lit(count * TOKEN.itemsize)
    )


def _child_node(branch: int, config: ChosenPathConfig) -> Column:
    """Return a document's child node id; a branch's sampled positions depend only on the parent."""
    draws = (
        xxhash64("node", lit(branch), lit(step)) for step in range(_TOKENS_PER_STEP)
    )
    tokens = [
        _slice_sketch(pmod(draw, lit(config.tokens)).cast("int")) for draw in draws
    ]
    return xxhash64("node", lit(branch), *tokens)


def _compare_blocks(
    frontier: DataFrame, sketches: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare sketches pairwise within random blocks of each node; a leaf is a single block."""
    leaf_size = config.leaf_size
    min_agreement = config.min_agreement
    branching_cutoff = _CROWDING * config.threshold * config.tokens

    def compare_block(block: pa.RecordBatch):
        nodes = block["node"].to_numpy()
        ids = block["id"].to_numpy()
        sketch = block["sketch"]
        match_counts = count_matching_tokens(
            unpack_sketches(sketch), unpack_sketches(sketch)
        )
        np.fill_diagonal(match_counts, 0)
        is_internal = block["size"][0].as_py() > leaf_size
        is_branching = is_internal & (
            match_counts.sum(axis=1) < branching_cutoff * (len(ids) - 1)
        )
        candidate_scores = match_counts * (match_counts >= min_agreement)
        columns = [nodes, ids, is_branching]
        for scores in (candidate_scores, candidate_scores * (ids < ids[:, None])):
            columns += [ids[scores.argmax(axis=1)], scores.max(axis=1)]
        keep_mask = is_internal | candidate_scores.any(axis=1)
        yield [column[keep_mask] for column in columns]

    # Deduplicate leaves by membership, since the same documents form a leaf in many trees.
    dedup_key = when(col("size") <= leaf_size, col("members")).otherwise(col("node"))
    nodes = materialize(
        frontier.groupBy("node")
        .agg(F.count("*").alias("size"), bit_xor(xxhash64("id")).alias("members"))
        .where(col("size") > 1)
        .groupBy("size", dedup_key)
        .agg(F.min("node").alias("node"))
        .select("node", "size")
    )
    blocks = (
        lookup_join(frontier, nodes, "node")
        .join(sketches, "id")
        .withColumn(
            "block", pmod(xxhash64("node", "id"), ceil(col("size") / leaf_size))
        )
    )
    schema = (
        "node bigint, id bigint, branching boolean, "
        "closest bigint, closest_agreement int, earlier bigint, earlier_agreement int"
    )
    return map_groups(blocks, ["node", "block"], compare_block, schema)

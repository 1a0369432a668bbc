"""Reduce the cost of all-pairs comparison in oversized nodes without losing matches.

Oversized nodes come from large groups of duplicates, or from boilerplate that dominates many
otherwise different documents. The ``kin`` column holds a document's known connected component.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    struct,
    xxhash64,
)

from platewise.llm.chosen_path import ChosenPathConfig
from platewise.llm.frames import with_computed_columns
from platewise.llm.shingles import shingle_sets
from platewise.operators.joins import lookup_join
from platewise.sources.scratch import materialize

# Counting shingles is cheaper than comparing sketches once a bucket has more than this multiple of
# ``leaf_size`` non-passive members outside its largest component.
_COSTLY_LEAVES = 8


def build_candidate_buckets(
    node_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: ChosenPathConfig,
) -> DataFrame:
    """Convert tree node members to bucket rows for ``into_tiles``, using known ``components``."""
    members = materialize(
        _merge_nodes_by_component(node_members, components, config.leaf_size)
    )
    large_buckets = materialize(
        members.where(~col("passive"))
        .groupBy("bucket", "kin")
        .count()
        .groupBy("bucket")
        .agg((F.sum("count") - F.max("count")).alias("rivals"))
        .where(col("rivals") > _COSTLY_LEAVES * config.leaf_size)
    )
    if large_buckets.isEmpty():
        return members
    flagged = lookup_join(members, large_buckets, "bucket", "left")
    is_small = col("rivals").isNull()
    candidates = _prune_by_similarity_bound(
        materialize(flagged.where(~is_small)), texts, config
    )
    return materialize(
        flagged.where(is_small).drop("rivals").union(candidates.select(members.columns))
    )


def _merge_nodes_by_component(
    node_members: DataFrame, components: DataFrame, leaf_size: int
) -> DataFrame:
    """Map each node to a bucket, merging nodes dominated by the same component.

    A large group of duplicates dominates a node in every tree, alongside mostly the same other
    documents. Merging compares the group with each of those once instead of once per tree.
    """
    members = materialize(
        node_members.join(components.toDF("id", "kin"), "id", "left").select(
            "node", "id", coalesce("kin", "id").alias("kin"), "branching"
        )
    )
    dominated_nodes = (
        members.groupBy("node", "kin")
        .count()
        .where(2 * col("count") > leaf_size)
        .groupBy("node")
        .agg(xxhash64(F.max(struct("count", "kin"))["kin"]).alias("united"))
    )
    return (
        lookup_join(members, dominated_nodes, "node", "left")
        .groupBy(coalesce("united", "node").alias("bucket"), "id", "kin")
        .agg(bool_and("branching").alias("passive"))
    )


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Keep members that could reach the Jaccard threshold with a document in another component.

    A shingle is ``private`` if it occurs in only one component. The intersection of two documents
    is limited to either one's non-private shingles, while their union contains all shingles of one
    plus the private shingles of the other. This gives an upper bound on their similarity.
    """
    shingle_words = config.shingle_words

    def compute_shingles(batch: pa.Array):
        shingles = shingle_sets(batch, shingle_words)
        return [shingles.with_values(shingles.values.view("int64")).to_lists()]

    documents = members.select("id", "kin").distinct().join(texts, "id")
    shingled = with_computed_columns(
        documents, col("text"), compute_shingles, "shingles array<bigint>"
    )
    postings = materialize(
        shingled.select("id", "kin", explode("shingles").alias("shingle"))
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("kin") < F.max("kin")).alias("shared")
    )
    shingle_counts = (
        lookup_join(postings, shingle_flags.where("shared"), "shingle", "left")
        .groupBy("id")
        .agg(
            count("*").alias("size"), count_if(col("shared").isNull()).alias("private")
        )
    )
    member_stats = materialize(members.join(shingle_counts, "id"))
    min_private = member_stats.groupBy("bucket").agg(
        F.min("private").alias("fewest_private")
    )
    upper_bound = (col("size") - col("private")) / (col("size") + col("fewest_private"))
    return lookup_join(member_stats, min_private, "bucket").where(
        upper_bound >= config.threshold
    )

"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each node is mapped to a representative, the lowest-hash node it is known to reach, and the graph is
contracted to the edges between representatives. Each iteration removes a constant fraction of the
nodes, so even a long chain converges in O(log n) iterations, and no node's full adjacency list is
ever collected. Running union-find locally on each task's edges avoids most of those iterations.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from platewise.operators import chunks
from platewise.operators.joins import lookup_join
from platewise.sources.scratch import materialize

# Estimated size of an edge: two endpoints and their hashes, plus headroom.
_EDGE_BYTES = 40


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node id.

    ``edges`` must have two non-null bigint columns. Nodes with only self-loops are omitted.
    """
    remaining = materialize(_deduplicate_edges(edges))
    mappings = []
    while edge_count := remaining.count():
        # Full chunks contract much more of the graph than many small ones.
        num_tasks = math.ceil(edge_count * _EDGE_BYTES / chunks.CHUNK_BYTES)
        mapping = materialize(
            _find_representatives(
                remaining.coalesce(num_tasks), len(mappings)
            ).coalesce(num_tasks)
        )
        mappings.append(mapping)
        for end in ("a", "b"):
            remaining = lookup_join(remaining, mapping.toDF(end, f"leader_{end}"), end)
        contracted = _deduplicate_edges(remaining.select("leader_a", "leader_b"))
        remaining = materialize(contracted.coalesce(num_tasks))
    if not mappings:
        return remaining.toDF("node", "component")

    # Propagate labels from the last (smallest) mapping back to the first, which covers every node.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("leader", "root"), "leader", "left")
        labels = materialize(
            joined.select("node", coalesce("root", "leader").alias("leader"))
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, "leader").select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.toDF("a", "b")
        .where(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``, the lowest-hash node reachable within any chunk of edges."""

    def find_local_roots(chunk: pa.RecordBatch):
        a, b, hash_a, hash_b = (column.to_numpy() for column in chunk.columns)
        # Hashing a single bigint is bijective, so hashes both identify and order nodes.
        hashes, first_indices, endpoints = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = endpoints.reshape(2, -1)
        # Vectorised union-find: link each root to a smaller one, then apply path compression.
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch(
            [nodes, nodes[root], hashes[root]], ["node", "leader", "hash"]
        )

    hashed = edges.withColumns(
        {f"hash_{end}": xxhash64(lit(seed), end) for end in ("a", "b")}
    )
    return (
        chunks.map_chunks(
            hashed, find_local_roots, "node bigint, leader bigint, hash bigint"
        )
        .groupBy("node")
        .agg(min_by("leader", "hash").alias("leader"))
    )

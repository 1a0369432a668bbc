"""Pairwise comparison within buckets, using tiles of bounded size.

Buckets can be arbitrarily skewed, so each is split into blocks. A pair of blocks forms a tile, which
a task compares as a matrix without materializing a row per pair. Block pairs that need no comparison
are pruned, so a large group that is already known to be connected costs nothing.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from platewise.llm.arrays import Ragged, mark_run_starts
from platewise.operators.joins import lookup_join

# Maximum indicator matrix entries that ``intersection_sizes`` holds in memory at once.
_DENSE_CELLS = 1 << 21


def into_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each row to each of its tiles, adding ``tile`` and ``side``.

    ``members`` has the columns ``bucket``, ``id``, ``kin`` (known component) and a ``passive`` flag.
    A pair in a bucket may be skipped if both rows have the same non-null ``kin`` or are passive. Every
    other pair appears exactly once: on sides -1 and 1 of a tile, or in a tile where all sides are 0.
    """
    # Components large enough to fill blocks get a dedicated cell; the rest share one.
    large_component = when(col("count") * 4 > block_rows, col("kin"))
    cell_id = xxhash64("bucket", "passive", large_component)
    cells = (
        members.groupBy("bucket", "passive", "kin")
        .count()
        .groupBy("bucket", "passive", cell_id.alias("cell"))
        .agg(
            ceil(F.sum("count") / block_rows).alias("blocks"),
            when(count("*") == 1, F.max("kin")).alias("sole_kin"),
        )
        .groupBy("bucket")
        .agg(
            collect_list(struct("cell", "passive", "blocks", "sole_kin")).alias("cells")
        )
        .where(
            (size("cells") > 1) | _needs_comparison(col("cells")[0], col("cells")[0])
        )
    )

    def find_cell(*extra_keys: str) -> Column:
        target_id = xxhash64("bucket", "passive", *extra_keys)
        return get(F.filter("cells", lambda cell: cell["cell"] == target_id), 0)

    own_cell = col("own")
    other_cell = col("other")
    own_block = xxhash64(
        own_cell["cell"], pmod(xxhash64("id", "bucket"), own_cell["blocks"])
    )
    other_block = xxhash64(other_cell["cell"], "other_block")
    return (
        lookup_join(members, cells, "bucket")
        .withColumn("own", coalesce(find_cell("kin"), find_cell()))
        .withColumn(
            "other",
            explode(F.filter("cells", lambda cell: _needs_comparison(own_cell, cell))),
        )
        .withColumn("other_block", explode(sequence(lit(0), other_cell["blocks"] - 1)))
        .select(
            *members.columns,
            xxhash64(
                least(own_block, other_block), greatest(own_block, other_block)
            ).alias("tile"),
            (
                (own_block > other_block).cast("byte")
                - (own_block < other_block).cast("byte")
            ).alias("side"),
        )
    )


def _needs_comparison(left: Column, right: Column) -> Column:
    same_component = coalesce(left["sole_kin"] == right["sole_kin"], lit(False))
    return ~(same_component | (left["passive"] & right["passive"]))


def split_tile_sides(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, whose cross product gives the pairs to compare."""
    return np.flatnonzero(sides <= 0), np.flatnonzero(sides >= 0)


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    order = np.argsort(sets.values)
    is_run_start = mark_run_starts(sets.values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = sets.rows()[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    column_count = np.count_nonzero(is_run_start & is_shared)
    chunk_width = _DENSE_CELLS // max(len(sets), 1)
    for start in range(0, column_count, chunk_width):
        span = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        dense = np.zeros(
            (len(sets), min(chunk_width, column_count - start)), np.float32
        )
        dense[rows[span], columns[span] - start] = 1
        counts += (dense @ dense.T).astype(np.int64)
    return counts


def connected_groups(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each connected component of an adjacency matrix, skipping singletons."""
    adjacency = (adjacency | adjacency.T) & ~np.eye(len(adjacency), dtype=bool)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        component = []
        while len(frontier):
            unvisited[frontier] = False
            component.append(frontier)
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        yield np.concatenate(component)

"""Menu recommendations using item-to-item collaborative filtering.

Product similarity is the cosine similarity of two products' buyer sets. A candidate's score is the
sum of its similarities to every product the customer has purchased. Ties, including zero scores,
are broken by popularity. All candidates are scored.

Customers are hash-partitioned into shards and candidates into blocks. Each task scores one tile (a
shard against a block) and keeps the top k per customer; these are then merged into a global top k.
The customer-candidate cross product is never expanded into rows and product is not a shuffle key,
so popular products do not cause skew.
"""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    lit,
    row_number,
    sqrt,
    struct,
)

from platewise.functions.times import as_date
from platewise.loyalty.customers import identified_purchases
from platewise.operators.cooccurrence import cooccurrence, with_id_totals
from platewise.operators.sizes import replicate_across_tiles
from platewise.sources.scratch import materialize

# Target sizes: similarity matrix cells per task, and customers per shard.
MATRIX_CELLS = 1_000_000
_SHARD_CUSTOMERS = 100_000

# Similarities are fixed-point integers, so scores are exact regardless of summation order.
_SCALE = 1_000_000


def product_recommendations(
    purchases: DataFrame,
    menu: DataFrame,
    history_before: date | str = "2021-04-01",
    top_k: int = 5,
) -> DataFrame:
    """Return the ``top_k`` products each customer has not yet purchased; slot 1 ranks highest.

    Both the scores and the candidate set come only from purchases before ``history_before``.
    """
    history = purchases.where(col("order_date") < as_date(history_before))
    customers = materialize(
        identified_purchases(history, menu)
        .groupBy("customer_id")
        .agg(collect_set("product_id").alias("bought"))
    )
    candidates = materialize(_candidates(customers))
    num_blocks = max(1, math.ceil(candidates.count() ** 2 / MATRIX_CELLS))
    num_cores = purchases.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(
        max(customers.count() / _SHARD_CUSTOMERS, num_cores / num_blocks)
    )

    tile_keys = ("shard", "block")
    shards = replicate_across_tiles(
        customers, "customer_id", ("shard", num_shards), ("block", num_blocks)
    )
    blocks = replicate_across_tiles(
        candidates, "product_id", ("block", num_blocks), ("shard", num_shards)
    )
    schema = "customer_id bigint, product_id bigint, score bigint, buyers bigint"
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), desc("buyers"), "product_id"
    )
    return (
        shards.groupBy(*tile_keys)
        .cogroup(blocks.groupBy(*tile_keys))
        .applyInArrow(_make_tile_ranker(top_k, MATRIX_CELLS), schema)
        .withColumn("slot", row_number().over(rank_window))
        .where(col("slot") <= top_k)
        .select("customer_id", col("slot").cast("bigint"), "product_id")
    )


def _candidates(customers: DataFrame) -> DataFrame:
    """Return each purchased product with its buyer count and its nonzero product similarities."""
    counts = materialize(cooccurrence(customers, col("bought"), col("bought"), lit(1)))
    cosine = col("together") / (sqrt("left_total") * sqrt("right_total"))
    neighbour = struct("left_id", ceil(cosine * _SCALE).alias("similarity"))
    return (
        with_id_totals(counts)
        .groupBy(col("right_id").alias("product_id"))
        .agg(
            F.max("right_total").alias("buyers"),
            collect_list(neighbour).alias("similar"),
        )
    )


def _make_tile_ranker(top_k: int, max_cells: int):
    """Build a function that selects a block's top candidates for each customer in a shard."""

    def rank_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((4, 0), np.int64)]
        if len(shard) and len(block):
            block = block.sort_by(
                [("buyers", "descending"), ("product_id", "ascending")]
            )
            products = block["product_id"].to_numpy()
            buyer_counts = block["buyers"].to_numpy()
            neighbours = block["similar"].combine_chunks()
            neighbour_ids, similarities = (
                field.to_numpy() for field in neighbours.flatten().flatten()
            )
            # One row per product similar to a candidate, plus a final zero row for all others.
            unique_ids, row_indices = np.unique(neighbour_ids, return_inverse=True)
            matrix = np.zeros((len(unique_ids) + 1, len(products)))
            matrix[row_indices, neighbours.value_parent_indices().to_numpy()] = (
                similarities
            )
            matrix[np.searchsorted(unique_ids, products), np.arange(len(products))] = (
                -np.inf
            )

            max_history_len = (
                shard["bought"].combine_chunks().value_lengths().to_numpy().max()
            )
            for batch in shard.to_batches(
                max(1, max_cells // (int(max_history_len) * len(products)))
            ):
                customers = batch["customer_id"].to_numpy()
                bought = batch["bought"]
                bought_ids = bought.flatten().to_numpy()
                row_indices = np.where(
                    np.isin(bought_ids, unique_ids),
                    np.searchsorted(unique_ids, bought_ids),
                    -1,
                )
                offsets = bought.offsets.to_numpy()[:-1]
                scores = np.add.reduceat(matrix[row_indices], offsets - offsets[0])
                for _ in range(top_k):
                    # Columns are sorted by popularity, so argmax picks the most popular on ties.
                    (active,) = np.nonzero(scores.max(axis=1) >= 0)
                    best = scores.argmax(axis=1)[active]
                    best_scores = scores[active, best].astype(np.int64)
                    results.append(
                        np.stack(
                            [
                                customers[active],
                                products[best],
                                best_scores,
                                buyer_counts[best],
                            ]
                        )
                    )
                    scores[active, best] = -np.inf
        return pa.table(
            list(np.hstack(results)), ["customer_id", "product_id", "score", "buyers"]
        )

    return rank_tile

"""Co-occurrence counts for ids, computed as a sparse matrix product."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit

from platewise.operators.chunks import map_chunks


def cooccurrence(
    df: DataFrame, left: Column, right: Column, weight: Column
) -> DataFrame:
    """Sum the integer ``weight`` of the rows containing each (left id, right id) pair.

    ``left`` and ``right`` are arrays of distinct ids. Returns ``left_id``, ``right_id`` and
    ``together``. As in a cube, a null id marks a subtotal: (a, null) is the total for rows with a
    on the left, and (null, null) is the grand total.

    Rows are never exploded into pairs. Each task processes one left id at a time, aggregates the
    right ids of the rows containing it, and emits only those partial sums.
    """

    def count_pairs(chunk: pa.RecordBatch):
        left_arrays, right_arrays, weights = chunk.columns
        inverted_index = (
            pa.table(
                {"id": left_arrays.flatten(), "row": left_arrays.value_parent_indices()}
            )
            .group_by("id", use_threads=False)
            .aggregate([("row", "list")])
        )
        for left_id, row_indices in zip(
            inverted_index["id"], inverted_index["row_list"]
        ):
            right_ids = right_arrays.take(row_indices.values)
            pair_weights = weights.take(row_indices.values).take(
                right_ids.value_parent_indices()
            )
            totals = (
                pa.table({"id": right_ids.flatten(), "weight": pair_weights})
                .group_by("id", use_threads=False)
                .aggregate([("weight", "sum")])
            )
            columns = [
                pa.repeat(left_id, len(totals)),
                totals["id"],
                totals["weight_sum"],
            ]
            yield from pa.table(
                columns, ["left_id", "right_id", "together"]
            ).to_batches()

    subtotal_marker = array(lit(None).cast("bigint"))
    weighted_sets = df.select(
        concat(left, subtotal_marker).alias("left"),
        concat(right, subtotal_marker).alias("right"),
        weight.cast("bigint").alias("weight"),
    )
    return (
        map_chunks(
            weighted_sets,
            count_pairs,
            "left_id bigint, right_id bigint, together bigint",
        )
        .groupBy("left_id", "right_id")
        .agg(F.sum("together").alias("together"))
    )


def with_id_totals(counts: DataFrame) -> DataFrame:
    """Return co-occurrence pairs with their marginal totals, ``left_total`` and ``right_total``."""
    left_totals = counts.where(col("right_id").isNull()).select(
        "left_id", col("together").alias("left_total")
    )
    right_totals = counts.where(col("left_id").isNull()).select(
        "right_id", col("together").alias("right_total")
    )
    return counts.join(left_totals, "left_id").join(right_totals, "right_id")

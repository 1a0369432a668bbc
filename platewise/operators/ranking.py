"""Ranks, row numbers and exact quantiles that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from platewise.functions.literals import literal_array
from platewise.operators.sizes import estimate_num_tasks
from platewise.sources.scratch import materialize


def top_with_ties(df: DataFrame, metric: str) -> DataFrame:
    """Return all rows with the maximum value of ``metric``."""
    return df.where(col(metric) == df.agg(F.max(metric)).scalar())


def sort_with_balanced_partitions(
    df: DataFrame, order_by: Sequence[Column], partition_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Sort globally into range partitions of similar size, even if the sort key is skewed.

    ``orderBy`` would send all rows with the same key to one task, so ties are split by input
    partition id. One partition is created per ``partition_bytes`` of stored input, and the count is
    set explicitly to prevent Spark from coalescing them.
    """
    num_partitions = estimate_num_tasks(df, partition_bytes)
    partitioned_df = df.repartitionByRange(
        num_partitions, *order_by, spark_partition_id()
    )
    return partitioned_df.sortWithinPartitions(*order_by)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order.

    Each task sorts and numbers one range partition; offsetting by the sizes of earlier partitions
    makes the numbers global. Partitions are materialized before they are counted, so a task retry
    cannot move rows between them. Only one summary row per partition is collected.
    """
    sorted_df = materialize(
        sort_with_balanced_partitions(df, order_by).select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_position"),
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.min("_position")).collect()
    )

    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    next_row_number = 1
    for partition_id, row_count, first_position in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_position
        next_row_number += row_count
    offset = get(literal_array(offsets, "bigint"), col("_range"))
    return sorted_df.select((col("_position") + offset).alias(output_col), *df.columns)


def cumulative_histogram(
    df: DataFrame, group_col: str, value_col: str, block_width: int = 1000
) -> DataFrame:
    """Build a histogram for exact quantiles, with one row per group and distinct non-null value.

    Adds ``frequency`` (row count for the value), ``at_or_below`` (cumulative count in the group)
    and ``group_size``. The cumulative count is computed within blocks of ``block_width`` and then
    across block totals, so no single task processes all of a group's values.
    """
    counts = (
        df.groupBy(group_col, value_col)
        .agg(count("*").alias("frequency"))
        .where(col(value_col).isNotNull())
        .withColumn(
            "_block",
            struct(group_col, floor(col(value_col) / block_width).alias("number")),
        )
    )
    group_window = Window.partitionBy(col("_block")[group_col])
    block_offsets = (
        counts.groupBy("_block")
        .agg(F.sum("frequency").alias("_size"))
        .select(
            "_block",
            (F.sum("_size").over(group_window.orderBy("_block")) - col("_size")).alias(
                "_before"
            ),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    block_running_count = F.sum("frequency").over(
        Window.partitionBy("_block").orderBy(value_col)
    )
    return counts.join(block_offsets, "_block").select(
        group_col,
        value_col,
        "frequency",
        (col("_before") + block_running_count).alias("at_or_below"),
        "group_size",
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value that covers ``percent`` of rows."""
    meets_percentile = col("at_or_below") * 100 >= col("group_size") * percent
    return F.min(when(meets_percentile, col(value_col)))


def exact_median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its median, averaging the middle two for even counts."""
    upper_median = F.min(
        when(col("at_or_below") * 2 > col("group_size"), col(value_col))
    )
    return (exact_percentile(value_col, 50) + upper_median) / 2

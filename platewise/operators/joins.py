"""Joins against lookup tables with one row per join key."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
)

from platewise.operators.sizes import get_shuffle_partitions, estimate_input_bytes

LookupJoinType = Literal["inner", "left", "left_semi"]

# The sampling fraction is increased for small inputs to cover a minimum number of input bytes.
_SAMPLE_SHARE = 0.01
_MIN_SAMPLED_BYTES = 1024 * 1024

# A key is hot if it has enough sampled rows for a reliable estimate and would fill half a task.
_MIN_SAMPLED_ROWS = 30
_HOT_TASK_SHARE = 0.5


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: LookupJoinType = "inner",
) -> DataFrame:
    """Join unaggregated, possibly skewed rows to a lookup table.

    If the lookup is within the session's broadcast threshold, Spark broadcasts it automatically.
    Otherwise a salted join is used.
    """
    if _is_broadcastable(lookup):
        return df.join(lookup, on if isinstance(on, str) else list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: LookupJoinType = "inner",
) -> DataFrame:
    """Join to a lookup table, salting hot keys to distribute their rows across tasks.

    One job samples the join keys. Rows with a hot key are then salted by input partition id, and
    the matching lookup row is replicated for every salt. Sampling affects only which keys are
    salted, never the join result.

    Adaptive query execution alone is not enough: it measures skew in compressed bytes, and
    duplicate rows compress to almost nothing.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # Equal keys of different types would hash differently, and so get different salts.
    types_match = df.select(join_keys).dtypes == lookup.select(join_keys).dtypes
    num_salts = salt_counts(df, join_keys) if types_match else None
    return join_with_salts(df, lookup, join_keys, num_salts, how)


def join_with_salts(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    num_salts: Column | None,
    how: LookupJoinType = "inner",
) -> DataFrame:
    """Run a salted join with precomputed ``salt_counts``, for inputs that are joined repeatedly."""
    if num_salts is None:
        return df.join(lookup, join_keys, how)

    # Unlike a random number, the partition id is stable across task retries.
    row_salt = spark_partition_id() % num_salts
    all_salts = sequence(lit(0), num_salts - 1)
    return (
        df.withColumn("_salt", row_salt)
        .join(
            lookup.withColumn("_salt", explode(all_salts)), [*join_keys, "_salt"], how
        )
        .drop("_salt")
    )


def _is_broadcastable(table: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salt_counts(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts per key, or ``None`` if no key is hot.

    Runs one sampling job unless the input is broadcastable. There are at most twice as many hot
    keys as tasks, and salt counts scale with row counts, so lookup replication is bounded too.
    """
    if _is_broadcastable(df):
        return None
    key_hash = f"xxhash64({', '.join(join_keys)})"
    fraction = max(
        _SAMPLE_SHARE,
        min(1.0, _MIN_SAMPLED_BYTES / (estimate_input_bytes(df) or math.inf)),
    )
    sample = df.selectExpr(f"{key_hash} AS hash").sample(fraction, seed=0)
    counts = sample.groupBy("hash").count()
    tasks_per_key = (
        col("count") * get_shuffle_partitions(df) / counts.agg(F.sum("count")).scalar()
    )
    frequent = counts.where(col("count") >= _MIN_SAMPLED_ROWS).withColumn(
        "tasks", tasks_per_key
    )

    # Round salt counts up to powers of 16 so even many hot keys need only a few CASE branches.
    hashes_by_salt_count = defaultdict(list)
    for key in frequent.where(col("tasks") >= _HOT_TASK_SHARE).collect():
        hashes_by_salt_count[16 ** math.ceil(math.log(1 + 8 * key.tasks, 16))].append(
            str(key.hash)
        )
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {num_salts}"
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate from the minimum and maximum ``key`` in ``df``. Runs one job.

    Applying it to a large table before joining with ``df`` does not change the result. It is pushed
    down to the Parquet scan, which can skip most of the table if its keys increase over time.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return col(key).between(min_key, max_key)


def as_of_join(
    events: DataFrame,
    anchors: DataFrame | None,
    key: str,
    event_time: str,
    anchor_time: str,
    direction: Literal["on_or_after", "before"],
) -> DataFrame:
    """Return the event nearest to each key's anchor time in the given direction.

    ``events`` must have one row per key and time, and ``anchors`` one row per key. The result has
    the columns of ``events``; null times never match. Pass ``None`` for ``anchors`` if ``events``
    already contains the anchor time column.
    """
    if direction == "on_or_after":
        is_eligible, agg_func = col(event_time) >= col(anchor_time), min_by
    elif direction == "before":
        is_eligible, agg_func = col(event_time) < col(anchor_time), max_by
    else:
        raise ValueError(
            f"direction must be 'on_or_after' or 'before', not {direction!r}"
        )
    anchored = (
        events
        if anchors is None
        else events.join(anchors.select(key, anchor_time), key)
    )
    return (
        anchored.where(is_eligible)
        .groupBy(key)
        .agg(
            *(
                agg_func(name, event_time).alias(name)
                for name in events.columns
                if name != key
            )
        )
    )

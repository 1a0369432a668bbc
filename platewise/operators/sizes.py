"""Helpers for estimating input size and partitioning work into tasks of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64


def get_shuffle_partitions(df: DataFrame) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total input size from plan statistics, or ``None`` if unknown. Runs no job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return input_bytes if input_bytes < default_size else None


def estimate_num_tasks(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for about ``bytes_per_task`` of input each, at least one per core.

    Falls back to the session's shuffle partition count if the input size is unknown.
    """
    input_bytes = estimate_input_bytes(df)
    if input_bytes is None:
        return get_shuffle_partitions(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(input_bytes / bytes_per_task))


def replicate_across_tiles(
    df: DataFrame, key: str, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Hash-partition and replicate one side of a tiled all-pairs comparison.

    Each axis is a (column name, bucket count) pair. Rows are hashed by key into one bucket of
    ``hash_axis`` and replicated to every bucket of ``replica_axis``. Grouping by both columns then
    co-locates each pair of buckets exactly once.
    """
    bucket = pmod(xxhash64(key), lit(hash_axis[1])).cast("int")
    replica_buckets = explode(sequence(lit(0), lit(replica_axis[1] - 1)))
    return df.withColumn(hash_axis[0], bucket).withColumn(
        replica_axis[0], replica_buckets
    )

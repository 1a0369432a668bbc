"""DataFrame helpers for running vectorized code in bounded batches and deduplicating by id."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    row_number,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.llm.arrays import mark_run_starts, get_lengths, slice_by_size

Columns = Sequence[np.ndarray | pa.Array]

# Fixed overhead added to each row's size, so that empty rows also count towards the slice limit.
_ROW_OVERHEAD = 32
_OUTPUT_BATCH_ROWS = 20_000

# Spark's default Arrow batches reach tens of megabytes, and both the JVM and Python hold several
# copies.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(F.col(col_name).cast("string")), lit(""))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set a session-wide byte limit for Arrow batches, unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any existing columns with the same names.

    ``compute`` receives the strings or lists in ``source`` in slices of about ``slice_size`` bytes
    or elements, and returns one array per column. An oversized value gets its own slice. Only
    ``source`` is sent to Python, so Spark can still prune and filter the other columns.
    """
    limit_arrow_batch_bytes(rows.sparkSession)
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    @arrow_udf(StructType.fromDDL(schema))
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for span in slice_by_size(get_lengths(batch) + _ROW_OVERHEAD, slice_size):
                columns = _cast_columns(compute(batch[span]), fields)
                yield pa.StructArray.from_arrays(columns, fields=fields)
        # Python workers are reused, so Arrow's pool would otherwise retain memory the JVM needs.
        pa.default_memory_pool().release_unused()

    # Wrap the UDF in explode() so it runs once, however many columns and filters use its result.
    result_col = f"computed_{uuid.uuid4().hex}"
    return (
        rows.select("*", explode(array(compute_udf(source))).alias(result_col))
        .withColumns({field.name: F.col(result_col)[field.name] for field in fields})
        .drop(result_col)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    process: Callable[[pa.RecordBatch], Iterable[Sequence[np.ndarray]]],
    schema: str,
) -> DataFrame:
    """Apply ``process`` to each group, like ``applyInArrow`` but with many groups per batch.

    Batching avoids the per-group overhead. Keys must be numeric and non-null, and the caller must
    ensure that group sizes are bounded.
    """
    limit_arrow_batch_bytes(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(results: list) -> pa.RecordBatch:
        columns = [np.concatenate(parts) for parts in zip(*results)]
        return pa.record_batch(
            _cast_columns(columns, arrow_schema), schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffer_size = [], 0
        for group in _group_batches_by_key(batches, keys):
            for columns in process(group):
                results.append(columns)
                buffer_size += len(columns[0]) + 1
                if buffer_size >= _OUTPUT_BATCH_ROWS:
                    yield to_record_batch(results)
                    results, buffer_size = [], 0
        if results:
            yield to_record_batch(results)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def deduplicate_by_id(rows: DataFrame, id_col: str, order_by: Column) -> DataFrame:
    """Keep the row with the smallest ``order_by`` value, usually a hash, for each non-null id.

    Each task drops its local duplicates before the shuffle, so hot keys do not cause skew.
    """
    row_number_col = f"place_{uuid.uuid4().hex}"
    ranked = rows.where(F.col(id_col).isNotNull()).withColumn(
        row_number_col, row_number().over(Window.partitionBy(id_col).orderBy(order_by))
    )
    return ranked.where(F.col(row_number_col) == 1).drop(row_number_col)


def _cast_columns(columns: Columns, fields: Iterable[pa.Field]) -> list[pa.Array]:
    return [
        pa.array(col).cast(field.type)
        for col, field in zip(columns, fields, strict=True)
    ]


def _group_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        is_start = np.logical_or.reduce(
            [mark_run_starts(batch[key].to_numpy()) for key in keys]
        )
        starts = np.flatnonzero(is_start).tolist()
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)
        pending_group = batch.slice(starts[-1])
    if pending_group is not None:
        yield pending_group

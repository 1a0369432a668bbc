"""Apply vectorised functions to large, size-bounded chunks of each partition."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate amount of input a task buffers at a time, which bounds its memory usage.
CHUNK_BYTES = 32 * 1024 * 1024


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on concatenated batches, for reductions that benefit from larger inputs.

    Pass a nested function as ``func`` so that Spark serialises it by value and executors do not
    need to import this package.
    """
    target_bytes = CHUNK_BYTES

    def process_partition(batches):
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= target_bytes:
                yield from func(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from func(pa.concat_batches(buffer))

    return df.mapInArrow(process_partition, schema)

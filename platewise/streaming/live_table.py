"""Base class for streaming into a stored table with exactly-once semantics.

These jobs use no watermark, because late data must be counted however late it arrives. Spark's
checkpoint records the files in each micro-batch, and the table records which micro-batches it has
committed, so a batch that is replayed after a restart is detected and skipped.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewise.sources.files import Folder
from platewise.sources.merged_table import MergedTable, TableLayout
from platewise.sources.tables import Source, read_table, stream_table

# State is never evicted, so it would outgrow the default on-heap state store. Disabling RocksDB's
# row count tracking saves a read before every write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for any unset state store settings to queries started in this block."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _load_id(batch_id: int) -> str:
    return f"batch-{batch_id}"


class StreamingTable(ABC):
    """A result table that is updated incrementally as files arrive in ``source``.

    The result and the checkpoint are both stored in ``output_dir``, which must be accessible to
    every executor. Restarting with the same directory resumes from the checkpoint. Business rules
    are class attributes; to change them, subclass the job and use a new directory.
    ``keep_versions`` is passed to ``MergedTable``.
    """

    layout: TableLayout

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output_dir: str,
        files_per_batch: int | None = None,
        keep_versions: int | None = None,
    ):
        self._spark = spark
        self._source = source
        self._output_dir = output_dir
        self._files_per_batch = files_per_batch
        self.table = MergedTable(
            spark, f"{output_dir}/result", self.layout, keep_versions
        )

    @abstractmethod
    def _events(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``_store``."""

    @abstractmethod
    def _store(self, load_id: str, batch_df: DataFrame) -> bool:
        """Write one micro-batch; return False, without reading it, if it is already committed."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.table.read()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else ``availableNow``."""
        has_checkpoint = Folder(self._spark, self._output_dir).exists("checkpoint")
        if self.table.has_load(_load_id(0)) and not has_checkpoint:
            raise RuntimeError(
                f"{self._output_dir} has a result but lost its checkpoint"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _default_state_store_settings(self._spark):
            return (
                self._events()
                .writeStream.outputMode("update")
                .foreachBatch(self._on_batch)
                .option("checkpointLocation", f"{self._output_dir}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process every file that has arrived so far and return the result."""
        self.start().awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._store(_load_id(batch_id), batch_df):
            # Spark commits a batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    def _stream(self, table_name: str) -> DataFrame:
        return stream_table(
            self._spark, self._source, table_name, self._files_per_batch
        )

    def _fixed(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._source, table_name)

"""Stage checkpoints that let an interrupted pipeline run resume."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.sources.files import Folder
from platewise.sources.scratch import scratch_scope

_INPUT_MARKER = "_INPUT"


class StageCheckpoints:
    """A checkpoint directory for one input and one run at a time.

    Reusing it with a different input raises ``ValueError``. Each stage attempt writes a uniquely
    named table, then commits it by recording the name in a marker file. Partial output from a
    failed attempt is therefore never read and never blocks a retry.
    """

    def __init__(self, spark: SparkSession, path: str, input_name: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        previous_input = self._folder.read_text(_INPUT_MARKER)
        if previous_input is None:
            self._folder.create_text(_INPUT_MARKER, input_name)
        elif previous_input != input_name:
            raise ValueError(
                f"{path} holds the stages of {previous_input}, not of {input_name}"
            )

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's checkpoint, calling ``compute`` only if no run has completed the stage.

        The stage's intermediate tables are deleted as soon as its result is written.
        """
        marker = f"{stage}/_FINISHED"
        table_name = self._folder.read_text(marker)
        if table_name is None:
            table_name = self._folder.reserve(stage, "rows")
            with scratch_scope():
                compute().write.parquet(f"{self._folder.path}/{stage}/{table_name}")
            self._folder.create_text(marker, table_name)
        return self._spark.read.parquet(f"{self._folder.path}/{stage}/{table_name}")

"""Intermediate tables in the scratch directory shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from platewise.sources.files import Folder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path for a job with no configured output location."""
    return f"{get_scratch_root(spark)}/platewise-{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch subdirectory, deleted when the application or ``scratch_scope`` exits."""
    scratch_root = Folder(spark, get_scratch_root(spark))
    name = scratch_root.make_temporary(f"platewise-{purpose}")
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(scratch_root.remove, name)
    return f"{scratch_root.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created inside the block.

    Any results derived from them must be written elsewhere before the block exits.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the scratch directory and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table is
    columnar and has a known size, so Spark broadcasts it only when it is actually small. It is
    retained until the application or the enclosing ``scratch_scope`` exits.
    """
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

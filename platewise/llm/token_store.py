"""Binary storage of a tokenized corpus for training jobs, sorted by document id.

A store is a directory with three parts::

    planes/      one token id file per shard, in the ``plane_files`` format
    documents/   Parquet: each document's file, offset in that file and token count
    shards/      Parquet: each file's global offset in the token sequence; written last

Every task attempt writes a uniquely named file, and the tables only reference the attempt that
Spark commits. A lost executor therefore leaves at most an orphaned file.
Tasks access these files through Arrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import itertools
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from platewise.llm.arrays import Ragged, get_lengths, slice_by_size
from platewise.llm.encoders import TEXT_SLICE_BYTES, Encoder, with_marks
from platewise.llm.frames import limit_arrow_batch_bytes, sanitize_text
from platewise.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from platewise.operators.ranking import sort_with_balanced_partitions
from platewise.sources.files import Folder

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, shard int, file string, offset bigint, n_tokens bigint"
)
_SHARDS_SCHEMA = "shard int, file string, shard_start bigint, n_tokens bigint"
_READ_BATCH_IDS = 1 << 20


def write_token_store(
    documents: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int | None,
    layout: PlaneLayout = PlaneLayout(),
    shard_bytes: int = 48 * 1024 * 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new store at ``path``.

    Creates one shard per ``shard_bytes`` of stored input. Null text is treated as empty. Every row
    is written: duplicate integer ids are ordered by text hash, and null ids sort last. Other
    columns are ignored. Raises ``FileExistsError`` if the directory is not empty.
    """
    spark = documents.sparkSession
    store = Folder(spark, path)
    if store.entries("."):
        raise FileExistsError(f"{path} is not empty")
    planes_uri = _planes_uri(store)
    limit_arrow_batch_bytes(spark)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard = TaskContext.get().partitionId()
        file_name = f"shard-{shard:07d}-{uuid.uuid4().hex[:12]}.planes"
        fs, planes_dir = FileSystem.from_uri(planes_uri)
        fs.create_dir(planes_dir)
        with fs.open_output_stream(f"{planes_dir}/{file_name}") as file:
            writer = PlaneWriter(file, layout)
            for batch in itertools.chain([first_batch], batches):
                for span in slice_by_size(get_lengths(batch["text"]), TEXT_SLICE_BYTES):
                    token_ids = with_marks(
                        encoder.encode(batch["text"][span]), None, end_id
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][span],
                            "shard": np.full(len(token_ids), shard, np.int32),
                            "file": pa.repeat(file_name, len(token_ids)),
                            "offset": writer.size + token_ids.offsets[:-1],
                            "n_tokens": token_ids.lengths,
                        }
                    )
                    writer.append(token_ids.values)
            writer.finish()

    texts = documents.select(col(id_col).cast("bigint"), sanitize_text(text_col))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = sort_with_balanced_partitions(
        texts.toDF("doc_id", "text"), sort_keys, shard_bytes
    )
    sorted_texts.mapInArrow(write_shard, _DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents"
    )

    document_index = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    shards = document_index.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values. A
    partially written store cannot be read.
    """
    planes_uri = _planes_uri(Folder(spark, path))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, planes_dir = FileSystem.from_uri(planes_uri)
        chunks_by_file = itertools.groupby(
            _split_batches_by_file(batches), lambda chunk: chunk["file"][0].as_py()
        )
        for file_name, chunks in chunks_by_file:
            with fs.open_input_file(f"{planes_dir}/{file_name}") as file:
                reader = PlaneReader(file)
                for chunk in chunks:
                    offsets, counts = (
                        chunk["offset"].to_numpy(),
                        chunk["n_tokens"].to_numpy(),
                    )
                    token_ids = np.concatenate(
                        [*map(reader.read, offsets.tolist(), counts.tolist())]
                    )
                    column = _to_arrow_column(
                        Ragged.of_lengths(token_ids, counts), packed
                    )
                    yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", column
                    )

    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "shard_start")
    )
    document_index = (
        spark.read.schema(_DOCUMENTS_SCHEMA)
        .parquet(f"{path}/documents")
        .join(shards, "shard")
        .withColumn("start", col("shard_start") + col("offset"))
        .repartitionByRange(max(shards.count(), 1), "shard", "offset")
        .sortWithinPartitions("shard", "offset")
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return document_index.mapInArrow(read_shards, schema)


def _planes_uri(store: Folder) -> str:
    """Return the ``planes/`` URI for Arrow, mapping Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``."""
    return re.sub("^s3[an]:", "s3:", f"{store.uri}/planes")


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each reference one file and have a bounded token count."""
    for batch in batches:
        _, starts, lengths = np.unique(
            batch["shard"], return_index=True, return_counts=True
        )
        for rows in map(batch.slice, starts, lengths):
            yield from (
                rows[span]
                for span in slice_by_size(rows["n_tokens"].to_numpy(), _READ_BATCH_IDS)
            )


def _to_arrow_column(token_ids: Ragged, packed: bool) -> pa.Array:
    if packed:
        raw_bytes = Ragged(
            token_ids.values.view(np.uint8),
            token_ids.offsets * token_ids.values.itemsize,
        )
        return raw_bytes.to_strings().cast(pa.binary())
    return token_ids.with_values(token_ids.values.astype(np.int32)).to_lists()

"""Incrementally maintained token totals by source, language and tokenizer version.

Every change is a signed delta: an insert adds its document's count, a delete subtracts it, and an
update does both. Totals are additive, so a batch only processes its own rows and the corpus is never
recounted. Commits are idempotent: each batch is applied exactly once, even if it is replayed.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from platewise.llm.encoders import TEXT_SLICE_BYTES, Encoder
from platewise.llm.frames import sanitize_text, with_computed_columns
from platewise.sources.merged_table import MergedTable, TableLayout, merge_by_key

_KEYS = ("source", "lang", "tokenizer")


def count_tokens(
    documents: DataFrame, encoder: Encoder, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the ``tokenizer`` version, replacing existing columns with those names.

    Counts cover the full text, excluding BOS and EOS tokens. Null text counts as 0. No rows are dropped.
    """

    def count_batch(texts: pa.Array):
        return [encoder.encode(texts).lengths]

    text = sanitize_text(text_col)
    counts = with_computed_columns(
        documents, text, count_batch, "n_tokens bigint", TEXT_SLICE_BYTES
    )
    return counts.withColumn("tokenizer", lit(encoder.version))


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas for new documents, given ``source``, ``lang``, ``tokenizer`` and ``n_tokens``.

    Every row counts as a document, including duplicates. A null count is 0. Other columns are ignored.
    """
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas for deleted documents, given their last recorded counts."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source or language has changed."""
    return delete_deltas(before).union(insert_deltas(after))


class TokenRollup:
    """Token totals stored at ``path``, created on first commit. Only a single writer is supported."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
        self.table = MergedTable(spark, path, TableLayout(schema, _aggregate_deltas))

    def commit(
        self, batch_id: str, changes: DataFrame, *more_changes: DataFrame
    ) -> bool:
        """Apply the changes atomically. For a committed batch id, compute nothing and return False.

        Batches may arrive out of order, so a delete that precedes its insert shows as a negative
        total until the insert arrives.
        """
        return self.table.merge(
            batch_id, reduce(DataFrame.union, more_changes, changes)
        )

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` for each non-zero group, including null keys."""
        return self.table.read()

    def totals_by(self, *keys: str) -> DataFrame:
        """Roll up totals by ``keys``, such as ``"source"``, always grouping by tokenizer as well."""
        return merge_by_key(["tokenizer", *keys], documents=F.sum, tokens=F.sum)(
            self.totals()
        )


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    tokens = coalesce(col("n_tokens").cast("bigint"), lit(0))
    return counts.select(
        *_KEYS, lit(sign).alias("documents"), (sign * tokens).alias("tokens")
    )


def _aggregate_deltas(changes: DataFrame) -> DataFrame:
    totals = merge_by_key(_KEYS, documents=F.sum, tokens=F.sum)(changes)
    return totals.where((col("documents") != 0) | (col("tokens") != 0))

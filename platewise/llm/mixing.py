"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
source's cumulative token count divided by the source's target. Sorting all queues by finish time
interleaves them so that every contiguous slice of the mix has the target proportions. The mix is
truncated at the token budget.

Both cumulative sums are computed in two stages, within ranges of the sort key and then across range
totals, so no task processes an entire source. Range boundaries are derived from hashes rather than
sampling, which keeps reruns deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from platewise.llm.frames import deduplicate_by_id
from platewise.operators.joins import lookup_join
from platewise.operators.ranking import sort_with_balanced_partitions
from platewise.operators.sizes import get_shuffle_partitions
from platewise.sources.scratch import materialize

# Use several ranges per task to reduce skew from hash partitioning.
_RANGES_PER_TASK = 8


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan, stored as three tables in which ``queue`` is a struct wrapping the source.

    ``sizes`` has each document's ``id``, ``queue`` and ``size``. ``targets`` has each queue's
    ``source_size`` and ``target``. ``schedule`` has one row per occurrence of a document: its
    ``id``, zero-based ``epoch``, and ``start``, its token offset in the mix. ``measure`` computes
    an input row's size and queue; a document is ``ambiguous`` if its rows disagree on either.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame
    id_col: str
    measure: Column

    def report(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target``, ``taken`` and ``source`` per document."""
        copy_counts = self.schedule.groupBy("id").count()
        document_stats = lookup_join(self.sizes, self.targets, "queue").join(
            copy_counts, "id", "left"
        )
        return document_stats.select(
            col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            (coalesce("count", lit(0)) * col("size")).alias("taken"),
            "queue.source",
        )

    def take(self, documents: DataFrame) -> DataFrame:
        """Return the documents with their original columns, ordered and repeated as scheduled.

        Duplicate ids resolve to the row whose size and source were used in the plan, with ties
        broken by lowest hash.
        """
        # Sizes only need recomputing when rows with the same id conflict.
        measure = lit(0) if self.sizes.where("ambiguous").isEmpty() else self.measure
        keyed = documents.select(self.id_col, measure, struct("*"))
        dedup_order = struct("measure", xxhash64(col("document").cast("string")))
        deduplicated = deduplicate_by_id(
            keyed.toDF("id", "measure", "document"), "id", dedup_order
        )
        return sort_with_balanced_partitions(
            deduplicated.join(self.schedule, "id"), [col("start")]
        ).select("document.*")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of at most ``budget`` tokens, which defaults to the total token count.

    ``weights`` has the source column and a ``weight``; ``size`` computes a document's token count.
    The budget is allocated by weight, with each target capped at ``max_epochs`` times the source's
    size. Any excess is redistributed to the other sources by weight. Each source ends up within
    about one document of its target. Ties in finish time are broken by id.

    Null is a valid source. Sources without a positive weight and documents with a null or
    non-positive size are never selected. Rows with a null id are dropped, and duplicate ids are
    deduplicated, keeping the smallest size. Other columns are ignored.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError("max_epochs must be at least 1, and the budget not negative")
    queue = struct(col(source_col).cast("string").alias("source")).alias("queue")
    measure = struct(greatest(size.cast("bigint"), lit(0)).alias("size"), queue)
    sizes = materialize(
        documents.select(col(id_col).alias("id"), measure.alias("measure"))
        .where(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("measure").alias("least"), F.max("measure").alias("most"))
        .select("id", "least.*", (col("least") != col("most")).alias("ambiguous"))
    )
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0

    source_weights = weights.groupBy(queue).agg(
        greatest(F.sum("weight"), lit(0.0)).alias("weight")
    )
    source_sizes = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    weighted_sources = source_sizes.join(source_weights, "queue", "left").fillna(
        0.0, "weight"
    )
    targets = materialize(_with_targets(weighted_sources, budget, max_epochs))

    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(sizes)
    finish_times = materialize(
        _finish_times(sizes, targets, max_epochs, seed, num_ranges)
    )
    # Tokens finish at a uniform rate until time 1. The log scale limits the range count after that.
    finish_times = finish_times.withColumn(
        "range", floor(log2(col("finish") + 1) * num_ranges)
    )
    range_offsets = _range_offsets(finish_times, []).where(col("range_start") < budget)
    schedule = _with_start_offset(
        finish_times, range_offsets, ["range"], ["finish", "id", "epoch"]
    )
    within_budget = schedule.where(col("start") + col("size") <= budget)
    return MixPlan(
        sizes, targets, within_budget.select("id", "epoch", "start"), id_col, measure
    )


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling. The windows process one row per source.

    Sources saturate in order of capacity per unit of weight. Assuming that all earlier sources are
    saturated gives each source a lower bound on the fill level (tokens per unit of weight). The
    largest of these bounds is the level that iterative redistribution would converge to.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    ascending_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "queue"
    )
    preceding_capacity = F.sum(capacity).over(ascending_window) - capacity
    descending_window = Window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("queue")
    )
    levels = sources.withColumn(
        "level",
        try_divide(budget - preceding_capacity, F.sum(weight).over(descending_window)),
    )
    fill_level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return levels.select(
        "queue", "source_size", least(capacity, fill_level * weight).alias("target")
    )


def _finish_times(
    sizes: DataFrame, targets: DataFrame, max_epochs: int, seed: int, num_ranges: int
) -> DataFrame:
    """Compute each document's virtual ``finish`` time in each epoch."""
    # A pseudorandom key in [0, 1) that sets a document's queue position for one epoch.
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "epoch", "id"), 16) / float(
        1 << 48
    )
    queued = (
        sizes.where(col("size") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("lot", sort_key)
        .withColumn("range", col("epoch") * num_ranges + floor(col("lot") * num_ranges))
    )
    range_offsets = _range_offsets(queued, ["queue"]).join(
        targets.where(col("target") > 0), "queue"
    )
    with_offsets = _with_start_offset(
        queued, range_offsets, ["queue", "range"], ["lot", "id"]
    )
    finish_time = (col("start") + col("size")) / col("target")
    return with_offsets.select("id", "epoch", "size", finish_time.alias("finish"))


def _range_offsets(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Compute each range's starting token offset. The window processes one row per range."""
    totals = df.groupBy(*partition_cols, "range").agg(F.sum("size").alias("total"))
    running_total = F.sum("total").over(
        Window.partitionBy(*partition_cols).orderBy("range")
    )
    return totals.select(
        *partition_cols, "range", (running_total - col("total")).alias("range_start")
    )


def _with_start_offset(
    df: DataFrame, range_offsets: DataFrame, keys: list[str], order_by: Sequence[str]
) -> DataFrame:
    """Sort within each range and add ``start``, each row's token offset."""
    running_total = F.sum("size").over(Window.partitionBy(*keys).orderBy(*order_by))
    start = col("range_start") + running_total - col("size")
    return df.join(range_offsets, keys).withColumn("start", start)

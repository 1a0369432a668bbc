"""Operators on wall-clock time intervals (spans)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    inline,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from platewise.functions.times import as_date, minutes_between, second_index
from platewise.operators.joins import lookup_join
from platewise.sources.scratch import materialize

_NULL_MINUTE_SENTINEL = -(2**40)


def bucket_events_into_spans(
    events: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events into one span (``first``, ``last``, ``events``) per key and time bucket.

    Buckets are ``gap_seconds`` wide, so all events in a bucket belong to the same session. The
    number of spans per key is bounded by the time range, even for a hot key.
    """
    bucket = floor(second_index(col(time_col)) / gap_seconds).alias("_slot")
    return (
        events.groupBy(key, bucket)
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``gap_seconds`` apart.

    The four columns are read by position (key, start time, end time, count) and keep their names.
    Merging incrementally gives the same result as merging in a single pass.
    """
    key, start, end, count = spans.columns
    window = Window.partitionBy(key).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = second_index(col(start)) - second_index(prev_max_end) > gap_seconds
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min(start).alias(start), F.max(end).alias(end), F.sum(count).alias(count)
        )
        .drop("_session")
    )


def daily_peak_overlap(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Compute the span count and peak concurrency for each day on which a span starts.

    Spans are half-open, ``[start, end)``, and must end after they start. Concurrency is measured at
    start times. Returns ``day``, ``starts``, ``peak`` and ``peak_at``, the earliest start time that
    reaches the peak.

    Spans are converted to +1/-1 sweep-line steps, which are scanned twice to reduce the shuffle. An
    eager job aggregates them per minute to find the range that must contain each day's peak. Only
    the steps in that range are then aggregated per timestamp and cumulatively summed.
    """
    endpoints = array(
        struct(col(start).alias("instant"), lit(1).alias("step")),
        struct(col(end).alias("instant"), lit(-1).alias("step")),
    )
    steps = spans.select(inline(endpoints))
    candidate_ranges = materialize(_daily_peak_candidate_ranges(steps))

    # With one range per day, Spark broadcasts the ranges and filters the steps before aggregating.
    in_range = [
        col("day") == col("rush_day"),
        _minute_index().between(col("first"), col("last")),
    ]
    peak_sort_key = struct((-col("rise")).alias("fall"), "instant")
    return (
        _aggregate_steps(steps, col("instant"))
        .withColumn("day", _minute_to_day(_minute_index()))
        .join(candidate_ranges, in_range, "left_semi")
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("day").orderBy("instant"))
        )
        .where(col("starts") > 0)
        .groupBy(col("day").alias("rush_day"))
        .agg(F.min(peak_sort_key).alias("best"))
        .join(candidate_ranges, "rush_day")
        .select(
            col("best.instant").cast("date").alias("day"),
            "starts",
            (col("open_before") - col("best.fall")).alias("peak"),
            col("best.instant").alias("peak_at"),
        )
    )


def _minute_index() -> Column:
    """Return a step's time in minutes since the epoch. Nulls map to a sentinel that sorts first."""
    minute = minutes_between(
        as_date("1970-01-01").cast("timestamp_ntz"), col("instant")
    )
    return coalesce(minute, lit(_NULL_MINUTE_SENTINEL))


def _minute_to_day(minute: Column) -> Column:
    return floor(minute / (24 * 60))


def _aggregate_steps(steps: DataFrame, time_col: Column) -> DataFrame:
    start_count = count_if(col("step") > 0)
    return steps.groupBy(time_col).agg(
        F.sum("step").alias("change"), start_count.alias("starts")
    )


def _daily_peak_candidate_ranges(steps: DataFrame) -> DataFrame:
    """Find the ``first`` and ``last`` minute that could contain the peak of each day with starts.

    Concurrency at a minute's last start is at least the concurrency at the end of that minute. A
    minute is therefore pruned if its upper bound (counting its starts but not its ends) is below
    another minute's closing concurrency. ``open_before`` is the concurrency when the first minute
    begins; the global running sum that carries it across days processes only one row per day.
    """
    running_window = Window.partitionBy("rush_day").orderBy("minute")
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_starts = col("starts") > 0
    prev_total = col("rise") - col("change")
    is_candidate = has_starts & (prev_total + col("starts") >= col("reached"))
    candidate_minute = when(is_candidate, col("minute"))
    daily_stats = (
        _aggregate_steps(steps, _minute_index().alias("minute"))
        .withColumn("rush_day", _minute_to_day(col("minute")))
        .withColumn("rise", F.sum("change").over(running_window))
        .withColumn("reached", F.max(when(has_starts, col("rise"))).over(day_window))
        .groupBy("rush_day")
        .agg(
            F.min(candidate_minute).alias("first"),
            F.max(candidate_minute).alias("last"),
            min_by(prev_total, candidate_minute).alias("rise_before"),
            F.sum("starts").alias("starts"),
            F.sum("change").alias("change"),
        )
    )
    open_at_midnight = F.sum("change").over(Window.orderBy("rush_day")) - col("change")
    open_before = (open_at_midnight + col("rise_before")).alias("open_before")
    return daily_stats.select("rush_day", "starts", "first", "last", open_before).where(
        has_starts
    )


def overlapping_spans(
    spans: DataFrame,
    key: str,
    start: str,
    end: str,
    bucket_width: int = 28 * 24 * 60 * 60,
) -> DataFrame:
    """Return the spans that overlap another span with the same key.

    ``start`` and ``end`` are integer columns, such as seconds; ``end`` is exclusive and must exceed
    ``start``. A span overlaps if another has the same start, an earlier one ends after it starts,
    or it ends after the next one starts. Each key is partitioned into time buckets of
    ``bucket_width``, and one summary row per bucket carries the maximum end and next start across
    buckets, so no single task processes all spans of a hot key.
    """
    starts = (
        spans.where(col(key).isNotNull())
        .groupBy(key, start)
        .agg(F.count("*").alias("_spans"), F.max(end).alias("_end"))
        .withColumn("_period", floor(col(start) / bucket_width))
    )

    def get_prev_max_end(window: WindowSpec) -> Column:
        return F.max("_end").over(window.rowsBetween(Window.unboundedPreceding, -1))

    key_window = Window.partitionBy(key).orderBy("_period")
    bucket_bounds = (
        starts.groupBy(key, "_period")
        .agg(F.min(start).alias("_first"), F.max("_end").alias("_end"))
        .withColumns(
            {
                "_reach": get_prev_max_end(key_window),
                "_next": lead("_first").over(key_window),
            }
        )
        .drop("_first", "_end")
    )
    bucket_window = Window.partitionBy(key, "_period").orderBy(start)
    has_overlap = (
        (col("_spans") > 1)
        | (greatest(get_prev_max_end(bucket_window), "_reach") > col(start))
        | (coalesce(lead(start).over(bucket_window), "_next") < col("_end"))
    )
    flagged = starts.join(bucket_bounds, [key, "_period"]).withColumn(
        "_overlaps", has_overlap
    )
    overlapping_starts = flagged.where("_overlaps").select(key, start)
    return lookup_join(spans, overlapping_starts, [key, start], "left_semi").select(
        *spans.columns
    )

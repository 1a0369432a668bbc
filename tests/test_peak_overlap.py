"""Test that daily peak overlap is exact even though the sweep line skips most of each day."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from platewise.operators.intervals import daily_peak_overlap
from tests.support import assert_same_rows, create_df, collect_rows, settings

SPAN_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


def brute_force_peak_overlap(intervals) -> list[tuple]:
    by_day = defaultdict(list)
    for start, _ in intervals:
        by_day[start.date()].append((-sum(a <= start < b for a, b in intervals), start))
    return [
        (day, len(counts), -min(counts)[0], min(counts)[1])
        for day, counts in by_day.items()
    ]


def count_shuffled_rows(spark, job_group: str) -> int:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        context.statusStore().lastStageAttempt,
        {s for job in jobs for s in job.stageIds},
    )
    return sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("origin", [datetime(1969, 12, 20), datetime(2021, 3, 1)])
def test_handles_ties_day_boundaries_and_sub_minute_intervals(
    spark, origin, broadcast_limit
):
    rng, intervals = random.Random(4), []
    for _ in range(1200):
        seconds = rng.choice([0, 0, 9000]) + 7.5 * rng.randint(-24, 24)
        start = origin + timedelta(days=rng.randrange(25), seconds=seconds)
        duration = timedelta(
            seconds=rng.choice([0.5, 7.5, 15, 60, 120] * 9 + [200_000])
        )
        intervals += [(start, start + duration)] * rng.choice([1, 1, 1, 2])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        peaks = collect_rows(
            daily_peak_overlap(create_df(spark, SPAN_SCHEMA, intervals), "a", "b")
        )
    assert_same_rows(peaks, brute_force_peak_overlap(intervals))


def test_null_start_is_treated_as_unbounded(spark):
    noon = datetime(2021, 1, 1, 12)
    df = create_df(
        spark, SPAN_SCHEMA, [(None, "2021-01-02"), (noon, "2021-01-03"), (None, None)]
    )
    expected = [(None, 2, 1, None), (date(2021, 1, 1), 1, 2, noon)]
    assert_same_rows(daily_peak_overlap(df, "a", "b"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(daily_peak_overlap(create_df(spark, SPAN_SCHEMA, []), "a", "b"))
        == []
    )


def test_shuffled_row_count_is_under_half_of_input(spark):
    rng = random.Random(5)
    noon = datetime(2021, 1, 1, 12)
    starts = [noon + timedelta(hours=rng.gauss(0, 2)) for _ in range(32_000)] + [
        noon
    ] * 8_000
    df = create_df(
        spark, SPAN_SCHEMA, [(start, start + timedelta(minutes=30)) for start in starts]
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "peaks")
    try:
        peaks = collect_rows(daily_peak_overlap(df, "a", "b").select("starts", "peak"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert peaks[0][0] == len(starts)
    assert 0 < count_shuffled_rows(spark, "peaks") < len(starts) / 2

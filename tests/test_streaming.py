"""Streaming jobs must match batch results regardless of arrival order, batching or restarts."""

import os
import random
import shutil
from datetime import datetime

import pytest

from platewise.registry import QUERIES, get_equivalent_sql
from platewise.sources import merged_table
from platewise.sources.files import Folder
from platewise.sources.merged_table import MergedTable
from platewise.streaming.deliveries import LatePickups, RunnerShifts
from platewise.streaming.loyalty import MemberPoints
from platewise.streaming.orders import DailyRevenue, HourlyVolume, TrendingExtras
from tests.sql_support import assert_matches_sql
from tests.support import add_file, assert_same_rows, create_df, stop_at, write_tables

JOBS = {
    "stream_hourly_volume": HourlyVolume,
    "stream_daily_revenue": DailyRevenue,
    "stream_trending_extras": TrendingExtras,
    "stream_late_pickups": LatePickups,
    "stream_runner_shifts": RunnerShifts,
    "stream_member_points": MemberPoints,
}
STREAMED_TABLES = ("purchases", "customer_orders", "runner_orders")


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, monkeypatch, tmp_path, awkward, name
):
    # Treat the tables as large to exercise both merge-on-write and merge-on-read.
    monkeypatch.setattr(merged_table, "ALWAYS_REWRITE_BYTES", 0)
    rng = random.Random(4)
    shuffled = {
        table: rng.sample(awkward[table], len(awkward[table]))
        for table in STREAMED_TABLES
    }
    static_tables = {
        table: rows for table, rows in awkward.items() if table not in STREAMED_TABLES
    }
    data_dir = write_tables(tmp_path / "in", static_tables)

    def write_input_batch(batch_index: int) -> None:
        for table, rows in shuffled.items():
            add_file(tmp_path / "in", table, rows[batch_index::3])

    def run_job():
        return JOBS[name](spark, data_dir, f"{tmp_path}/out").catch_up()

    write_input_batch(0)
    with stop_at(Folder, "create_text"):
        run_job()
    run_job()
    write_input_batch(1)
    with stop_at(MergedTable, "merge", after=True):
        run_job()
    run_job()
    write_input_batch(2)
    assert_matches_sql(run_job(), get_equivalent_sql(QUERIES[name]), data_dir)


def test_late_arriving_pickup_merges_shifts_across_month_boundary(spark, tmp_path):
    def add_pickups(*rows):
        return add_file(
            tmp_path, "runner_orders", [(n, 1, time, "", "") for n, time in rows]
        )

    job = RunnerShifts(spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1)
    add_pickups((1, "2021-01-31 22:30:00"))
    add_pickups((2, "2021-02-01 02:30:00"))
    assert job.catch_up().count() == 2
    os.utime(add_pickups((3, "2021-02-01 00:30:00")), (0, 86400))
    merged_shift = (1, datetime(2021, 1, 31, 22, 30), datetime(2021, 2, 1, 2, 30), 3)
    assert_same_rows(job.catch_up(), [merged_shift])
    assert_same_rows(job.catch_up(), [merged_shift])


def test_running_job_counts_lines_arriving_before_and_after_delivery_record(
    spark, tmp_path
):
    line = (1, 1, 1, "", "3", "2021-01-01 10:00:00")
    tables = {"pizza_names": [(1, "Meatlovers")], "customer_orders": [line]}
    job = DailyRevenue(spark, write_tables(tmp_path, tables), f"{tmp_path}/out")
    query = job.start(every="100 milliseconds")

    def process_and_read_revenue():
        query.processAllAvailable()
        return job.read().drop("order_date")

    try:
        assert_same_rows(process_and_read_revenue(), [])
        add_file(tmp_path, "runner_orders", [(1, 1, "", "", "")])
        assert_same_rows(process_and_read_revenue(), [(1, 13)])
        add_file(tmp_path, "customer_orders", [line])
        assert_same_rows(process_and_read_revenue(), [(2, 26)])
    finally:
        query.stop()


def test_start_raises_when_result_exists_without_checkpoint(
    spark, tmp_path, awkward_dir
):
    TrendingExtras(spark, awkward_dir, f"{tmp_path}/first").catch_up()
    shutil.copytree(tmp_path / "first" / "result", tmp_path / "second" / "result")
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        TrendingExtras(spark, awkward_dir, f"{tmp_path}/second").start()


def test_stream_reads_date_partitioned_source(spark, tmp_path):
    add_file(tmp_path, "menu", [(1, "tea", 1)])
    add_file(tmp_path, "members", [(1, "2021-01-01")])
    purchases_df = create_df(
        spark, "purchases", [(1, "2021-01-07", 1), (1, "2021-01-08", 1)]
    )
    purchases_df.write.partitionBy("order_date").parquet(
        f"{tmp_path}/purchases.parquet"
    )
    points_df = MemberPoints(spark, str(tmp_path), f"{tmp_path}/out").catch_up()
    assert_same_rows(points_df, [(1, 2, 20 + 10)])


def test_small_batch_does_not_rewrite_large_pending_charge_state(spark, tmp_path):
    def run_batch() -> tuple[int, int]:
        """Run the job and return the updated state row count and the size of new files in bytes."""
        existing_paths = set((tmp_path / "out").rglob("*"))
        query = job.start()
        query.awaitTermination()
        (state,) = query.recentProgress[0].stateOperators
        new_paths = set((tmp_path / "out").rglob("*")) - existing_paths
        return state.numRowsUpdated, sum(
            path.stat().st_size for path in new_paths if path.is_file()
        )

    job = DailyRevenue(
        spark,
        write_tables(tmp_path, {"pizza_names": [(1, "Plain")]}),
        f"{tmp_path}/out",
    )
    backlog = [(10 * i, 1, 1, "", "", "2021-01-01 10:00:00") for i in range(200_000)]
    add_file(tmp_path, "customer_orders", backlog)
    backlog_rows, backlog_bytes = run_batch()
    add_file(tmp_path, "runner_orders", [(50, 1, "", "", ""), (60, 1, "null", "", "")])
    rows_updated, bytes_written = run_batch()

    assert rows_updated == 1 < 400 < backlog_rows
    assert bytes_written < backlog_bytes / 10
    assert_same_rows(job.read().drop("order_date"), [(1, 10)])


def test_hourly_volume_counts_order_once_per_hour_across_batches(spark, tmp_path):
    def make_line(order_id, time):
        return (order_id, 1, 1, "", "", f"2021-01-01 {time}:00")

    add_file(
        tmp_path, "customer_orders", [make_line(1, "10:00"), make_line(None, "10:00")]
    )
    add_file(
        tmp_path,
        "customer_orders",
        [make_line(1, "10:00"), make_line(2, "10:05"), make_line(2, "10:06")],
    )
    add_file(
        tmp_path, "customer_orders", [make_line(1, "11:00"), make_line(None, "12:00")]
    )
    volume_df = HourlyVolume(
        spark, str(tmp_path), f"{tmp_path}/out", 1, keep_versions=1
    ).catch_up()
    hourly_df = volume_df.selectExpr("hour(hour_start)", "order_count", "pizza_count")
    assert_same_rows(hourly_df, [(10, 2, 5), (11, 1, 1), (12, 0, 1)])
    assert len(list((tmp_path / "out" / "result" / "data").iterdir())) == 1

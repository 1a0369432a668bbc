"""Streaming tables built from delivery records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.functions.times import minutes_between
from platewise.operators.intervals import bucket_events_into_spans, merge_spans
from platewise.quality.cleaning import parse_valid_trips
from platewise.sources.merged_table import TableLayout, merge_by_key
from platewise.streaming.live_table import StreamingTable


class LatePickups(StreamingTable):
    """Track orders picked up more than ``late_after_minutes`` after their earliest order line.

    Both streams feed one aggregation, so either side can arrive first and the state is one small
    row per order. Late-arriving lines can only increase the wait time, so flagged orders may be
    updated but are never retracted.
    """

    late_after_minutes = 30
    layout = TableLayout(
        "order_id bigint, runner_id bigint, order_time timestamp_ntz, pickup_ts timestamp_ntz, "
        "wait_minutes bigint",
        merge_by_key(
            ["order_id", "runner_id", "pickup_ts"], order_time=F.min, wait_minutes=F.max
        ),
    )

    def _events(self) -> DataFrame:
        lines = (
            self._stream("customer_orders").select("order_id", "order_time").dropna()
        )
        pickups = parse_valid_trips(self._stream("runner_orders"), "pickup_ts")
        return (
            lines.unionByName(pickups, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.max("runner_id").alias("runner_id"),
                F.min("order_time").alias("order_time"),
                F.max("pickup_ts").alias("pickup_ts"),
            )
            .withColumn(
                "wait_minutes", minutes_between(col("order_time"), col("pickup_ts"))
            )
            .where(col("wait_minutes") > self.late_after_minutes)
        )

    def _store(self, load_id: str, batch: DataFrame) -> bool:
        return self.table.merge(load_id, batch)


class RunnerShifts(StreamingTable):
    """Sessionize each runner's pickups into shifts with a maximum gap of ``gap_seconds``.

    New pickups are merged with the stored shifts, so a late-arriving event can merge two shifts.
    Spark's session windows are unsuitable: without a watermark they re-emit every session in every
    micro-batch.
    """

    gap_seconds = 2 * 60 * 60

    @property
    def layout(self) -> TableLayout:
        return TableLayout(
            "runner_id bigint, shift_start timestamp_ntz, last_pickup timestamp_ntz, "
            "pickups bigint",
            lambda spans: merge_spans(spans, self.gap_seconds),
        )

    def _events(self) -> DataFrame:
        deliveries = self._stream("runner_orders").where(col("runner_id").isNotNull())
        return parse_valid_trips(deliveries, "pickup_ts").select(
            "runner_id", "pickup_ts"
        )

    def _store(self, load_id: str, batch: DataFrame) -> bool:
        pickup_spans = bucket_events_into_spans(
            batch, "runner_id", "pickup_ts", self.gap_seconds
        )
        return self.table.merge(
            load_id,
            pickup_spans.toDF("runner_id", "shift_start", "last_pickup", "pickups"),
        )

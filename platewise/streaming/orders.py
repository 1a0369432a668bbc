"""Streaming aggregations of volume, revenue and topping demand over order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, explode, sequence

from platewise.functions.text import is_present, is_recorded, parse_ids
from platewise.functions.times import hour_start
from platewise.orders.takings import STANDARD_PRICES
from platewise.sources.merged_table import TableLayout, merge_by_key
from platewise.streaming.live_table import StreamingTable
from platewise.streaming.pending import confirmed_charges


class HourlyVolume(StreamingTable):
    """Pizza count and exact distinct order count per clock hour.

    Each micro-batch adds its lines, and the orders not yet seen in their hour. Streaming state
    keeps a running line count per hour and order; an order is new if all those lines are in the
    current batch. Unlike ``dropDuplicates``, both counts are partially aggregated before the
    shuffle, so a very large order does not cause skew.
    """

    layout = TableLayout(
        "hour_start timestamp_ntz, order_count bigint, pizza_count bigint",
        merge_by_key(["hour_start"], order_count=F.sum, pizza_count=F.sum),
    )

    def _events(self) -> DataFrame:
        order_lines = (
            self._stream("customer_orders")
            .where(col("order_time").isNotNull())
            .select(hour_start(col("order_time")).alias("hour_start"), "order_id")
        )
        running_counts = (
            order_lines.where(col("order_id").isNotNull())
            .groupBy("hour_start", "order_id")
            .agg(count("*").alias("lines_so_far"))
        )
        return running_counts.unionByName(order_lines, allowMissingColumns=True)

    def _store(self, load_id: str, batch_df: DataFrame) -> bool:
        batch_line_count = count_if(col("lines_so_far").isNull())
        increments = batch_df.groupBy("hour_start", "order_id").agg(
            F.max("lines_so_far")
            .eqNullSafe(batch_line_count)
            .cast("int")
            .alias("order_count"),
            batch_line_count.alias("pizza_count"),
        )
        return self.table.merge(load_id, increments)


class DailyRevenue(StreamingTable):
    """Delivered pizza count and revenue per order date, with a flat fee per pizza with extras.

    Order lines and their delivery record may arrive in either order. Streaming state keeps each
    order's outcome, and buffers its totals only until the outcome is known, whereas a stream-stream
    join would retain every line indefinitely. A micro-batch accesses only the state blocks that
    contain its orders.
    """

    prices = STANDARD_PRICES
    layout = TableLayout(
        "order_date date, pizza_count bigint, revenue bigint",
        merge_by_key(["order_date"], pizza_count=F.sum, revenue=F.sum),
    )

    def _events(self) -> DataFrame:
        lines = self._stream("customer_orders").dropna(
            subset=["order_id", "order_time"]
        )
        charges = lines.join(
            self.prices.of_pizzas(self._fixed("pizza_names")), "pizza_id"
        ).select(
            "order_id",
            col("order_time").cast("date").alias("order_date"),
            (col("price") + self.prices.extras_charge()).alias("revenue"),
        )
        outcomes = self._stream("runner_orders").select(
            "order_id", is_recorded(col("pickup_time")).alias("delivered")
        )
        return confirmed_charges(charges, outcomes.dropna())

    def _store(self, load_id: str, batch_df: DataFrame) -> bool:
        return self.table.merge(load_id, batch_df)


class TrendingExtras(StreamingTable):
    """Portions of each known extra topping per seven-day sliding window from ``window_start``."""

    window_days = 7
    layout = TableLayout(
        "window_start date, topping_id bigint, portions bigint",
        merge_by_key(["window_start", "topping_id"], portions=F.sum),
    )

    def _events(self) -> DataFrame:
        return (
            self._stream("customer_orders")
            .where(col("order_time").isNotNull() & is_present(col("extras")))
            .select(col("order_time").cast("date").alias("day"), "extras")
        )

    def _store(self, load_id: str, batch_df: DataFrame) -> bool:
        # Aggregate by day first, so only daily totals are exploded into the overlapping windows.
        window_starts = sequence(date_sub("day", self.window_days - 1), "day")
        increments = (
            batch_df.select(
                "day", explode(parse_ids(col("extras"))).alias("topping_id")
            )
            .groupBy("day", "topping_id")
            .agg(count("*").alias("portions"))
            .join(self._fixed("pizza_toppings"), "topping_id", "left_semi")
            .withColumn("window_start", explode(window_starts))
        )
        return self.table.merge(load_id, increments)

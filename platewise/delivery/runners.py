"""Runner counts, success rates and pickup waits.

Here an order is delivered if its ``pickup_time`` is recorded. The standard reports weight orders
by pizza count; ``grain="order"`` counts each order once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from platewise.functions.times import as_date, iso_week, minutes_between, week_start
from platewise.orders.lines import (
    Grain,
    join_lines_to_deliveries,
    at_grain,
    filter_delivered,
    join_deliveries,
    order_summaries,
    order_totals,
    get_delivery_column,
)


def _assignments(deliveries: DataFrame) -> DataFrame:
    """Return the orders assigned to a runner, flagged with whether they were picked up."""
    assigned = deliveries.where(col("runner_id").isNotNull())
    return assigned.withColumn(
        "is_delivered", get_delivery_column(deliveries, "has_pickup_time")
    )


def active_runners_by_week(
    lines: DataFrame,
    deliveries: DataFrame | None,
    week_origin: date | str | None = None,
) -> DataFrame:
    """Count the distinct runners assigned an order, delivered or not, in each week.

    ``week`` is the ISO week number of the order time, across all years. With ``week_origin`` it is
    the start date of a seven-day period aligned to that date.
    """
    order_time = col("order_time")
    week = (
        iso_week(order_time)
        if week_origin is None
        else week_start(order_time, week_origin)
    )
    return (
        join_lines_to_deliveries(lines.withColumn("week", week), deliveries)
        .groupBy("week")
        .agg(count_distinct("runner_id").alias("runner_count"))
    )


def runner_signups_by_week(
    runners: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
    week_origin: date | str = "2021-01-01",
) -> DataFrame:
    """Count sign-ups and active runners in seven-day periods before and after ``week_origin``."""
    signup_week = week_start(col("registration_date"), week_origin).alias("week_start")
    signups = runners.groupBy(signup_week).agg(count("*").alias("signups"))
    active = active_runners_by_week(lines, deliveries, week_origin)
    return (
        signups.join(active.toDF("week_start", "active_runners"), "week_start", "full")
        .fillna(0, ["signups", "active_runners"])
        .where(
            col("week_start").isNotNull() & (greatest("signups", "active_runners") > 0)
        )
    )


def idle_runners(runners: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return runners who signed up but were never assigned an order, for recruiter follow-up."""
    return runners.select("runner_id").subtract(
        deliveries.select("runner_id").distinct()
    )


def with_wait_totals(lines: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    """Return deliveries with their timed line count (``_timed``) and wait minutes (``_waited``).

    Both measures are additive. Input that already contains them is returned unchanged.
    """
    if "_waited" in lines.columns:
        return lines

    # An order's total wait is (line count x pickup minute) - (sum of its lines' order minutes).
    # Measuring minutes from a recent date keeps those sums from overflowing.
    def to_minute_offset(ts: Column) -> Column:
        return minutes_between(as_date("2020-01-01").cast("timestamp_ntz"), ts)

    def with_pickup_minute(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "minute", to_minute_offset(get_delivery_column(df, "pickup_ts"))
        )

    order_time = col("order_time")
    measures = {
        "timed_lines": order_time.isNotNull().cast("int"),
        "line_minutes": to_minute_offset(order_time),
    }
    total_wait = col("timed_lines") * col("minute") - col("line_minutes")
    timed_line_count = when(col("minute").isNotNull(), col("timed_lines"))
    totals = order_totals(lines, deliveries, with_pickup_minute, **measures)
    return totals.withColumns({"_waited": total_wait, "_timed": timed_line_count})


def avg_pickup_minutes(
    lines: DataFrame, deliveries: DataFrame | None, grain: Grain = "line"
) -> DataFrame:
    """Compute each runner's mean minutes from order to pickup; null if no wait can be measured.

    Both timestamps are truncated to the minute, and negative waits are included.
    """
    return (
        filter_delivered(
            with_wait_totals(at_grain(lines, grain), deliveries), by="pickup_time"
        )
        .groupBy("runner_id")
        .agg(try_divide(F.sum("_waited"), F.sum("_timed")).alias("avg_minutes"))
    )


def runner_success_rate(
    lines: DataFrame,
    deliveries: DataFrame | None,
    grain: Grain = "line",
    keep_zero: bool = False,
) -> DataFrame:
    """Compute the percentage of each runner's assigned pizzas (or orders) that were delivered.

    The standard report omits runners with a 0% success rate; ``keep_zero`` includes them.
    """
    delivered_count = F.sum(when(col("is_delivered"), col("count")).otherwise(0))
    rates = (
        order_totals(at_grain(lines, grain), deliveries, _assignments, count=lit(1))
        .groupBy("runner_id")
        .agg((100 * delivered_count / F.sum("count")).alias("success_pct"))
    )
    return rates if keep_zero else rates.where(col("success_pct") > 0)


def runner_scorecard(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return orders assigned and delivered, success rate and mean pickup wait per active runner."""
    assigned_count = count("*")
    delivered_count = count_if("is_delivered")
    wait_minutes = minutes_between(
        col("order_time"), get_delivery_column(deliveries, "pickup_ts")
    )
    return (
        order_summaries(lines)
        .transform(join_deliveries, _assignments(deliveries))
        .groupBy("runner_id")
        .agg(
            assigned_count.alias("assigned_orders"),
            delivered_count.alias("delivered_orders"),
            (100 * delivered_count / assigned_count).alias("success_pct"),
            avg(wait_minutes).alias("avg_pickup_minutes"),
        )
    )

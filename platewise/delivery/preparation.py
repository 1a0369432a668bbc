"""Preparation time, measured as the wait from order placement to pickup.

Each order counts once, timed from its earliest line. Orders without an order time or a parseable
pickup time are excluded; negative waits are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    percentile_approx,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
)

from platewise.functions.times import hour_of_day, minutes_between, second_index
from platewise.operators.ranking import cumulative_histogram, exact_median
from platewise.orders.lines import join_deliveries, order_summaries
from platewise.quality.cleaning import parse_valid_trips


def order_waits(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each order's ``pizza_count`` and pickup wait in whole ``minutes`` and ``seconds``."""
    order_time = col("order_time")
    pickup_ts = col("pickup_ts")
    return (
        order_summaries(lines)
        .where(order_time.isNotNull())
        .transform(join_deliveries, parse_valid_trips(deliveries, "pickup_ts"))
        .select(
            "order_id",
            "order_time",
            "pizza_count",
            minutes_between(order_time, pickup_ts).alias("minutes"),
            (second_index(pickup_ts) - second_index(order_time)).alias("seconds"),
        )
    )


def prep_time_by_order_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the mean and exact median wait in minutes by number of pizzas in the order."""
    order_count = F.sum("frequency")
    return (
        cumulative_histogram(order_waits(lines, deliveries), "pizza_count", "minutes")
        .groupBy("pizza_count")
        .agg(
            order_count.alias("order_count"),
            (F.sum(col("minutes") * col("frequency")) / order_count).alias(
                "avg_minutes"
            ),
            exact_median("minutes").alias("median_minutes"),
        )
    )


def prep_time_regression(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fit a least-squares regression of wait minutes on pizza count, with Pearson's correlation.

    ``slope`` is the minutes added per additional pizza. A statistic is null if the data does not
    vary enough to define it.
    """
    wait_col, size_col = "minutes", "pizza_count"
    # The built-in correlation fails with a division by zero when either column is constant.
    stddev_product = stddev_pop(wait_col) * stddev_pop(size_col)
    return order_waits(lines, deliveries).agg(
        count("*").alias("order_count"),
        regr_slope(wait_col, size_col).alias("slope"),
        regr_intercept(wait_col, size_col).alias("intercept"),
        try_divide(covar_pop(wait_col, size_col), stddev_product).alias("correlation"),
    )


def approx_pickup_percentiles(
    lines: DataFrame, deliveries: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 pickup wait in seconds, by order hour.

    The estimates come from mergeable sketches, with a rank error of at most 1/``accuracy``.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "seconds", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        order_waits(lines, deliveries)
        .groupBy(hour_of_day(col("order_time")).alias("hour_of_day"))
        .agg(
            count("*").alias("order_count"),
            *(
                estimates[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ),
        )
    )

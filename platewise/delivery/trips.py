"""Distance, duration and speed of delivery trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    lit,
    pmod,
    timestamp_add,
    trunc,
    try_divide,
    try_subtract,
)

from platewise.functions.text import parse_km, parse_minutes, parse_timestamp
from platewise.functions.times import iso_week
from platewise.operators.intervals import daily_peak_overlap
from platewise.operators.ranking import cumulative_histogram, exact_percentile
from platewise.orders.lines import (
    Grain,
    join_lines_to_deliveries,
    at_grain,
    filter_delivered,
    join_deliveries,
    get_delivery_column,
)
from platewise.quality.cleaning import parse_valid_trips


def _distances(deliveries: DataFrame) -> DataFrame:
    """Return the orders with a recorded distance; ``metres`` is null if it cannot be parsed."""
    delivered = filter_delivered(deliveries, by="distance")
    return delivered.withColumn("metres", get_delivery_column(deliveries, "metres"))


def avg_customer_distance(
    lines: DataFrame, deliveries: DataFrame | None, grain: Grain = "line"
) -> DataFrame:
    """Compute the mean kilometres to each customer, over orders with a recorded ``distance``.

    The standard report counts a trip once per pizza; ``grain="order"`` counts it once. ``lines``
    may also be pre-aggregated per customer, with total ``_metres`` and a ``_measured`` line count.
    """
    trips = join_lines_to_deliveries(at_grain(lines, grain), deliveries, _distances)
    if "_measured" not in trips.columns:
        trips = trips.groupBy("customer_id").agg(
            F.sum("metres").alias("metres"), count("metres").alias("_measured")
        )
    mean_km = col("metres") / 1000 / col("_measured")
    return trips.select("customer_id", mean_km.alias("avg_distance_km"))


def customer_delivery_profile(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate orders, pizzas and kilometres per non-null customer, counting each trip once."""
    total_km = F.sum("metres") / 1000
    measured_orders = count("metres")
    return (
        lines.dropna(subset=["order_id", "customer_id"])
        .groupBy("order_id", "customer_id")
        .count()
        .transform(join_deliveries, _distances(deliveries), "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("count").alias("pizza_count"),
            measured_orders.alias("measured_orders"),
            total_km.alias("total_km"),
            (total_km / measured_orders).alias("avg_km"),
        )
    )


def duration_spread(deliveries: DataFrame, two_digits: bool = True) -> DataFrame:
    """Return the longest minus the shortest delivery duration in minutes.

    The standard report parses two leading digits, so it skips '9 mins' and reads '105' as 10.
    ``two_digits=False`` parses the full number.
    """
    durations = deliveries.select(
        parse_minutes(col("duration"), two_digits).alias("minutes")
    )
    return durations.agg((F.max("minutes") - F.min("minutes")).alias("spread_minutes"))


def delivery_speed(deliveries: DataFrame, two_digits: bool = True) -> DataFrame:
    """Return each record's kilometres per minute and ISO pickup week; null where unknown.

    See ``duration_spread`` for ``two_digits``.
    """
    return deliveries.select(
        "runner_id",
        iso_week(parse_timestamp(col("pickup_time"))).alias("week"),
        parse_minutes(col("duration"), two_digits).alias("duration_min"),
        parse_km(col("distance")).alias("distance_km"),
    ).withColumn("km_per_min", try_divide("distance_km", "duration_min"))


def runner_speed_trend(deliveries: DataFrame) -> DataFrame:
    """Return each runner's km/h per week (starting Monday) and in their previous active week."""
    assigned = deliveries.where(col("runner_id").isNotNull())
    runner_window = Window.partitionBy("runner_id").orderBy("week_start")
    return (
        parse_valid_trips(assigned, "pickup_ts", "metres", "minutes")
        .where(col("minutes") > 0)
        .groupBy("runner_id", trunc("pickup_ts", "week").alias("week_start"))
        .agg(
            count("*").alias("deliveries"),
            (60 * F.sum("metres") / 1000 / F.sum("minutes")).alias("km_per_hour"),
        )
        .withColumn("previous_km_per_hour", lag("km_per_hour").over(runner_window))
    )


def peak_concurrent_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return trips started, peak concurrency and when the peak was first reached, per date.

    A trip starts at pickup and lasts for its duration, which may extend past midnight.
    """
    trips = (
        parse_valid_trips(deliveries, "pickup_ts", "minutes")
        .where(col("minutes") > 0)
        .withColumn("arrival", timestamp_add("MINUTE", "minutes", "pickup_ts"))
    )
    peaks = daily_peak_overlap(trips, "pickup_ts", "arrival")
    return peaks.toDF("pickup_date", "trips", "peak_trips", "peak_at")


def delivery_duration_stats(deliveries: DataFrame, band_km: int = 5) -> DataFrame:
    """Compute the range and exact p50 and p90 of fully parsed durations per distance band."""
    whole_km = floor("distance_km")
    trips = parse_valid_trips(deliveries, "distance_km", "minutes").withColumn(
        "band_km", try_subtract(whole_km, pmod(whole_km, lit(band_km)))
    )
    return (
        cumulative_histogram(trips, "band_km", "minutes")
        .groupBy("band_km")
        .agg(
            F.sum("frequency").alias("deliveries"),
            F.min("minutes").alias("min_minutes"),
            F.max("minutes").alias("max_minutes"),
            (F.max("minutes") - F.min("minutes")).alias("spread_minutes"),
            exact_percentile("minutes", 50).alias("p50_minutes"),
            exact_percentile("minutes", 90).alias("p90_minutes"),
        )
    )

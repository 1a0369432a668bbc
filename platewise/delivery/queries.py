"""Delivery report entry points; each reads its input tables from a source."""

from pyspark.sql import DataFrame, SparkSession

from platewise.delivery import (
    fair_ratings,
    preparation,
    ratings,
    runners,
    territories,
    trips,
)
from platewise.sources.tables import Source, read_table, read_tables, register_tables


def active_runners_by_week(spark: SparkSession, source: Source) -> DataFrame:
    """Number of runners assigned an order in each week of the year."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return runners.active_runners_by_week(*tables)


def active_runners_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Number of runners assigned an order in each seven-day period aligned to 2021-01-01."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return runners.active_runners_by_week(*tables, week_origin="2021-01-01")


def runner_signups_by_week(spark: SparkSession, source: Source) -> DataFrame:
    """Sign-ups and active runners in each seven-day period aligned to 2021-01-01."""
    tables = read_tables(spark, source, "runners", "customer_orders", "runner_orders")
    return runners.runner_signups_by_week(*tables)


def idle_runners(spark: SparkSession, source: Source) -> DataFrame:
    """Runners who signed up but were never assigned an order."""
    tables = read_tables(spark, source, "runners", "runner_orders")
    return runners.idle_runners(*tables)


def avg_pickup_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Each runner's mean minutes from order to pickup, weighted by pizza count."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return runners.avg_pickup_minutes(*tables)


def avg_pickup_minutes_by_order(spark: SparkSession, source: Source) -> DataFrame:
    """Each runner's mean minutes from order to pickup, counting each order once."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return runners.avg_pickup_minutes(*tables, grain="order")


def runner_success_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Percentage of each runner's pizzas that were delivered, read through the catalog."""
    table_names = ("customer_orders", "runner_orders")
    database = register_tables(spark, source, *table_names)
    return runners.runner_success_rate(*read_tables(spark, database, *table_names))


def runner_success_rate_by_order(spark: SparkSession, source: Source) -> DataFrame:
    """Percentage of each runner's orders that were delivered, zeros included."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return runners.runner_success_rate(*tables, grain="order", keep_zero=True)


def runner_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Order counts, success rate and mean pickup wait per runner."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return runners.runner_scorecard(*tables)


def avg_customer_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Mean distance to each customer, weighted by pizza count."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return trips.avg_customer_distance(*tables)


def avg_customer_distance_by_order(spark: SparkSession, source: Source) -> DataFrame:
    """Mean distance to each customer, counting each order once."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return trips.avg_customer_distance(*tables, grain="order")


def customer_delivery_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Order count, pizza count and delivery kilometres per customer."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return trips.customer_delivery_profile(*tables)


def duration_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Longest minus shortest delivery, parsing the first two digits of each duration."""
    return trips.duration_spread(read_table(spark, source, "runner_orders"))


def full_duration_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Longest minus shortest delivery, parsing full durations."""
    return trips.duration_spread(
        read_table(spark, source, "runner_orders"), two_digits=False
    )


def delivery_speed(spark: SparkSession, source: Source) -> DataFrame:
    """Speed and pickup week of every delivery, parsing the first two digits of its duration."""
    return trips.delivery_speed(read_table(spark, source, "runner_orders"))


def full_delivery_speed(spark: SparkSession, source: Source) -> DataFrame:
    """Speed and pickup week of every delivery, parsing its full duration."""
    return trips.delivery_speed(
        read_table(spark, source, "runner_orders"), two_digits=False
    )


def runner_speed_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Each runner's weekly speed compared with their previous active week."""
    return trips.runner_speed_trend(read_table(spark, source, "runner_orders"))


def peak_concurrent_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Peak number of concurrent deliveries per day."""
    return trips.peak_concurrent_deliveries(read_table(spark, source, "runner_orders"))


def delivery_duration_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Range and exact percentiles of delivery times per distance band."""
    return trips.delivery_duration_stats(read_table(spark, source, "runner_orders"))


def prep_time_by_order_size(spark: SparkSession, source: Source) -> DataFrame:
    """Mean and median pickup wait by number of pizzas."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return preparation.prep_time_by_order_size(*tables)


def prep_time_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Linear regression of pickup wait in minutes on pizza count."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return preparation.prep_time_regression(*tables)


def approx_pickup_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate p50, p90 and p99 pickup wait, by order hour."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return preparation.approx_pickup_percentiles(*tables)


def rating_by_delivery_time(spark: SparkSession, source: Source) -> DataFrame:
    """Rating statistics by delivery duration."""
    tables = read_tables(spark, source, "runner_ratings", "runner_orders")
    return ratings.rating_by_delivery_time(*tables)


def adjusted_runner_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Runner ratings adjusted for customer bias and sample size."""
    tables = read_tables(spark, source, "runner_ratings", "runner_orders")
    return fair_ratings.adjusted_runner_ratings(*tables)


def delivery_territories(spark: SparkSession, source: Source) -> DataFrame:
    """Connected components of runners and customers linked by repeat orders."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return territories.delivery_territories(*tables)

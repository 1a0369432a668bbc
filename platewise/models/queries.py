"""Entry points that read each model's input tables from a source and run the model."""

from pyspark.sql import DataFrame, SparkSession

from platewise.models import (
    churn,
    demand,
    durations,
    failures,
    recommendations,
    segments,
    uplift,
)
from platewise.sources.tables import Source, read_table, read_tables


def delivery_duration_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return predicted and actual delivery durations in minutes from April 2021 onward."""
    return durations.delivery_duration_model(read_table(spark, source, "runner_orders"))


def failed_pickup_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the risk of a failed pickup for each order from April 2021 onward."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return failures.failed_pickup_model(*tables)


def customer_churn_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each customer's churn risk over the 90 days starting in April 2021."""
    tables = read_tables(spark, source, "purchases", "members")
    return churn.customer_churn_model(*tables)


def product_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend five products per customer that they had not purchased before April 2021."""
    tables = read_tables(spark, source, "purchases", "menu")
    return recommendations.product_recommendations(*tables)


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers into five segments by visit count, spend and recency."""
    tables = read_tables(spark, source, "purchases", "menu")
    return segments.customer_segments(*tables)


def pizza_demand_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast and actual daily demand per pizza for the first four weeks of June 2021."""
    tables = read_tables(spark, source, "customer_orders", "pizza_names")
    return demand.pizza_demand_forecast(*tables)


def membership_uplift_model(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the incremental spend caused by membership, relative to matched non-members."""
    tables = read_tables(spark, source, "purchases", "menu", "members")
    return uplift.membership_uplift_model(*tables)

"""Customers' ratings of runners.

``submissions`` is the ``runner_ratings`` table. It contains duplicates, revisions and out-of-range
ratings; an order's rating is its latest in-range submission.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, pmod, struct, when

from platewise.functions.text import is_recorded
from platewise.operators.joins import lookup_join
from platewise.orders.lines import filter_delivered, join_deliveries
from platewise.quality.cleaning import parse_valid_trips

LOWEST_RATING, HIGHEST_RATING = 1, 5


def _is_valid_rating() -> Column:
    return col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def latest_per_order(submissions: DataFrame) -> DataFrame:
    """Return the latest submission per order. Null times sort first; the highest id breaks ties."""
    sort_cols = ["rated_at", "rating_id"]
    other_cols = [
        name for name in submissions.columns if name not in ("order_id", *sort_cols)
    ]
    return (
        submissions.groupBy("order_id")
        .agg(F.max(struct(*sort_cols, *other_cols)).alias("latest"))
        .select("order_id", "latest.*")
    )


def validate_submissions(submissions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add the order's ``runner_id`` and a rejection ``reason`` (null for valid submissions)."""
    # Semi-join first: an outer join would shuffle all delivery records, even for few submissions.
    rated_deliveries = deliveries.join(
        submissions.select("order_id").distinct(), "order_id", "left_semi"
    )
    delivery_status = rated_deliveries.select(
        "order_id", "runner_id", is_recorded(col("pickup_time")).alias("is_delivered")
    )
    reason = (
        when(col("rating").isNull(), "no rating")
        .when(~_is_valid_rating(), "rating off the scale")
        .when(col("order_id").isNull(), "no order")
        .when(col("is_delivered").isNull(), "unknown order")
        .when(~col("is_delivered"), "order not delivered")
    )
    return (
        lookup_join(submissions, delivery_status, "order_id", "left")
        .withColumn("reason", reason)
        .drop("is_delivered")
    )


def rated_orders(submissions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join the latest valid rating per order to the deliveries with a recorded pickup."""
    valid_ratings = submissions.where(_is_valid_rating()).drop("remark")
    return join_deliveries(
        latest_per_order(valid_ratings), filter_delivered(deliveries, by="pickup_time")
    )


def rating_by_delivery_time(
    submissions: DataFrame, deliveries: DataFrame, band_minutes: int = 10
) -> DataFrame:
    """Return the rated order count, mean rating and number rated 1 or 2 per duration band."""
    band = col("minutes") - pmod("minutes", lit(band_minutes))
    return (
        rated_orders(
            submissions.drop("customer_id"), parse_valid_trips(deliveries, "minutes")
        )
        .groupBy(band.alias("band_minutes"))
        .agg(
            count("*").alias("rated_orders"),
            avg("rating").alias("avg_rating"),
            count_if(col("rating") <= 2).alias("low_ratings"),
        )
    )

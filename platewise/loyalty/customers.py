"""Restaurant customer counts and RFM scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
)

from platewise.functions.times import month_start
from platewise.operators.ranking import cumulative_histogram, exact_percentile
from platewise.sources.scratch import materialize

_QUINTILES = (20, 40, 60, 80)


def identified_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Drop purchases with a null customer or date, and inner join the rest to the menu."""
    return purchases.dropna(subset=["customer_id", "order_date"]).join(
        menu, "product_id"
    )


def customer_activity(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's ``last_visit``, ``visit_count`` and exact ``spend``.

    Null prices count as 0.
    """
    return (
        identified_purchases(purchases, menu)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spend"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_visit"),
            count("*").alias("visit_count"),
            coalesce(F.sum("spend"), lit(0)).alias("spend"),
        )
    )


def customer_rfm_scores(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend, relative to all customers.

    A score is 1 plus the number of exact quintile boundaries strictly below the value, so equal
    values get the same score. Comparing against these twelve boundaries avoids a global sort of
    the customers.
    """
    activity = materialize(customer_activity(purchases, menu))
    metrics = {
        "recency_score": unix_date("last_visit"),
        "frequency_score": col("visit_count"),
        "spend_score": col("spend"),
    }
    metric_values = activity.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    boundaries = dict(
        cumulative_histogram(metric_values, "score", "value")
        .groupBy("score")
        .agg(array(*(exact_percentile("value", percent) for percent in _QUINTILES)))
        .collect()
    )

    def compute_score(name: str) -> Column:
        exceeded = [
            (metrics[name] > bound).cast("bigint") for bound in boundaries.get(name, ())
        ]
        return sum(exceeded, lit(1).cast("bigint"))

    return activity.withColumns(
        {name: compute_score(name) for name in metrics}
    ).withColumn("spend", col("spend").cast("double"))


def approx_active_customers(purchases: DataFrame, precision: int = 13) -> DataFrame:
    """Count items and approximate distinct customers per month and product; nulls mark totals.

    One HyperLogLog sketch of 2**``precision`` buckets is built per month and product. Totals are
    unions of those sketches, so purchase rows are scanned once and never shuffled. The default
    precision gives a standard error of about 1%.
    """
    return (
        purchases.dropna(subset=["customer_id", "order_date", "product_id"])
        .groupBy(month_start(col("order_date")).alias("order_month"), "product_id")
        .agg(
            count("*").alias("items"),
            hll_sketch_agg("customer_id", precision).alias("seen"),
        )
        .cube("order_month", "product_id")
        .agg(
            F.sum("items").alias("item_count"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("customers"),
        )
    )

"""Monthly runner statements with distance-based pay and delivered revenue.

In this module, a delivery is any record with a recorded ``pickup_time``, even without order lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from platewise.functions.text import parse_metres, parse_timestamp
from platewise.functions.times import month_start
from platewise.operators.columns import with_columns_once
from platewise.orders.lines import filter_delivered, join_deliveries
from platewise.orders.takings import STANDARD_PRICES, PriceList
from platewise.sources.outputs import publish_table
from platewise.sources.tables import Source, check_tables, read_tables

DOLLARS_PER_KM = 0.30


def runner_statements(
    lines: DataFrame,
    deliveries: DataFrame,
    pizza_names: DataFrame,
    dollars_per_km: float = DOLLARS_PER_KM,
    prices: PriceList = STANDARD_PRICES,
) -> DataFrame:
    """Aggregate deliveries, kilometres, pay, revenue and margin by runner and pickup month.

    Deliveries with an unparseable or negative distance count as ``unmeasured`` and earn no pay.
    Null runners and months form their own groups, so revenue reconciles with the overall total.
    """
    order_revenue = (
        lines.join(prices.of_pizzas(pizza_names), "pizza_id")
        .groupBy("order_id")
        .agg(F.sum("price").alias("revenue"))
    )
    paid_km = coalesce(F.sum("metres"), lit(0.0)) / 1000
    return (
        join_deliveries(order_revenue, _prepare_payable_deliveries(deliveries), "right")
        .groupBy("runner_id", "pickup_month")
        .agg(
            count("*").alias("deliveries"),
            count_if(col("metres").isNull()).alias("unmeasured"),
            paid_km.alias("paid_km"),
            (paid_km * dollars_per_km).alias("pay"),
            coalesce(F.sum("revenue"), lit(0)).alias("revenue"),
        )
        .withColumn("margin", col("revenue") - col("pay"))
    )


def deliveries_to_review(deliveries: DataFrame) -> DataFrame:
    """Return the raw delivery records that cannot be paid, listing all failures in ``reason``."""
    null_reasons = {
        "metres": "unmeasured",
        "runner_id": "no runner",
        "pickup_month": "no month",
    }
    null_checks = (
        when(col(name).isNull(), label) for name, label in null_reasons.items()
    )
    reason = concat_ws(", ", *null_checks).alias("reason")
    return (
        _prepare_payable_deliveries(deliveries)
        .select(*deliveries.columns, reason)
        .where(col("reason") != "")
    )


def publish_settlement(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    dollars_per_km: float = DOLLARS_PER_KM,
) -> DataFrame:
    """Write ``runner_statements`` and ``runner_statements_review``, and return the statements.

    Reruns overwrite both tables. The review table is written first, so statements are never paid
    without it.
    """
    table_names = ("customer_orders", "runner_orders", "pizza_names")
    check_tables(spark, source, *table_names)
    lines, deliveries, pizza_names = read_tables(spark, source, *table_names)
    publish_table(
        deliveries_to_review(deliveries), output_dir, "runner_statements_review"
    )
    statements = runner_statements(lines, deliveries, pizza_names, dollars_per_km)
    return publish_table(statements, output_dir, "runner_statements")


def _prepare_payable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return delivered records with ``pickup_month`` and payable ``metres``, null if unknown."""
    parsed = with_columns_once(
        filter_delivered(deliveries, by="pickup_time"),
        pickup_month=month_start(parse_timestamp(col("pickup_time"))),
        metres=parse_metres(col("distance")),
    )
    return parsed.withColumn("metres", when(col("metres") >= 0, col("metres")))

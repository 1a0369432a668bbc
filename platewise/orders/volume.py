"""Order and delivery volume by product, customer, runner and time.

In this module, an order is delivered if its ``duration`` is recorded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    weekday,
)

from platewise.functions.text import is_present
from platewise.functions.times import hour_of_day, weekday_name
from platewise.operators.dimensions import encode_names
from platewise.operators.ranking import top_with_ties
from platewise.orders.lines import (
    Grain,
    at_grain,
    make_delivered_filter,
    delivered_lines,
    line_count,
    order_totals,
)
from platewise.sources.scratch import materialize


def _delivered_counts(lines: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    return order_totals(
        lines, deliveries, make_delivered_filter("duration"), pizza_count=lit(1)
    )


def pizzas_ordered(lines: DataFrame) -> DataFrame:
    """Count the pizzas ordered, regardless of delivery status."""
    return lines.agg(line_count(lines).alias("pizza_count"))


def order_statistics(lines: DataFrame) -> DataFrame:
    """Return one row with the order count (``_orders``) and maximum order size (``_largest``).

    ``unique_orders`` and ``largest_order`` accept this result in place of the order lines.
    """
    if "_orders" in lines.columns:
        return lines
    return (
        lines.groupBy("order_id")
        .count()
        .agg(
            count_distinct("order_id").alias("_orders"),
            F.max("count").alias("_largest"),
        )
    )


def unique_orders(lines: DataFrame) -> DataFrame:
    """Return the exact count of distinct orders placed."""
    return order_statistics(lines).select(col("_orders").alias("order_count"))


def runner_deliveries(
    lines: DataFrame, deliveries: DataFrame | None, grain: Grain = "line"
) -> DataFrame:
    """Count delivered pizzas per runner, or delivered orders with ``grain="order"``."""
    return (
        _delivered_counts(at_grain(lines, grain), deliveries)
        .groupBy("runner_id")
        .agg(F.sum("pizza_count").alias("delivered_count"))
    )


def delivered_by_product(
    lines: DataFrame, deliveries: DataFrame | None, pizza_names: DataFrame
) -> DataFrame:
    """Count delivered pizzas per pizza id, labelled by name; ids sharing a name stay separate."""
    return (
        delivered_lines(lines, deliveries, by="duration")
        .groupBy("pizza_id")
        .agg(line_count(lines).alias("delivered_count"))
        .join(pizza_names, "pizza_id")
        .select("pizza_name", "delivered_count")
    )


def customer_product_mix(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Count pizzas ordered per customer and pizza name, sorted by customer with guests last."""
    encoded_names, decode_name = encode_names(
        pizza_names.select("pizza_id", "pizza_name")
    )
    return (
        lines.join(encoded_names, "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(count("*").alias("pizza_count"))
        .orderBy(asc_nulls_last("customer_id"), asc_nulls_last("pizza_name"))
        .withColumn("pizza_name", decode_name(col("pizza_name")))
    )


def largest_order(lines: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Return the maximum pizza count per order, treating lines with a null order id as one order.

    The standard report ignores delivery status; pass ``deliveries`` to use delivered orders only.
    """
    if deliveries is None:
        return order_statistics(lines).select(col("_largest").alias("max_pizzas"))
    return _delivered_counts(lines, deliveries).agg(
        F.max("pizza_count").alias("max_pizzas")
    )


def largest_delivered_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the delivered orders with the most pizzas, including ties, and their runners."""
    orders = _delivered_counts(lines, deliveries).select(
        "order_id", "runner_id", "pizza_count"
    )
    return top_with_ties(materialize(orders), "pizza_count")


def is_changed() -> Column:
    """Return a predicate for lines that have a value in ``exclusions`` or ``extras``."""
    return is_present(col("exclusions")) | is_present(col("extras"))


def change_counts(changed: Column) -> list[Column]:
    """Return aggregates counting ``_changed`` and ``_unchanged`` lines; both ignore nulls."""
    return [count_if(changed).alias("_changed"), count_if(~changed).alias("_unchanged")]


def change_breakdown(lines: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    """Count each customer's delivered pizzas with and without changes.

    Any text entered as exclusions or extras counts as a change. ``lines`` may also be
    pre-aggregated to one row per customer with the ``change_counts`` of their delivered pizzas.
    """
    counts = lines
    if "_changed" not in lines.columns:
        delivered = delivered_lines(
            lines.withColumn("changed", is_changed()), deliveries, by="duration"
        )
        counts = delivered.groupBy("customer_id").agg(*change_counts(col("changed")))
    request_labels = {"_changed": "At Least 1 Change", "_unchanged": "No Change"}
    return (
        counts.withColumnsRenamed(request_labels)
        .unpivot("customer_id", list(request_labels.values()), "request", "pizza_count")
        .where(col("pizza_count") > 0)
    )


def both_changes(lines: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    """Count the delivered pizzas with both exclusions and extras."""
    matching_lines = lines.where(
        is_present(col("exclusions")) & is_present(col("extras"))
    )
    return _delivered_counts(matching_lines, deliveries).agg(
        coalesce(F.sum("pizza_count"), lit(0)).alias("pizza_count")
    )


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Count pizzas ordered per hour of the day; a null ``order_time`` gives a null hour."""
    hour = hour_of_day(col("order_time")).alias("hour_of_day")
    return lines.groupBy(hour).agg(line_count(lines).alias("volume"))


def volume_by_weekday(lines: DataFrame, grain: Grain = "line") -> DataFrame:
    """Count pizzas, or orders with ``grain="order"``, per weekday (null if the time is null)."""
    df = at_grain(lines, grain)
    return (
        df.groupBy(weekday("order_time").alias("weekday"))
        .agg(line_count(df).alias("volume"))
        .select(weekday_name(col("weekday")).alias("day_of_week"), "volume")
    )

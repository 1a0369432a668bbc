"""Entry points that run the order and revenue reports against a table source."""

from pyspark.sql import DataFrame, SparkSession

from platewise.orders import offers, staffing, takings, volume
from platewise.sources.tables import Source, read_table, read_tables


def pizzas_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pizzas ordered."""
    return volume.pizzas_ordered(read_table(spark, source, "customer_orders"))


def unique_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct orders."""
    return volume.unique_orders(read_table(spark, source, "customer_orders"))


def runner_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pizzas delivered by each runner."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return volume.runner_deliveries(*tables)


def runner_deliveries_by_order(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders delivered by each runner."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return volume.runner_deliveries(*tables, grain="order")


def delivered_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Count the delivered pizzas of each type."""
    tables = read_tables(
        spark, source, "customer_orders", "runner_orders", "pizza_names"
    )
    return volume.delivered_by_product(*tables)


def customer_product_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pizzas ordered per customer and pizza name."""
    tables = read_tables(spark, source, "customer_orders", "pizza_names")
    return volume.customer_product_mix(*tables)


def largest_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum number of pizzas in one order, regardless of delivery status."""
    return volume.largest_order(read_table(spark, source, "customer_orders"))


def largest_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum number of pizzas in one delivered order."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return volume.largest_order(*tables)


def largest_delivered_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivered orders with the most pizzas, and their runners."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return volume.largest_delivered_orders(*tables)


def change_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's delivered pizzas with and without changes."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return volume.change_breakdown(*tables)


def both_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the delivered pizzas with both exclusions and extras."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return volume.both_changes(*tables)


def volume_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pizzas ordered per hour of the day."""
    return volume.volume_by_hour(read_table(spark, source, "customer_orders"))


def volume_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pizzas ordered per weekday."""
    return volume.volume_by_weekday(read_table(spark, source, "customer_orders"))


def orders_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders placed per weekday."""
    return volume.volume_by_weekday(
        read_table(spark, source, "customer_orders"), grain="order"
    )


def order_volume_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders and pizzas by weekday and hour, with subtotals."""
    return staffing.order_volume_grid(read_table(spark, source, "customer_orders"))


def revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue in dollars from delivered pizzas, with no charge for changes."""
    tables = read_tables(
        spark, source, "customer_orders", "runner_orders", "pizza_names"
    )
    return takings.revenue(*tables)


def revenue_with_extras(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue with a flat $1 fee for each pizza that has extras."""
    tables = read_tables(
        spark, source, "customer_orders", "runner_orders", "pizza_names"
    )
    return takings.revenue_with_extras(*tables)


def revenue_per_extra(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue with a $1 fee per extra."""
    tables = read_tables(
        spark, source, "customer_orders", "runner_orders", "pizza_names"
    )
    return takings.revenue_with_extras(*tables, per_extra=True)


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue by month and pizza, with a $1 fee per extra."""
    tables = read_tables(
        spark, source, "customer_orders", "runner_orders", "pizza_names"
    )
    return takings.revenue_rollup(*tables)


def untried_pizzas(spark: SparkSession, source: Source) -> DataFrame:
    """The pizzas that each customer has never ordered."""
    tables = read_tables(spark, source, "customer_orders", "pizza_names")
    return offers.untried_pizzas(*tables)


def usual_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's most frequent pizza and order hour."""
    tables = read_tables(spark, source, "customer_orders", "pizza_names")
    return offers.usual_orders(*tables)

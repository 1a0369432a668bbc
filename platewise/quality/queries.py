"""Query entry points that run the cleaning and audit reports against an input source."""

from pyspark.sql import DataFrame, SparkSession

from platewise.quality import audits, cleaning, timelines
from platewise.sources.tables import Source, read_table, read_tables


def recipe_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recipes as one row per pizza and topping."""
    return cleaning.recipe_items(read_table(spark, source, "pizza_recipes"))


def numbered_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order lines with consecutive row numbers."""
    return cleaning.numbered_order_lines(read_table(spark, source, "customer_orders"))


def missing_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile how missing values are represented in each raw text column."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return audits.missing_value_profile(*tables)


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that reports drop because of null or orphan foreign keys."""
    names = {name for fk in audits.FOREIGN_KEYS for name in (fk.child, fk.parent)}
    return audits.orphan_key_audit(
        {name: read_table(spark, source, name) for name in names}
    )


def delivered_test_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often the three delivery status flags disagree."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return audits.delivered_test_conflicts(*tables)


def delivery_timeline_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find pickups before the order time, empty trips and overlapping trips by the same runner."""
    tables = read_tables(spark, source, "customer_orders", "runner_orders")
    return timelines.delivery_timeline_audit(*tables)

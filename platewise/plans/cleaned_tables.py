"""Jobs that publish typed copies of the raw pizza tables. Rerunning a job overwrites its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platewise.functions.text import parse_km, parse_minutes, parse_timestamp
from platewise.functions.times import as_date, month_start
from platewise.operators.joins import key_range_filter
from platewise.orders.lines import join_deliveries, order_summaries
from platewise.quality.cleaning import (
    clean_deliveries,
    clean_order_lines,
    unparseable_deliveries,
)
from platewise.sources.outputs import publish_table
from platewise.sources.tables import Source, check_tables, read_table, read_tables

# The partition name that Spark uses for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish_clean_order_lines(
    spark: SparkSession, source: Source, output_dir: str
) -> DataFrame:
    """Write ``output_dir/clean_order_lines``, with id lists as integer arrays, and return it."""
    check_tables(spark, source, "customer_orders")
    cleaned = clean_order_lines(read_table(spark, source, "customer_orders"))
    return publish_table(cleaned, output_dir, "clean_order_lines")


def publish_clean_deliveries(
    spark: SparkSession, source: Source, output_dir: str
) -> DataFrame:
    """Write ``output_dir/clean_deliveries`` and return it.

    Rows with unparseable values are retained and also copied to ``clean_deliveries_quarantine``.
    """
    check_tables(spark, source, "runner_orders")
    cleaned = clean_deliveries(read_table(spark, source, "runner_orders"))
    published = publish_table(cleaned, output_dir, "clean_deliveries")
    publish_table(
        unparseable_deliveries(published), output_dir, "clean_deliveries_quarantine"
    )
    return published


def order_facts(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build one typed fact row, including ``order_month``, for each order found in either input."""
    typed_deliveries = deliveries.select(
        "order_id",
        "runner_id",
        parse_timestamp(col("pickup_time")).alias("pickup_ts"),
        parse_km(col("distance")).alias("distance_km"),
        parse_minutes(col("duration")).alias("duration_min"),
    )
    return (
        order_summaries(lines)
        .transform(join_deliveries, typed_deliveries, "full")
        .fillna(0, ["pizza_count"])
        .withColumn("order_month", month_start(col("order_time")))
    )


def _read_orders(spark: SparkSession, source: Source) -> list[DataFrame]:
    table_names = ("customer_orders", "runner_orders")
    check_tables(spark, source, *table_names)
    return read_tables(spark, source, *table_names)


def publish_order_facts(
    spark: SparkSession, source: Source, output_dir: str
) -> DataFrame:
    """Write ``output_dir/order_facts``, partitioned by ``order_month``, and return it.

    Orders with no ``order_time`` go to the null partition. Rebalancing splits large partitions
    across tasks and writes each small one as a single file.
    """
    facts = order_facts(*_read_orders(spark, source)).hint("rebalance", "order_month")
    return publish_table(facts, output_dir, "order_facts", ["order_month"])


def rebuild_order_month(
    spark: SparkSession, source: Source, output_dir: str, month: date | None
) -> DataFrame:
    """Overwrite one month's ``order_facts`` partition, even if now empty, and return its rows.

    ``month`` is any date in the target month, or ``None`` for the null partition. Other partitions
    are untouched, so if a late-arriving line moves an order to an earlier month, rebuild both.
    """
    first_day = month and month.replace(day=1)
    order_month = month_start(col("order_time"))
    in_month = order_month == as_date(first_day) if first_day else order_month.isNull()

    lines, deliveries = _read_orders(spark, source)
    # Pruning by key range is safe because a dated order always has a line in its month.
    # An undated order may have no lines, so the inputs are not pruned for the null partition.
    in_key_range = (
        key_range_filter(lines.where(in_month), "order_id") if first_day else lit(True)
    )
    facts = order_facts(
        lines.where(in_key_range), deliveries.where(in_key_range)
    ).where(in_month)
    partition = f"order_facts/order_month={first_day or _NULL_PARTITION}"
    return publish_table(
        facts.drop("order_month").hint("rebalance"), output_dir, partition
    )

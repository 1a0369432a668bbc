"""Entry points for the publishing jobs. Each run writes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.functions.text import format_ids
from platewise.plans import cleaned_tables
from platewise.plans.reports import (
    ALL_REPORTS,
    DELIVERY_REPORTS,
    LOYALTY_REPORTS,
    publish_reports,
)
from platewise.plans.settlement import publish_settlement
from platewise.sources.scratch import new_scratch_path
from platewise.sources.tables import Source, check_tables, register_tables


def loyalty_report_run(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the 13 loyalty reports and return their row counts."""
    return publish_reports(
        spark, LOYALTY_REPORTS, source, new_scratch_path(spark, "loyalty-reports")
    )


def delivery_report_run(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the 24 pizza delivery reports and return their row counts."""
    return publish_reports(
        spark, DELIVERY_REPORTS, source, new_scratch_path(spark, "delivery-reports")
    )


def catalog_report_run(spark: SparkSession, source: Source) -> DataFrame:
    """Publish all 37 reports from catalog tables and return their row counts."""
    # Validate first: file-based tables are registered with their declared schemas, which would
    # mask any schema mismatch.
    check_tables(spark, source, *ALL_REPORTS.tables)
    database = register_tables(spark, source, *ALL_REPORTS.tables)
    return publish_reports(
        spark, ALL_REPORTS, database, new_scratch_path(spark, "all-reports")
    )


def clean_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the cleaned order lines and return them with id arrays formatted as strings."""
    published = cleaned_tables.publish_clean_order_lines(
        spark, source, new_scratch_path(spark, "cleaned")
    )
    formatted_ids = {
        name: format_ids(col(name)) for name in ("exclusion_ids", "extra_ids")
    }
    return published.withColumns(formatted_ids)


def clean_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the cleaned deliveries and their quarantine table, and return the deliveries."""
    return cleaned_tables.publish_clean_deliveries(
        spark, source, new_scratch_path(spark, "cleaned")
    )


def order_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the order fact table, partitioned by month, and return its rows."""
    published = cleaned_tables.publish_order_facts(
        spark, source, new_scratch_path(spark, "facts")
    )
    return published.drop("order_month")


def runner_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Publish monthly runner pay statements and deliveries to review, and return the statements."""
    return publish_settlement(spark, source, new_scratch_path(spark, "settlement"))

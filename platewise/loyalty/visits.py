"""Aggregation of purchases to visit grain: one row per customer and date.

Reports that do not need item-level rows also accept the result of ``visit_totals`` as their
purchases, so they can share one table scan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, row_number, when


def is_visit_grain(purchases: DataFrame) -> bool:
    """Return whether the rows have already been aggregated by ``visit_totals``."""
    return "_items" in purchases.columns


def visit_totals(purchases: DataFrame, menu: DataFrame, *sum_cols: str) -> DataFrame:
    """Return each visit's ``_items`` count, lowest ``product_id`` and sums of menu ``sum_cols``.

    Only menu items are aggregated, but a visit without any still produces a row.
    """
    if is_visit_grain(purchases):
        return purchases
    # Number duplicate menu rows so that join fan-out does not inflate the item count.
    row_num = row_number().over(Window.partitionBy("product_id").orderBy("product_id"))
    entries = menu.select(
        "product_id", *sum_cols, lit(True).alias("listed"), row_num.alias("entry")
    )
    return (
        purchases.join(entries, "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            count_if(col("entry") == 1).alias("_items"),
            F.min(when(col("listed"), col("product_id"))).alias("product_id"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
    )


def join_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Inner join purchases to the menu.

    Visit-grain input already includes the summed amounts, so it is only filtered to visits with at
    least one menu item.
    """
    if is_visit_grain(purchases):
        return purchases.where(col("_items") > 0)
    return purchases.join(menu, "product_id")

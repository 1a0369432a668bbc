"""Restaurant customer spend, visit frequency and product preferences.

A purchase is one item at its menu price, so duplicate rows each count. Reports that need a name or
a price exclude purchases that are not on the menu. Unless noted, purchases with a null customer id
form one group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dense_rank,
    desc,
    first_value,
    lag,
    struct,
)

from platewise.loyalty.visits import is_visit_grain, join_menu
from platewise.operators.dimensions import encode_names
from platewise.operators.joins import lookup_join
from platewise.operators.ranking import top_with_ties


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return total dollars spent per customer, exact to the cent; null if no item has a price."""
    return (
        join_menu(purchases, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("double").alias("total_amount"))
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """Count distinct visit dates per customer. Null dates count as one additional day."""
    customer_dates = purchases.select("customer_id", "order_date")
    visits = customer_dates if is_visit_grain(purchases) else customer_dates.distinct()
    return visits.groupBy("customer_id").agg(count("*").alias("total_days"))


def _first_day_purchases(purchases: DataFrame) -> DataFrame:
    """Filter purchases to each customer's first order date.

    Reuses the ``_first_day`` flag from ``with_visit_attributes`` if present.
    """
    if "_first_day" in purchases.columns:
        return purchases.where("_first_day")
    first_days = purchases.groupBy("customer_id").agg(
        F.min("order_date").alias("order_date")
    )
    return lookup_join(
        purchases, first_days, ["customer_id", "order_date"], "left_semi"
    )


def first_day_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return every menu item that a known customer bought on their first purchase date."""
    return (
        _first_day_purchases(purchases)
        .join(menu, "product_id")
        .select("customer_id", "product_name")
    )


def first_pick(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the first menu item that each customer purchased.

    Null dates sort last, and ties are broken by the lowest product id.
    """
    is_undated = col("order_date").isNull().alias("undated")
    first_purchase = F.min(
        struct(is_undated, "order_date", "product_id", "product_name")
    )
    return (
        purchases.join(menu, "product_id")
        .groupBy("customer_id")
        .agg(first_purchase.alias("pick"))
        .select("customer_id", "pick.order_date", "pick.product_name")
    )


def top_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the most purchased product name, including ties. Ids sharing a name are combined."""
    counts_by_name = (
        purchases.groupBy("product_id")
        .count()
        .join(menu, "product_id")
        .groupBy("product_name")
        .agg(F.sum("count").alias("purchase_count"))
    )
    return top_with_ties(counts_by_name, "purchase_count")


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's most purchased product name, including ties."""
    rank_window = Window.partitionBy("customer_id").orderBy(desc("product_count"))
    encoded_menu, decode_name = encode_names(menu.select("product_id", "product_name"))
    return (
        purchases.join(encoded_menu, "product_id")
        .groupBy("customer_id", "product_name")
        .agg(count("*").alias("product_count"))
        .withColumn("place", dense_rank().over(rank_window))
        .where(col("place") == 1)
        .drop("place")
        .withColumn("product_name", decode_name(col("product_name")))
    )


def visit_history(purchases: DataFrame) -> DataFrame:
    """Number each customer's visits and add the days since their first and previous visits.

    Purchases with a null customer or date are excluded. The result supports metrics such as the
    time from first to second visit.
    """
    visit_window = Window.partitionBy("customer_id").orderBy("order_date")
    first = first_value("order_date")
    prev = lag("order_date")
    return (
        purchases.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("item_count"))
        .select(
            "*",
            dense_rank().over(visit_window).cast("bigint").alias("visit_number"),
            datediff("order_date", first.over(visit_window))
            .cast("bigint")
            .alias("days_since_first"),
            datediff("order_date", prev.over(visit_window))
            .cast("bigint")
            .alias("days_away"),
        )
    )

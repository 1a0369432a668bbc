"""Reward points. They are summed as decimals, so totals do not depend on row order."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from platewise.functions.times import as_date
from platewise.loyalty.visits import is_visit_grain, join_menu, visit_totals


@dataclass(frozen=True)
class PointsScheme:
    """Rules for earning points on purchases.

    A dollar earns ``rate`` points. ``multiplier`` always applies to ``bonus_product``, and to all
    products in a member's first ``promo_days`` days, including the join date. It never stacks.
    """

    rate: int = 10
    bonus_product: str = "sushi"
    multiplier: int = 2
    promo_days: int = 7

    def multiplied_points(self, amount: Column) -> Column:
        """Return the points for a dollar amount with the multiplier applied."""
        return amount * (self.rate * self.multiplier)

    def item_points(self) -> Column:
        """Return the points for a menu item outside the new-member promotion."""
        return when(
            col("product_name") == self.bonus_product,
            self.multiplied_points(col("price")),
        ).otherwise(col("price") * self.rate)


STANDARD_SCHEME = PointsScheme()


def _with_points(
    purchases: DataFrame, menu: DataFrame, scheme: PointsScheme
) -> DataFrame:
    return join_menu(purchases, menu.withColumn("points", scheme.item_points()))


def visit_points(
    purchases: DataFrame, menu: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return ``visit_totals`` of ``price`` and ``points``, for reports with the same ``scheme``."""
    menu_with_points = menu.withColumn("points", scheme.item_points())
    return visit_totals(purchases, menu_with_points, "price", "points")


def loyalty_points(
    purchases: DataFrame, menu: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return total points per customer, regardless of membership; null if no item has a price."""
    return (
        _with_points(purchases, menu, scheme)
        .groupBy("customer_id")
        .agg(F.sum("points").cast("double").alias("points"))
    )


def customer_balances(
    purchases: DataFrame, menu: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return each known customer's item count, exact points and last order date.

    Null prices earn 0 points.
    """
    return (
        _with_points(purchases.dropna(subset=["customer_id"]), menu, scheme)
        .groupBy("customer_id")
        .agg(
            count("*").alias("item_count"),
            coalesce(F.sum("points"), lit(0)).alias("points"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def member_day_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame | None,
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Return each member's daily item count and exact points since joining, promotion included.

    Points are null for days on which no item has a price. Pass ``None`` for ``members`` if the
    purchases come from ``visit_points`` and already include join dates.
    """
    day_of_membership = datediff("order_date", "join_date")
    points = when(
        day_of_membership < scheme.promo_days, scheme.multiplied_points(col("spend"))
    ).otherwise(col("points"))
    purchase_points = _with_points(purchases, menu, scheme)
    if is_visit_grain(purchase_points):
        visits = purchase_points.withColumnsRenamed(
            {"_items": "item_count", "price": "spend"}
        )
    else:
        visits = purchase_points.groupBy("customer_id", "order_date").agg(
            count("*").alias("item_count"),
            F.sum("price").alias("spend"),
            F.sum("points").alias("points"),
        )
    if members is not None:
        visits = visits.join(members, "customer_id")
    return visits.where(day_of_membership >= 0).select(
        "customer_id", "order_date", "item_count", points.alias("points")
    )


def promo_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame | None,
    cutoff: date | str = "2021-01-31",
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Sum each member's points from joining through ``cutoff``. Earlier purchases earn nothing."""
    cutoff_date = as_date(cutoff)
    if members is not None:
        members = members.where(col("join_date") <= cutoff_date)
    return (
        member_day_points(
            purchases.where(col("order_date") <= cutoff_date), menu, members, scheme
        )
        .groupBy("customer_id")
        .agg(F.sum("points").cast("double").alias("points"))
    )


def points_statement(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Return each member's daily points and running balance. Null prices earn 0 points."""
    points = coalesce("points", lit(0))
    balance_window = Window.partitionBy("customer_id").orderBy("order_date")
    return member_day_points(purchases, menu, members, scheme).select(
        "customer_id",
        "order_date",
        points.cast("double").alias("points"),
        F.sum(points).over(balance_window).cast("double").alias("balance"),
    )

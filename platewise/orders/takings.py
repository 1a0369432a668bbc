"""Gross revenue from delivered pizzas. Costs are not deducted and there is no delivery fee.

In this module, an order is delivered if its ``pickup_time`` is recorded. Pizzas missing from
``pizza_names`` have no price and are excluded.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    get,
    grouping_id,
    lit,
    size,
    when,
)

from platewise.functions.text import is_present, parse_ids
from platewise.functions.times import month_start
from platewise.orders.lines import make_delivered_filter, delivered_lines, order_totals


@dataclass(frozen=True)
class PriceList:
    """Whole-dollar pricing: prices by exact pizza name, a default price and a fee for extras."""

    prices: Mapping[str, int] = field(default_factory=lambda: {"Meatlovers": 12})
    default_price: int = 10
    extra_fee: int = 1

    def of_pizzas(self, pizza_names: DataFrame) -> DataFrame:
        """Return a lookup table of ``pizza_id`` and ``price``."""
        overrides = (
            when(col("pizza_name") == name, price)
            for name, price in self.prices.items()
        )
        price = coalesce(*overrides, lit(self.default_price))
        return pizza_names.select("pizza_id", price.alias("price"))

    def extras_charge(self, per_extra: bool = False) -> Column:
        """Return a line's fee: flat for any ``extras`` text, or per listed id if ``per_extra``."""
        extras = col("extras")
        units = size(parse_ids(extras)) if per_extra else is_present(extras).cast("int")
        return units * self.extra_fee


STANDARD_PRICES = PriceList()


def _total_delivered_revenue(
    priced_lines: DataFrame, deliveries: DataFrame | None, amount: Column
) -> DataFrame:
    amounts = order_totals(
        priced_lines, deliveries, make_delivered_filter("pickup_time"), amount=amount
    )
    return amounts.agg(F.sum("amount").alias("revenue"))


def revenue(
    lines: DataFrame,
    deliveries: DataFrame | None,
    pizza_names: DataFrame,
    prices: PriceList = STANDARD_PRICES,
) -> DataFrame:
    """Compute revenue in dollars with no charge for changes; null if no pizzas were delivered."""
    priced_lines = lines.join(prices.of_pizzas(pizza_names), "pizza_id")
    return _total_delivered_revenue(priced_lines, deliveries, col("price"))


def revenue_with_extras(
    lines: DataFrame,
    deliveries: DataFrame | None,
    pizza_names: DataFrame,
    prices: PriceList = STANDARD_PRICES,
    per_extra: bool = False,
) -> DataFrame:
    """Compute revenue with one fee per pizza that has extras, or per extra if ``per_extra``."""
    priced_lines = lines.join(prices.of_pizzas(pizza_names), "pizza_id")
    return _total_delivered_revenue(
        priced_lines, deliveries, col("price") + prices.extras_charge(per_extra)
    )


def revenue_rollup(
    lines: DataFrame,
    deliveries: DataFrame,
    pizza_names: DataFrame,
    prices: PriceList = STANDARD_PRICES,
) -> DataFrame:
    """Roll up revenue by month and pizza, by month, and overall, with a fee per extra.

    ``grain`` ('pizza', 'month' or 'total') distinguishes subtotal rows from groups whose month is
    null because ``order_time`` is missing.
    """
    lines_with_fees = lines.select(
        "order_id",
        "pizza_id",
        month_start(col("order_time")).alias("order_month"),
        prices.extras_charge(per_extra=True).alias("fees"),
    )
    grain = get(lit(["pizza", "month", "total"]), bit_count(grouping_id()))
    return (
        delivered_lines(lines_with_fees, deliveries, by="pickup_time")
        .groupBy("order_month", "pizza_id")
        .agg(count("*").alias("pizzas"), F.sum("fees").alias("fees"))
        .join(prices.of_pizzas(pizza_names), "pizza_id")
        .rollup("order_month", "pizza_id")
        .agg(
            grain.alias("grain"),
            F.sum("pizzas").alias("pizza_count"),
            F.sum(col("pizzas") * col("price")).alias("base_revenue"),
            F.sum("fees").alias("extras_revenue"),
        )
        .select(
            "grain",
            "order_month",
            "pizza_id",
            "pizza_count",
            "base_revenue",
            "extras_revenue",
        )
        .withColumn("revenue", col("base_revenue") + col("extras_revenue"))
    )

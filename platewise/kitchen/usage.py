"""Topping usage for pizzas with a recorded pickup.

See ``platewise.kitchen.recipes`` for ``recipe_scope`` and ``keep_null_exclusions``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    lit,
    posexplode,
    size,
    when,
)

from platewise.functions.text import parse_ids
from platewise.kitchen.recipes import BaseToppings, RecipeScope
from platewise.operators.columns import with_columns_once
from platewise.orders.lines import delivered_lines


def ingredient_usage(
    lines: DataFrame,
    deliveries: DataFrame | None,
    recipes: DataFrame,
    toppings: DataFrame,
    recipe_scope: RecipeScope = "all",
    keep_null_exclusions: bool = False,
) -> DataFrame:
    """Count portions per topping name on pizzas with a recorded pickup, in descending order."""
    base = BaseToppings(recipes, recipe_scope, keep_null_exclusions)
    return (
        _delivered_portions(lines, deliveries, base, toppings)
        .groupBy("topping_name")
        .agg(F.sum("quantity").alias("topping_count"))
        .orderBy(desc("topping_count"), asc_nulls_last("topping_name"))
    )


def daily_ingredient_usage(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Count topping portions per order date for stock planning, using each pizza's own recipe."""
    dated_lines = lines.withColumn("order_date", col("order_time").cast("date"))
    base = BaseToppings(recipes, "own", keep_null_exclusions=True)
    return _delivered_portions(dated_lines, deliveries, base, toppings, "order_date")


def _count_changes(lines: DataFrame, base: BaseToppings, *group_cols: str) -> DataFrame:
    """Aggregate portion deltas by ``group_cols``, ``line_base`` and ``listed`` topping id.

    ``on_base`` applies only if the base contains the topping: each exclusion contributes -1. A null
    id represents the whole base, to which each line contributes +1. ``added`` counts the extras.
    """
    pizzas = lines.select(
        *group_cols, base.of_line().alias("line_base"), "exclusions", "extras"
    )
    # Pre-aggregate to parse identical pizzas once, unless ``group_cols`` leaves too few duplicates.
    pizzas = (
        pizzas.withColumn("count", lit(1))
        if group_cols
        else pizzas.groupBy(pizzas.columns).count()
    )
    parsed = with_columns_once(
        pizzas, excluded=array_distinct(parse_ids(col("exclusions")))
    )
    change_ids = concat(array(lit(None)), "excluded", parse_ids(col("extras")))
    is_extra = col("position") > size("excluded")
    base_delta = when(col("position") == 0, 1).when(is_extra, 0).otherwise(-1)
    return (
        parsed.select("*", posexplode(change_ids).alias("position", "listed"))
        .groupBy(*group_cols, "line_base", "listed")
        .agg(
            F.sum(base_delta * col("count")).alias("on_base"),
            F.sum(is_extra.cast("int") * col("count")).alias("added"),
        )
    )


def _delivered_portions(
    lines: DataFrame,
    deliveries: DataFrame | None,
    base: BaseToppings,
    toppings: DataFrame,
    *group_cols: str,
) -> DataFrame:
    """Return the ``quantity`` of each known topping on picked-up pizzas, by ``group_cols``.

    Pizzas are never exploded into their toppings: only aggregated line and change counts are
    joined to the recipes.
    """
    counts = _count_changes(
        delivered_lines(lines, deliveries, by="pickup_time"), base, *group_cols
    )
    is_whole_base = when(col("listed").isNull(), col("line_base")) == col("base_number")
    is_base_topping = [
        col("line_base") == col("base_number"),
        col("topping_id") == col("base_topping"),
    ]
    base_portions = when(col("base_topping").isNotNull(), col("on_base")).otherwise(0)
    return (
        counts.join(base.items(), is_whole_base, "left")
        .withColumn("topping_id", coalesce("listed", "base_topping"))
        .drop("base_number", "base_topping")
        .join(base.items(), is_base_topping, "left")
        .groupBy(*group_cols, "topping_id")
        .agg(F.sum(base_portions + col("added")).alias("quantity"))
        .where(col("quantity") > 0)
        .join(toppings, "topping_id")
        .select(*group_cols, "topping_id", "topping_name", "quantity")
    )

"""Kitchen report entry points. Each reads its input tables from the given source."""

from pyspark.sql import DataFrame, SparkSession

from platewise.kitchen import changes, lists, recipes, usage
from platewise.sources.tables import Source, read_table, read_tables


def standard_ingredients(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pizza's standard toppings as a comma-separated string."""
    tables = read_tables(spark, source, "pizza_recipes", "pizza_toppings")
    return recipes.standard_ingredients(*tables)


def ingredient_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List each ordered pizza's ingredients, using the union of all recipes as the base."""
    tables = read_tables(
        spark, source, "customer_orders", "pizza_recipes", "pizza_toppings"
    )
    return lists.ingredient_lists(*tables)


def ingredient_lists_own_recipe(spark: SparkSession, source: Source) -> DataFrame:
    """List each ordered pizza's ingredients, using its own recipe as the base."""
    tables = read_tables(
        spark, source, "customer_orders", "pizza_recipes", "pizza_toppings"
    )
    return lists.ingredient_lists(*tables, "own", keep_null_exclusions=True, sort=False)


def ingredient_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered portions per topping, using the union of all recipes as the base."""
    tables = read_tables(
        spark,
        source,
        "customer_orders",
        "runner_orders",
        "pizza_recipes",
        "pizza_toppings",
    )
    return usage.ingredient_usage(*tables)


def ingredient_usage_own_recipe(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered portions per topping, using each pizza's own recipe as the base."""
    tables = read_tables(
        spark,
        source,
        "customer_orders",
        "runner_orders",
        "pizza_recipes",
        "pizza_toppings",
    )
    return usage.ingredient_usage(*tables, "own", keep_null_exclusions=True)


def daily_ingredient_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered portions per topping and order date, using each pizza's own recipe."""
    tables = read_tables(
        spark,
        source,
        "customer_orders",
        "runner_orders",
        "pizza_recipes",
        "pizza_toppings",
    )
    return usage.daily_ingredient_usage(*tables)


def top_extra(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequently added topping."""
    tables = read_tables(spark, source, "customer_orders", "pizza_toppings")
    return changes.top_extra(*tables)


def top_exclusion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequently excluded topping."""
    tables = read_tables(spark, source, "customer_orders", "pizza_toppings")
    return changes.top_exclusion(*tables)


def order_item_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return a readable label for each ordered pizza whose exclusions are not null."""
    tables = read_tables(
        spark, source, "customer_orders", "pizza_names", "pizza_toppings"
    )
    return changes.order_item_labels(*tables)


def all_order_item_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return a readable label for each ordered pizza, treating null exclusions as empty."""
    tables = read_tables(
        spark, source, "customer_orders", "pizza_names", "pizza_toppings"
    )
    return changes.order_item_labels(*tables, keep_null_exclusions=True)


def order_change_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per exclusions or extras token, matched to a topping where possible."""
    tables = read_tables(spark, source, "customer_orders", "pizza_toppings")
    return changes.order_change_tokens(*tables)


def topping_swaps(spark: SparkSession, source: Source) -> DataFrame:
    """Count co-occurrences of excluded and added toppings."""
    tables = read_tables(spark, source, "customer_orders", "pizza_toppings")
    return changes.topping_swaps(*tables)


def approx_frequent_customisations(spark: SparkSession, source: Source) -> DataFrame:
    """Return customised pizzas that are ordered often enough to be menu candidates."""
    return changes.frequent_customisations(read_table(spark, source, "customer_orders"))


def frequent_extra_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return sets of extras that are frequently ordered together."""
    tables = read_tables(spark, source, "customer_orders", "pizza_toppings")
    return changes.frequent_extra_sets(*tables)

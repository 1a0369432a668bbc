"""Resolve each pizza's base toppings from the recipes.

An order line's ingredients are its distinct base toppings, minus its exclusions, plus every
occurrence in its extras. The defaults reproduce two quirks of the existing reports:

* ``recipe_scope="all"``: every pizza's base is the union of *all* recipes' toppings. Use
  ``"own"`` for what the kitchen actually makes.
* ``keep_null_exclusions=False``: a line whose exclusions are SQL NULL has no base toppings at
  all. Use ``True`` to treat null as "nothing excluded".
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from platewise.operators.joins import lookup_join
from platewise.quality.cleaning import recipe_items

RecipeScope = Literal["all", "own"]

# Delimiter between names in a formatted topping list.
SEPARATOR = ", "


@dataclass(frozen=True)
class BaseToppings:
    """Maps each order line to its base: its own recipe, or the union of all recipes (base 0)."""

    recipes: DataFrame
    scope: RecipeScope
    keep_null_exclusions: bool

    def __post_init__(self):
        if self.scope not in ("all", "own"):
            raise ValueError(f"recipe_scope must be 'all' or 'own', not {self.scope!r}")

    def _exists(self) -> Column:
        return col("exclusions").isNotNull() | lit(self.keep_null_exclusions)

    def _number(self) -> Column:
        return col("pizza_id") if self.scope == "own" else lit(0)

    def of_line(self) -> Column:
        """Return the order line's base number, or null if it has no base."""
        return when(self._exists(), self._number())

    def items(self) -> DataFrame:
        """Return the distinct (``base_number``, ``base_topping``) pairs."""
        # A plain literal join key for base 0 would cause nested loop joins.
        base_number = when(col("topping_id").isNotNull(), self._number())
        items = recipe_items(self.recipes).select(base_number, "topping_id")
        return items.toDF("base_number", "base_topping").distinct()

    def attach(self, lines: DataFrame, agg_expr: Column) -> DataFrame:
        """Add a ``base`` column: ``agg_expr`` over the base's ``topping_id``, null if no base."""
        items = recipe_items(self.recipes)
        if self.scope == "all":
            base = items.agg(agg_expr).scalar()
        else:
            base_by_pizza = items.groupBy("pizza_id").agg(agg_expr.alias("base"))
            lines = lookup_join(lines, base_by_pizza, "pizza_id", "left")
            base = col("base")
        return lines.withColumn("base", when(self._exists(), base))


def standard_ingredients(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Concatenate each recipe's topping names in id order. Rows are sorted by ``pizza_id``."""
    names = expr(
        f"listagg(topping_name, '{SEPARATOR}') WITHIN GROUP (ORDER BY topping_id)"
    )
    return (
        recipe_items(recipes)
        .join(toppings, "topping_id")
        .groupBy("pizza_id")
        .agg(coalesce(names, lit("")).alias("ingredients"))
        .orderBy("pizza_id")
    )

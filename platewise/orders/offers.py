"""Pizza recommendations for each customer."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    mode,
    pmod,
    sequence,
    when,
)

from platewise.functions.times import hour_of_day
from platewise.operators.joins import lookup_join


def untried_pizzas(
    lines: DataFrame, pizza_names: DataFrame, page_size: int = 1000
) -> DataFrame:
    """For every known customer, the pizzas in ``names`` that they have never ordered.

    The set of pizzas that a customer tried is subtracted from the set on offer, and only what is
    left becomes rows. A long list of pizzas is handled in pages of about ``page_size``, so neither
    set grows beyond that.
    """
    page_count = max(1, math.ceil(pizza_names.count() / page_size))
    pizza_pages = pizza_names.select(
        "pizza_id", pmod(F.hash("pizza_id"), lit(page_count)).alias("page")
    )
    offered_pizzas = pizza_pages.groupBy("page").agg(
        collect_list("pizza_id").alias("offered")
    )
    pizza_id_in_page = when(col("own_page") == col("page"), col("pizza_id"))
    tried_pizzas = (
        lines.where(col("customer_id").isNotNull())
        .join(pizza_pages.withColumnRenamed("page", "own_page"), "pizza_id", "left")
        .withColumn("page", explode(sequence(lit(0), lit(page_count - 1))))
        .groupBy("customer_id", "page")
        .agg(collect_set(pizza_id_in_page).alias("tried"))
    )
    return (
        lookup_join(tried_pizzas, offered_pizzas, "page")
        .select(
            "customer_id", explode(array_except("offered", "tried")).alias("pizza_id")
        )
        .join(pizza_names, "pizza_id")
        .select("customer_id", "pizza_id", "pizza_name")
    )


def usual_orders(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Return each known customer's most frequent pizza and order hour, for timing reorder prompts.

    Only pizzas in ``pizza_names`` are counted. Ties are broken by lowest id and earliest hour.
    """
    return (
        lines.where(col("customer_id").isNotNull())
        .join(pizza_names, "pizza_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            mode("pizza_id", deterministic=True).alias("pizza_id"),
            mode(hour_of_day(col("order_time")), deterministic=True).alias(
                "hour_of_day"
            ),
        )
        .join(pizza_names, "pizza_id")
        .select("customer_id", "pizza_id", "pizza_name", "hour_of_day")
    )

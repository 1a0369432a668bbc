"""Market basket analysis of menu items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from platewise.loyalty.customers import identified_purchases
from platewise.operators.cooccurrence import cooccurrence, with_id_totals
from platewise.sources.scratch import materialize


def products_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return product pairs bought in the same visit (customer and date), with visit count and lift.

    Lift is the ratio of observed visits to those expected under independence; above 1 the pair is
    a candidate for a bundle. Each basket is a set, so its size is bounded by the menu size.
    """
    visits = (
        identified_purchases(purchases, menu)
        .groupBy("customer_id", "order_date")
        .agg(collect_set("product_id").alias("basket"))
    )
    counts = materialize(cooccurrence(visits, col("basket"), col("basket"), lit(1)))
    grand_total = counts.where(col("left_id").isNull() & col("right_id").isNull())
    total_visits = grand_total.select(col("together").cast("double")).scalar()
    product_of_marginals = col("left_total").cast("double") * col("right_total")
    return (
        with_id_totals(counts)
        .where(col("left_id") < col("right_id"))
        .select(
            col("left_id").alias("product_a"),
            col("right_id").alias("product_b"),
            col("together").alias("pair_visits"),
            (col("together") * total_visits / product_of_marginals).alias("lift"),
        )
    )

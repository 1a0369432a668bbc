"""Delivery territories inferred from repeat orders between runners and customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from platewise.operators.components import connected_components
from platewise.operators.joins import lookup_join
from platewise.orders.lines import join_deliveries
from platewise.sources.scratch import materialize


def delivery_territories(
    lines: DataFrame, deliveries: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Find territories as the connected components of the runner-customer graph.

    An edge requires at least ``min_orders`` shared orders, delivered or not. Returns one row per
    ``party`` with an edge; a territory's id is its smallest runner id.
    """
    edges = materialize(
        lines.select("order_id", "customer_id")
        .distinct()
        .transform(join_deliveries, deliveries)
        .where(col("customer_id").isNotNull() & col("runner_id").isNotNull())
        .groupBy("customer_id", "runner_id")
        .count()
        .where(col("count") >= min_orders)
        .drop("count")
    )
    # Contract each customer into their lowest-id runner, which makes the graph far smaller.
    customer_nodes = materialize(
        edges.groupBy("customer_id").agg(F.min("runner_id").alias("node"))
    )
    components = connected_components(
        lookup_join(edges, customer_nodes, "customer_id").select("runner_id", "node")
    )

    runners = edges.select(lit("runner"), "runner_id", col("runner_id").alias("node"))
    customers = customer_nodes.select(lit("customer"), "customer_id", "node")
    parties = runners.distinct().union(customers).toDF("party", "party_id", "node")
    return lookup_join(parties, components, "node", "left").select(
        "party", "party_id", coalesce("component", "node").alias("territory_id")
    )

"""Helpers for aggregating order lines, joining them to deliveries and filtering delivered orders.

``lines`` is the ``customer_orders`` table: one row per pizza, with no primary key. ``deliveries``
is ``runner_orders``: one row per order. Both join strategies shuffle the lines once: additive
reports pre-aggregate by order, and the others use a salted join to handle skew from large orders.

Reports that use ``order_totals`` or ``join_lines_to_deliveries`` can share one join: pass the
output of ``join_lines_to_deliveries`` as the lines and ``None`` as the deliveries. They access
free-text fields through ``get_delivery_column``, so the shared join can use ``parsed_deliveries``.
Reports that aggregate with ``order_totals`` or ``line_count`` also accept the output of
``preaggregate_lines``.
"""

from collections.abc import Callable, Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from platewise.functions.text import is_recorded, parse_metres, parse_timestamp
from platewise.operators.joins import salted_join
from platewise.sources.scratch import materialize

# Filters delivery records or adds columns to them, preserving all other input columns.
DeliveryTransform = Callable[[DataFrame], DataFrame]
Grain = Literal["line", "order"]
DeliveryIndicator = Literal["pickup_time", "distance", "duration"]


def order_summaries(lines: DataFrame) -> DataFrame:
    """Return the minimum customer id, earliest time and ``pizza_count`` per non-null order id."""
    return (
        lines.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
            count("*").alias("pizza_count"),
        )
    )


def at_grain(lines: DataFrame, grain: Grain) -> DataFrame:
    """Return one row per line or per order, including the order id, customer id and order time."""
    if grain not in ("line", "order"):
        raise ValueError(f"grain must be 'line' or 'order', not {grain!r}")
    return lines if grain == "line" else order_summaries(lines)


def preaggregate_lines(
    lines: DataFrame, grouping_sets: Sequence[Sequence[str]], **aggregations: Column
) -> list[DataFrame]:
    """Return one DataFrame per grouping set, with its keys, ``_lines`` count and ``aggregations``.

    All grouping sets are computed in a single pass and materialized in the scratch directory.
    """
    columns = list(dict.fromkeys(key for keys in grouping_sets for key in keys))
    counts = materialize(
        lines.groupingSets(grouping_sets, *columns).agg(
            F.grouping_id().alias("_set"),
            count("*").alias("_lines"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )

    def grouping_id(keys: Sequence[str]) -> int:
        return sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    return [
        counts.where(col("_set") == grouping_id(keys)).select(
            *keys, "_lines", *aggregations
        )
        for keys in grouping_sets
    ]


def is_preaggregated(lines: DataFrame) -> bool:
    """Return whether ``lines`` was produced by ``preaggregate_lines``."""
    return "_lines" in lines.columns


def line_count(lines: DataFrame) -> Column:
    """Return an aggregate expression that counts order lines in raw or pre-aggregated input."""
    return coalesce(F.sum("_lines"), lit(0)) if is_preaggregated(lines) else count("*")


def join_deliveries(
    per_order: DataFrame, deliveries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join order-level rows to delivery records using a sort-merge join.

    Both sides grow with order volume, so neither is broadcast. Spark underestimates the size of a
    few compressed columns and would otherwise broadcast millions of orders.
    """
    return per_order.join(deliveries.hint("merge"), "order_id", how)


def _parsed_delivery_columns() -> dict[str, Column]:
    return {
        **{
            f"has_{name}": is_recorded(col(name))
            for name in get_args(DeliveryIndicator)
        },
        "pickup_ts": parse_timestamp(col("pickup_time")),
        "metres": parse_metres(col("distance")),
    }


def parsed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Replace the raw text columns, which are expensive to parse, with their parsed values."""
    parsed_columns = (
        expr.alias(f"_{name}") for name, expr in _parsed_delivery_columns().items()
    )
    return deliveries.select("order_id", "runner_id", *parsed_columns)


def get_delivery_column(deliveries: DataFrame, name: str) -> Column:
    """Return ``pickup_ts``, ``metres`` or ``has_<column>`` from raw or parsed deliveries."""
    return (
        col(f"_{name}")
        if f"_{name}" in deliveries.columns
        else _parsed_delivery_columns()[name]
    )


def filter_delivered(deliveries: DataFrame, by: DeliveryIndicator) -> DataFrame:
    """Keep delivered records, defined as those where column ``by`` is neither null nor 'null'.

    The standard reports use different indicator columns, so each one specifies its own.
    """
    return deliveries.where(get_delivery_column(deliveries, f"has_{by}"))


def make_delivered_filter(indicator: DeliveryIndicator) -> DeliveryTransform:
    """Return a transform that applies ``filter_delivered`` with the given indicator column."""
    return lambda deliveries: filter_delivered(deliveries, indicator)


def order_totals(
    lines: DataFrame,
    deliveries: DataFrame | None,
    transform: DeliveryTransform,
    **measures: Column,
) -> DataFrame:
    """Return transformed delivery records with additive ``measures`` from their order lines."""
    if is_preaggregated(lines):
        measures = {name: measure * col("_lines") for name, measure in measures.items()}
    if deliveries is None:
        return transform(lines).withColumns(measures)
    sums = (F.sum(measure).alias(name) for name, measure in measures.items())
    return join_deliveries(lines.groupBy("order_id").agg(*sums), transform(deliveries))


def join_lines_to_deliveries(
    lines: DataFrame,
    deliveries: DataFrame | None,
    transform: DeliveryTransform = lambda df: df,
) -> DataFrame:
    """Inner join order lines to the transformed delivery records on ``order_id``."""
    if deliveries is None:
        return transform(lines)
    return salted_join(lines, transform(deliveries).hint("merge"), "order_id")


def delivered_lines(
    lines: DataFrame, deliveries: DataFrame | None, by: DeliveryIndicator
) -> DataFrame:
    """Return the lines of delivered orders, for reports that need line-level detail."""
    return join_lines_to_deliveries(lines, deliveries, make_delivered_filter(by))

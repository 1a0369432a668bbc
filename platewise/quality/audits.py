"""Audits for raw data issues that cause dropped rows or inconsistent reports."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from platewise.functions.text import EMPTY_TEXT, NULL_TEXT, is_present, is_recorded
from platewise.orders.lines import join_deliveries

_LINE_TEXT_COLUMNS = ("exclusions", "extras")
_DELIVERY_TEXT_COLUMNS = ("pickup_time", "distance", "duration")


class ForeignKey(NamedTuple):
    """A child table column whose values should all exist in a parent table."""

    child: str
    parent: str
    key: str


FOREIGN_KEYS = (
    ForeignKey("purchases", "menu", "product_id"),
    ForeignKey("customer_orders", "pizza_names", "pizza_id"),
    ForeignKey("customer_orders", "pizza_recipes", "pizza_id"),
    ForeignKey("customer_orders", "runner_orders", "order_id"),
    ForeignKey("runner_orders", "customer_orders", "order_id"),
    ForeignKey("runner_ratings", "runner_orders", "order_id"),
    ForeignKey("runner_orders", "runners", "runner_id"),
)


def _count_rows_where(condition: Column, count_col: str = "count") -> Column:
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))


def missing_value_profile(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count each missing-value representation, and all other values, per raw text column."""

    def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        unpivoted = df.unpivot([], list(columns), "column_name", "value")
        return unpivoted.groupBy("column_name", "value").count()

    # One placeholder row per column keeps the column in the profile when its table is empty.
    placeholders = lines.sparkSession.range(1).select(
        explode(lit([*_LINE_TEXT_COLUMNS, *_DELIVERY_TEXT_COLUMNS])).alias(
            "column_name"
        )
    )
    value = col("value")
    return (
        count_values(lines, _LINE_TEXT_COLUMNS)
        .unionByName(count_values(deliveries, _DELIVERY_TEXT_COLUMNS))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            _count_rows_where(value.isNull()).alias("null_rows"),
            _count_rows_where(value == EMPTY_TEXT).alias("empty_rows"),
            _count_rows_where(value == NULL_TEXT).alias("null_text_rows"),
            _count_rows_where(is_present(value)).alias("other_rows"),
            count_if(is_present(value)).alias("other_values"),
        )
    )


def orphan_key_audit(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the child rows an inner join drops: null and orphan keys.

    Foreign keys on the same column share one aggregation, which counts rows per key in every table
    involved. This avoids joins, and hot keys are partially aggregated before the shuffle.
    """
    fks_by_column = defaultdict(list)
    for fk in foreign_keys:
        fks_by_column[fk.key].append(fk)
    audits = (_audit_key(tables, key, group) for key, group in fks_by_column.items())
    return reduce(DataFrame.unionByName, audits)


def _audit_key(
    tables: Mapping[str, DataFrame], key: str, fks: Sequence[ForeignKey]
) -> DataFrame:
    names = sorted({name for fk in fks for name in (fk.child, fk.parent)})
    tagged = (
        tables[name].select(key, lit(i).alias("table")) for i, name in enumerate(names)
    )
    key_counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(key)
        .agg(*(count_if(col("table") == i).alias(name) for i, name in enumerate(names)))
    )

    def build_metrics(fk: ForeignKey) -> Column:
        is_null = col(key).isNull()
        is_orphan = ~is_null & (col(fk.child) > 0) & (col(fk.parent) == 0)
        return struct(
            lit(fk.child).alias("child_table"),
            lit(fk.parent).alias("parent_table"),
            _count_rows_where(lit(True), fk.child).alias("child_rows"),
            _count_rows_where(is_null, fk.child).alias("null_rows"),
            _count_rows_where(is_orphan, fk.child).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    return key_counts.agg(array(*map(build_metrics, fks)).alias("all")).select(
        inline("all")
    )


def delivered_test_conflicts(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count orders and pizzas for each combination of the three delivery status flags."""
    flags = [
        is_recorded(col(name)).alias(f"by_{name}") for name in _DELIVERY_TEXT_COLUMNS
    ]
    return (
        lines.groupBy("order_id")
        .count()
        .transform(join_deliveries, deliveries.select("order_id", *flags), "right")
        .groupBy(*(f"by_{name}" for name in _DELIVERY_TEXT_COLUMNS))
        .agg(
            count("*").alias("order_count"),
            _count_rows_where(lit(True)).alias("pizza_count"),
        )
    )

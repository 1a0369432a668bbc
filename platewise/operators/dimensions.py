"""Dimension lookups for arrays of ids, without exploding the input rows.

A dimension table has two columns: a unique id and a name.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    create_map,
    element_at,
    explode,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
)

from platewise.functions.literals import literal_array
from platewise.operators.joins import lookup_join

# Array and map lookups are linear scans in Spark, so a join is faster for larger dimensions.
MAX_INLINE_ROWS = 500


class InlineDimension(NamedTuple):
    """A dimension table stored as two array literals, sorted by name and then id."""

    ids: Column
    names: Column


def dimension_rows(dimension: DataFrame) -> list[Row] | None:
    """Collect (``id``, ``name``) rows sorted by name and id, or ``None`` if too many to inline."""
    rows = (
        dimension.toDF("id", "name")
        .orderBy("name", "id")
        .limit(MAX_INLINE_ROWS + 1)
        .collect()
    )
    return rows if len(rows) <= MAX_INLINE_ROWS else None


def inline_dimension(dimension: DataFrame) -> InlineDimension | None:
    """Return the dimension as array literals, or ``None`` if it exceeds ``MAX_INLINE_ROWS``."""
    if (rows := dimension_rows(dimension)) is None:
        return None
    return InlineDimension(
        literal_array([row.id for row in rows], "bigint"),
        literal_array([row.name for row in rows], "string"),
    )


def encode_names(dimension: DataFrame) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Dictionary-encode the names and return the encoded dimension with a decode function.

    Codes preserve equality, sort order and nulls. Small dimensions get integer codes, which are
    cheaper to group, sort and shuffle than strings. Large dimensions are returned unchanged.
    """
    name_col = dimension.columns[1]
    rows = dimension_rows(dimension)
    # Invalid UTF-8 is collected with replacement characters and would not match the original name.
    if rows is None or any("\ufffd" in (row.name or "") for row in rows):
        return dimension, lambda code: code
    names = literal_array([row.name for row in rows], "string")
    encoded = dimension.withColumn(
        name_col, array_position(names, col(name_col)).cast("int")
    )
    return encoded, lambda code: element_at(names, code)


def with_name_map(
    df: DataFrame, ids: Column, dimension: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the DataFrame and an id-to-name map column covering each row's known ``ids``.

    A small dimension is inlined as a map literal, which avoids a shuffle. For a large one, each
    distinct set of ids is resolved once by a join, and the maps are joined back to the input.
    """
    if inlined := inline_dimension(dimension):
        return df, map_from_arrays(inlined.ids, inlined.names)

    keyed_df = df.withColumn("_ids", sort_array(array_distinct(ids)))
    name_maps = (
        keyed_df.select("_ids")
        .distinct()
        .withColumn("id", explode("_ids"))
        .join(dimension.toDF("id", "name"), "id")
        .groupBy("_ids")
        .agg(map_from_entries(collect_list(struct("id", "name"))).alias("_names"))
    )
    empty_map = create_map().cast("map<bigint, string>")
    return lookup_join(keyed_df, name_maps, "_ids", "left").drop("_ids"), coalesce(
        "_names", empty_map
    )

"""Build the ingredient list for each ordered pizza.

See ``platewise.kitchen.recipes`` for ``recipe_scope`` and ``keep_null_exclusions``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    struct,
    when,
)

from platewise.functions.literals import literal_array
from platewise.functions.text import ID_PATTERN, format_ids, parse_ids
from platewise.kitchen.recipes import SEPARATOR, BaseToppings, RecipeScope
from platewise.operators.dimensions import dimension_rows
from platewise.operators.joins import lookup_join
from platewise.operators.ranking import sort_with_balanced_partitions

_LINE_COLUMNS = ("order_id", "customer_id", "pizza_id", "order_time")
_TEXT_BYTES_AT_ONCE = 8_000_000


def ingredient_lists(
    lines: DataFrame,
    recipes: DataFrame,
    toppings: DataFrame,
    recipe_scope: RecipeScope = "all",
    keep_null_exclusions: bool = False,
    sort: bool = True,
) -> DataFrame:
    """Return each order line's ingredient names in code point order, e.g. 'Basil, 2xLeek, Olive'.

    Toppings without a name are dropped, as are lines with no remaining ingredients. If ``sort`` is
    set, rows are sorted by order, customer, pizza and order time, with nulls last.
    """
    base = BaseToppings(recipes, recipe_scope, keep_null_exclusions)
    named_toppings = toppings.select("topping_id", "topping_name").dropna()
    sort_keys = [asc_nulls_last(name) for name in _LINE_COLUMNS]
    topping_rows = dimension_rows(named_toppings)
    if topping_rows and sort and recipe_scope == "all":
        # No join follows, so sort the narrow input rows instead of the wide output rows.
        return _build_lists_in_batches(
            sort_with_balanced_partitions(lines, sort_keys), base, topping_rows
        )
    lists = (
        _build_lists_in_batches(lines, base, topping_rows)
        if topping_rows
        else _build_lists_by_join(lines, base, named_toppings)
    )
    return sort_with_balanced_partitions(lists, sort_keys) if sort else lists


def _format_portions(portions: Column, name: Column) -> Column:
    return concat(portions.cast("string"), lit("x"), name)


def _build_lists_in_batches(
    lines: DataFrame, base: BaseToppings, toppings: list[Row]
) -> DataFrame:
    """Build the lists per Arrow batch, which preserves row order and needs no row id or shuffle.

    Each batch's distinct pizza variants form a matrix of portion counts, with one column per
    topping in name order. Arrow formats it with vectorised operations, whereas Spark would
    interpret a lambda for every entry.
    """
    names_by_id = {}
    for topping in toppings:
        names_by_id.setdefault(topping.id, topping.name)
    ids = pa.array(names_by_id, pa.int64())
    names = pa.array(names_by_id.values(), pa.string())

    def count_toppings(texts: pa.Array) -> np.ndarray:
        """Count each topping in each id string, using the same parsing rules as ``parse_ids``."""
        encoded = texts.dictionary_encode()
        token_lists = pc.split_pattern(encoded.dictionary, ",")
        tokens = pc.ascii_trim(token_lists.flatten(), " ")
        id_tokens = pc.if_else(
            pc.match_substring_regex(tokens, ID_PATTERN), tokens, None
        )
        col_indices = pc.index_in(id_tokens.cast(pa.int64()), ids)
        row_indices = pc.list_parent_indices(token_lists).filter(col_indices.is_valid())
        counts = np.zeros((len(token_lists), len(ids)), np.int32)
        np.add.at(
            counts, (row_indices.to_numpy(), col_indices.drop_null().to_numpy()), 1
        )
        return counts[encoded.indices.to_numpy()]

    def format_lists(portions: np.ndarray) -> pa.Array:
        """Format each row of portion counts as an ingredient list, or null if all are zero."""
        is_used = portions > 0
        label_indices = np.nonzero(is_used)[1]
        counts = portions[is_used]
        repeated = np.flatnonzero(counts > 1)
        quantity_labels = pc.binary_join_element_wise(
            pa.array(counts[repeated]).cast(pa.string()),
            names.take(label_indices[repeated]),
            "x",
        )
        label_indices[repeated] = len(names) + np.arange(len(repeated))
        entries = pa.concat_arrays([names, quantity_labels]).take(label_indices)
        sizes = is_used.sum(axis=1)
        offsets = pa.array(np.append(0, sizes.cumsum()), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, entries, mask=pa.array(sizes == 0))
        return pc.binary_join(lists, SEPARATOR)

    # Output lists are far larger than the input rows, so slice batches to bound the output size.
    batch_size = max(1, _TEXT_BYTES_AT_ONCE // names.nbytes)

    def add_ingredient_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, input_batch.num_rows, batch_size):
                batch = input_batch.slice(start, batch_size)
                texts = [
                    batch[name].fill_null("")
                    for name in ("base", "exclusions", "extras")
                ]
                codes = [text.dictionary_encode().indices.to_numpy() for text in texts]
                variant_keys = np.ravel_multi_index(
                    codes, [batch.num_rows] * len(codes)
                )
                _, first_indices, variant_ids = np.unique(
                    variant_keys, return_index=True, return_inverse=True
                )
                base_counts, exclusion_counts, extra_counts = (
                    count_toppings(text.take(first_indices)) for text in texts
                )
                lists = format_lists(
                    base_counts * (exclusion_counts == 0) + extra_counts
                )
                has_list = lists.is_valid().to_numpy(zero_copy_only=False)[variant_ids]
                filtered = batch.select(_LINE_COLUMNS).filter(has_list)
                yield filtered.append_column(
                    "ingredient_list", lists.take(variant_ids[has_list])
                )

    is_known = array_contains(
        literal_array(list(names_by_id), "bigint"), col("topping_id")
    )
    base_ids_agg = format_ids(collect_set(when(is_known, col("topping_id"))))
    schema = lines.select(*_LINE_COLUMNS).schema.add("ingredient_list", "string")
    return (
        base.attach(lines, base_ids_agg)
        .select(*_LINE_COLUMNS, "base", "exclusions", "extras")
        .mapInArrow(add_ingredient_lists, schema)
    )


def _build_lists_by_join(
    lines: DataFrame, base: BaseToppings, toppings: DataFrame
) -> DataFrame:
    """Build one list per distinct variant and join it back. Scales to any number of toppings."""
    lines = lines.withColumn(
        "variant", struct(base.of_line().alias("base_number"), "exclusions", "extras")
    )
    variants = lines.select("variant.*").distinct()
    base_toppings = variants.join(base.items(), "base_number").where(
        ~array_contains(parse_ids(col("exclusions")), col("base_topping"))
    )
    extra_toppings = variants.withColumn(
        "topping_id", explode(parse_ids(col("extras")))
    )

    name = col("topping_name")
    entry = when(col("count") > 1, _format_portions(col("count"), name)).otherwise(name)
    listagg_sql = f"listagg(entry, '{SEPARATOR}') WITHIN GROUP (ORDER BY topping_name, topping_id)"
    lists = (
        extra_toppings.unionByName(
            base_toppings.withColumnRenamed("base_topping", "topping_id")
        )
        .groupBy(*extra_toppings.columns)
        .count()
        .join(toppings, "topping_id")
        .withColumn("entry", entry)
        .groupBy(*variants.columns)
        .agg(
            struct(*variants.columns).alias("variant"),
            expr(listagg_sql).alias("ingredient_list"),
        )
    )
    return lookup_join(lines, lists, "variant").select(
        *_LINE_COLUMNS, "ingredient_list"
    )

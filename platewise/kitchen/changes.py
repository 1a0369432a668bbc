"""Reports on topping exclusions and extras, regardless of delivery status.

There are far fewer distinct topping lists than order lines, so the combination reports
pre-aggregate by the raw list strings and parse each group once.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    map_keys,
    nullif,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from platewise.functions.text import (
    NULL_TEXT,
    format_ids,
    is_present,
    parse_id,
    parse_ids,
)
from platewise.kitchen.recipes import SEPARATOR
from platewise.operators.columns import with_columns_once
from platewise.operators.cooccurrence import cooccurrence
from platewise.operators.dimensions import with_name_map
from platewise.operators.itemsets import frequent_itemsets
from platewise.orders.lines import is_preaggregated


def _with_known_ids(df: DataFrame, toppings: DataFrame, *list_cols: str) -> DataFrame:
    """Parse each of ``list_cols`` into an array of distinct ids that exist in ``toppings``."""
    parsed = {name: parse_ids(col(name)) for name in list_cols}
    dimension = toppings.select("topping_id", "topping_name")
    df, name_map = with_name_map(df, concat(*parsed.values()), dimension)
    return df.withColumns(
        {name: array_intersect(ids, map_keys(name_map)) for name, ids in parsed.items()}
    )


def _most_frequent_topping(
    lines: DataFrame, toppings: DataFrame, list_col: str, count_col: str
) -> DataFrame:
    """Return the most frequent topping if its id is known. Ties prefer known, then lower, ids."""
    list_counts = lines.where(is_present(col(list_col)))
    if not is_preaggregated(list_counts):
        list_counts = list_counts.groupBy(list_col).agg(count("*").alias("_lines"))
    return (
        list_counts.select(
            explode(parse_ids(col(list_col))).alias("topping_id"), "_lines"
        )
        .groupBy("topping_id")
        .agg(F.sum("_lines").alias(count_col))
        .join(toppings.withColumn("known", lit(True)), "topping_id", "left")
        .orderBy(desc(count_col), asc_nulls_last("known"), "topping_id")
        .limit(1)
        .where("known")
        .select("topping_name", count_col)
    )


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Return the most added topping, or no rows if an unknown id outranks all known ids."""
    return _most_frequent_topping(lines, toppings, "extras", "times_added")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Return the most excluded topping, or no rows if an unknown id outranks all known ids."""
    return _most_frequent_topping(lines, toppings, "exclusions", "times_excluded")


def order_item_labels(
    lines: DataFrame,
    pizza_names: DataFrame,
    toppings: DataFrame,
    keep_null_exclusions: bool = False,
) -> DataFrame:
    """Label each order line for a known pizza, e.g. 'Smokestack - Exclude Leek - Extra Fig, Egg'.

    Topping names keep their list order, and ids without a name are skipped. The existing report
    renders null extras as 'null' and drops lines whose exclusions are SQL NULL; set
    ``keep_null_exclusions`` to keep those lines.
    """
    if not keep_null_exclusions:
        lines = lines.where(col("exclusions").isNotNull())
    parsed = with_columns_once(
        lines, excluded=parse_ids(col("exclusions")), added=parse_ids(col("extras"))
    )
    parsed, topping_names = with_name_map(
        parsed,
        concat("excluded", "added"),
        toppings.select("topping_id", "topping_name"),
    )

    def format_section(prefix: str, ids_col: str) -> Column:
        names = transform(
            ids_col, lambda topping_id: try_element_at(topping_names, topping_id)
        )
        text = nullif(array_join(names, SEPARATOR), lit(""))
        return when(size(ids_col) > 0, concat(lit(prefix), text))

    suffix = concat_ws(
        "",
        format_section(" - Exclude ", "excluded"),
        format_section(" - Extra ", "added"),
    )
    return parsed.join(pizza_names, "pizza_id").select(
        "order_id",
        "customer_id",
        "pizza_id",
        "exclusions",
        coalesce("extras", lit(NULL_TEXT)).alias("extras"),
        "order_time",
        concat("pizza_name", suffix).alias("order_item"),
    )


def order_change_tokens(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Explode exclusions and extras into one row per token, left-joined to ``toppings``.

    Token indexes are 1-based. Empty and malformed tokens are kept so typos can be traced.
    """

    def explode_tokens(kind: str, list_col: str) -> DataFrame:
        return lines.where(is_present(col(list_col))).select(
            "order_id",
            "pizza_id",
            lit(kind).alias("kind"),
            posexplode(split(list_col, ",")).alias("token_index", "token"),
        )

    return (
        explode_tokens("exclusion", "exclusions")
        .unionByName(explode_tokens("extra", "extras"))
        .withColumn("token_index", col("token_index").cast("bigint") + 1)
        .withColumn("token", trim("token"))
        .withColumn("topping_id", parse_id(col("token")))
        .join(toppings, "topping_id", "left")
        .select(
            "order_id",
            "pizza_id",
            "kind",
            "token_index",
            "token",
            "topping_id",
            "topping_name",
        )
    )


def topping_swaps(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Count the pizzas for each (excluded, added) pair of known toppings.

    ``share`` divides that count by all pizzas that exclude the topping, with or without extras.
    """
    list_counts = (
        lines.where(is_present(col("exclusions")))
        .groupBy("exclusions", "extras")
        .count()
    )
    pair_counts = cooccurrence(
        _with_known_ids(list_counts, toppings, "exclusions", "extras"),
        col("exclusions"),
        col("extras"),
        col("count"),
    ).toDF("excluded_id", "added_id", "pizza_count")
    marginal_count = when(col("added_id").isNull(), col("pizza_count"))
    exclusion_total = F.max(marginal_count).over(Window.partitionBy("excluded_id"))
    return pair_counts.withColumn("share", col("pizza_count") / exclusion_total).dropna(
        subset=["excluded_id", "added_id"]
    )


def frequent_customisations(
    lines: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return customisations that account for at least ``min_share`` of all customised pizzas.

    These are candidates for the menu. Lists are compared as sets of ids. The counts are exact:
    partial aggregation combines identical lines before the shuffle, which scales better than
    merging a sketch from every task.
    """

    def normalise_ids(list_col: str) -> Column:
        return format_ids(sort_array(array_distinct(parse_ids(col(list_col)))))

    has_change_text = is_present(col("exclusions")) | is_present(col("extras"))
    has_ids = (col("exclusion_ids") != "") | (col("extra_ids") != "")
    counts = (
        lines.where(col("pizza_id").isNotNull() & has_change_text)
        .groupBy("pizza_id", "exclusions", "extras")
        .count()
        .withColumns(
            {
                "exclusion_ids": normalise_ids("exclusions"),
                "extra_ids": normalise_ids("extras"),
            }
        )
        .groupBy("pizza_id", "exclusion_ids", "extra_ids")
        .agg(when(has_ids, F.sum("count")).alias("pizza_count"))
    )
    threshold = counts.agg(F.sum("pizza_count") * min_share.numerator).scalar()
    return counts.where(col("pizza_count") * min_share.denominator >= threshold)


def frequent_extra_sets(
    lines: DataFrame,
    toppings: DataFrame,
    min_share: Fraction = Fraction(1, 500),
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of known extras found on at least ``min_share`` of pizzas that have any."""
    list_counts = lines.where(is_present(col("extras"))).groupBy("extras").count()
    baskets = _with_known_ids(list_counts, toppings, "extras")
    itemsets = frequent_itemsets(
        baskets, col("extras"), col("count"), min_share, max_size
    )
    return itemsets.select(
        format_ids(col("itemset")).alias("topping_ids"),
        size("itemset").cast("bigint").alias("set_size"),
        col("support").alias("pizza_count"),
    )

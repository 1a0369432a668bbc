"""Typed views of the raw pizza tables. Raw columns are preserved, so no information is lost."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    explode,
    when,
)

from platewise.functions.text import (
    is_present,
    parse_ids,
    parse_km,
    parse_metres,
    parse_minutes,
    parse_timestamp,
)
from platewise.operators.columns import with_columns_once
from platewise.operators.ranking import with_row_numbers

# Maps each raw delivery column to the parsed column used to detect parse failures.
_RAW_TO_PARSED_COLUMN = {
    "pickup_time": "pickup_ts",
    "distance": "distance_km",
    "duration": "full_duration_min",
}


def _is_unparseable(raw: str) -> Column:
    return is_present(col(raw)) & col(_RAW_TO_PARSED_COLUMN[raw]).isNull()


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``exclusion_ids`` and ``extra_ids`` and a presence flag for each list.

    The flags use the raw text rather than the ids, so free text like 'no leek' counts as a change.
    """
    return lines.withColumns(
        {
            "exclusion_ids": parse_ids(col("exclusions")),
            "extra_ids": parse_ids(col("extras")),
            "has_exclusions": is_present(col("exclusions")),
            "has_extras": is_present(col("extras")),
        }
    )


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add the parsed measures, which are null where the raw text is missing or unparseable.

    ``duration_min`` uses the standard reports' two-digit parsing; ``full_duration_min`` is the full
    value. ``has_unreadable`` flags rows where a value is present but fails to parse.
    """
    return with_columns_once(
        deliveries,
        pickup_ts=parse_timestamp(col("pickup_time")),
        distance_km=parse_km(col("distance")),
        duration_min=parse_minutes(col("duration"), two_digits=True),
        full_duration_min=parse_minutes(col("duration")),
    ).withColumn(
        "has_unreadable", reduce(or_, map(_is_unparseable, _RAW_TO_PARSED_COLUMN))
    )


def unparseable_deliveries(cleaned: DataFrame) -> DataFrame:
    """Return cleaned rows that need manual review, listing the columns that failed to parse."""
    failed_columns = array(
        *(when(_is_unparseable(raw), raw) for raw in _RAW_TO_PARSED_COLUMN)
    )
    return cleaned.where("has_unreadable").withColumn(
        "unreadable_columns", array_compact(failed_columns)
    )


def parse_valid_trips(deliveries: DataFrame, *measures: str) -> DataFrame:
    """Parse the requested measures and drop delivery records where any of them is null.

    Supports ``pickup_ts``, ``distance_km``, ``metres`` and ``minutes`` (the full duration).
    """
    parse_exprs = {
        "pickup_ts": parse_timestamp(col("pickup_time")),
        "distance_km": parse_km(col("distance")),
        "metres": parse_metres(col("distance")),
        "minutes": parse_minutes(col("duration")),
    }
    parsed = with_columns_once(
        deliveries, **{name: parse_exprs[name] for name in measures}
    )
    return parsed.dropna(subset=list(measures))


def recipe_items(recipes: DataFrame) -> DataFrame:
    """Explode recipes into one row per pizza and topping id, preserving duplicates."""
    return recipes.select(
        "pizza_id", explode(parse_ids(col("toppings"))).alias("topping_id")
    )


def numbered_order_lines(lines: DataFrame) -> DataFrame:
    """Add a consecutive ``row_id``, sorted by order, customer and pizza with nulls last.

    The remaining columns break ties, so only identical lines can swap ids between runs.
    """
    sort_columns = (
        "order_id",
        "customer_id",
        "pizza_id",
        "order_time",
        "exclusions",
        "extras",
    )
    return with_row_numbers(
        lines, [asc_nulls_last(name) for name in sort_columns], "row_id"
    )

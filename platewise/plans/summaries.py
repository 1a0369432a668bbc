"""Pre-aggregated order lines that let several reports share a single scan.

Each summary is materialized in the shared scratch directory. ``enriched_lines`` are order lines
joined with ``parsed_deliveries``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, hour, weekday, when

from platewise.delivery.runners import with_wait_totals
from platewise.functions.text import is_present
from platewise.orders.lines import preaggregate_lines, get_delivery_column
from platewise.orders.volume import change_counts, is_changed
from platewise.sources.scratch import materialize

_TOPPING_LIST_COLUMNS = ("exclusions", "extras")


def summarize_by_hour_and_toppings(lines: DataFrame) -> list[DataFrame]:
    """Count order lines separately by hour of the week, by exclusions and by extras.

    Each hour of the week is represented by its earliest ``order_time``.
    """
    hour_df = lines.withColumns(
        {"weekday": weekday("order_time"), "hour": hour("order_time")}
    )
    grouping_sets = [["weekday", "hour"], ["exclusions"], ["extras"]]
    return preaggregate_lines(hour_df, grouping_sets, order_time=F.min("order_time"))


def summarize_by_pizza_and_runner(enriched_lines: DataFrame) -> list[DataFrame]:
    """Count order lines by pizza and by runner, each also grouped by the delivery status flags.

    Exclusions and extras are reduced to markers that show whether a value is present.
    """
    markers = {
        name: when(is_present(col(name)), "typed") for name in _TOPPING_LIST_COLUMNS
    }
    delivery_flags = ("_has_pickup_time", "_has_duration")
    return preaggregate_lines(
        with_wait_totals(enriched_lines, None).withColumns(markers),
        [
            ["pizza_id", *_TOPPING_LIST_COLUMNS, *delivery_flags],
            ["runner_id", *delivery_flags],
        ],
        _waited=F.sum("_waited"),
        _timed=F.sum("_timed"),
    )


def summarize_by_customer(enriched_lines: DataFrame) -> DataFrame:
    """Aggregate change counts for delivered pizzas and distance totals per customer."""
    metres = get_delivery_column(enriched_lines, "metres")
    return materialize(
        enriched_lines.groupBy("customer_id").agg(
            *change_counts(
                when(get_delivery_column(enriched_lines, "has_duration"), is_changed())
            ),
            bool_or(get_delivery_column(enriched_lines, "has_distance")).alias(
                "_has_distance"
            ),
            F.sum(metres).alias("_metres"),
            count(metres).alias("_measured"),
        )
    )

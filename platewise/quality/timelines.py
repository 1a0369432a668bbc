"""Checks for parseable but logically invalid delivery records that distort wait times and speeds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from platewise.functions.text import parse_km, parse_minutes, parse_timestamp
from platewise.functions.times import second_index
from platewise.operators.intervals import overlapping_spans
from platewise.orders.lines import join_deliveries, order_summaries
from platewise.sources.scratch import materialize


def delivery_timeline_audit(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery record and ``issue``, ignoring missing or unparseable values.

    'early_pickup' is a pickup before the order's earliest line. 'empty_trip' is a non-positive
    distance or a zero duration. 'overlap' is a trip that overlaps another by the same runner.
    """
    # Materialize to parse only once; the three checks scan this narrow projection several times.
    parsed = materialize(
        deliveries.select(
            "order_id",
            "runner_id",
            parse_timestamp(col("pickup_time")).alias("pickup_ts"),
            parse_km(col("distance")).alias("km"),
            parse_minutes(col("duration")).alias("minutes"),
        )
    )
    minutes = col("minutes")
    start = second_index(col("pickup_ts"))
    trips = parsed.where(col("pickup_ts").isNotNull() & (minutes > 0))
    trip_spans = trips.withColumns({"start": start, "end": start + 60 * minutes})
    order_deliveries = join_deliveries(order_summaries(lines), parsed)
    issues = {
        "early_pickup": order_deliveries.where(col("pickup_ts") < col("order_time")),
        "empty_trip": parsed.where((col("km") <= 0) | (minutes == 0)),
        "overlap": overlapping_spans(trip_spans, "runner_id", "start", "end"),
    }
    labelled = (
        df.select("order_id", lit(issue).alias("issue"), "runner_id")
        for issue, df in issues.items()
    )
    return reduce(DataFrame.unionByName, labelled)

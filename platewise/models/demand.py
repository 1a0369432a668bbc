"""Daily demand forecasting for each pizza."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    posexplode,
)

from platewise.functions.literals import literal_array
from platewise.functions.times import as_date
from platewise.sources.scratch import materialize

# Age at which a day's weight decays to 1/16 of today's. The weights never reach zero.
_TREND_MEMORY_DAYS = 730
_SHARE_MEMORY_DAYS = 365

# Ridge penalty: halves the trend with three months of history, and barely shrinks it with a year.
_TREND_PENALTY = 0.5


def _recency_weight(age_days, decay_days: int):
    """Return the time-decay weight for ``age_days``, which may be a number, array or column."""
    return (1 + age_days / decay_days) ** -4


def _forecast_totals(daily_totals: dict[int, int], horizon_days: int) -> list[float]:
    """Forecast daily totals with a linear trend and multiplicative weekly seasonality.

    ``daily_totals`` is keyed by day offset, where -1 is the last day of history. A single weighted
    least-squares fit covers all days since the first sale. Trend and seasonality are regularised,
    so a short history gives a nearly flat forecast.
    """
    if not daily_totals:
        return [0.0] * horizon_days
    days = np.arange(min(daily_totals), 0)
    sales = np.zeros(len(days))
    sales[list(daily_totals)] = list(daily_totals.values())
    weights = _recency_weight(-days, _TREND_MEMORY_DAYS)

    # Smooth each weekday factor with one pseudo-observation of average sales.
    relative_sales = weights * sales / np.average(sales, weights=weights)
    factors = (np.bincount(days % 7, relative_sales, 7) + 1) / (
        np.bincount(days % 7, weights, 7) + 1
    )

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        return factors[offsets % 7] * np.stack([np.ones(len(offsets)), offsets / 365])

    design_matrix = build_design_matrix(days)
    normal_matrix = design_matrix * weights @ design_matrix.T + np.diag(
        [0, _TREND_PENALTY]
    )
    coefficients = np.linalg.solve(normal_matrix, design_matrix * weights @ sales)
    return (
        (coefficients @ build_design_matrix(np.arange(horizon_days)))
        .clip(min=0)
        .tolist()
    )


def pizza_demand_forecast(
    lines: DataFrame,
    pizza_names: DataFrame,
    start_date: date | str = "2021-06-01",
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily demand for each pizza from ``start_date`` on.

    Individual pizzas are too noisy to estimate trend or weekly seasonality, so both are fitted to
    the total of all pizzas, which is one value per day of history. The forecast is then allocated
    top-down by each pizza's share. The fit uses all history, weighted by recency, and no data on or
    after ``start_date``.
    """
    day = col("day")
    end_ts = date_add(as_date(start_date), horizon_days).cast("timestamp_ntz")
    demand = materialize(
        lines.where(col("order_time") < end_ts)
        .groupBy("pizza_id", datediff("order_time", as_date(start_date)).alias("day"))
        .count()
        .join(pizza_names, "pizza_id", "left_semi")
    )
    history = demand.where(day < 0)
    totals = _forecast_totals(
        dict(history.groupBy("day").sum("count").collect()), horizon_days
    )

    # Integer-valued weights keep the sums exact regardless of row order.
    day_weight = ceil(1e15 * _recency_weight(-day, _SHARE_MEMORY_DAYS)).cast(
        "decimal(16, 0)"
    )
    weights = history.groupBy("pizza_id").agg(
        F.sum(col("count") * day_weight).alias("weight")
    )
    share = col("weight").cast("double") / weights.agg(F.sum("weight")).scalar()
    exploded_totals = posexplode(literal_array(totals, "double"))
    return (
        pizza_names.join(weights, "pizza_id", "left")
        .select("pizza_id", share.alias("share"), exploded_totals.alias("day", "total"))
        .join(demand, ["pizza_id", "day"], "left")
        .select(
            "pizza_id",
            date_add(as_date(start_date), day).alias("forecast_date"),
            coalesce("count", lit(0)).alias("actual_pizzas"),
            coalesce(col("share") * col("total"), lit(0.0)).alias("forecast_pizzas"),
        )
    )

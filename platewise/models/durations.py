"""Delivery duration prediction from features available at pickup.

The target is log minutes, so rush hours and a runner's pace are multiplicative effects on the
distance-based duration, and outliers such as ten-hour trips have little influence. A small
regression gives the baseline for all runners. Each runner's pace is stored in a lookup table, so
the model scales to any fleet size, and new or unknown runners fall back to the baseline.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
)

from platewise.functions.times import as_date
from platewise.models.linear import clamp, fit_linear_score
from platewise.operators.joins import lookup_join
from platewise.quality.cleaning import parse_valid_trips
from platewise.sources.scratch import materialize

# Knots of the piecewise linear fit of log minutes on log distance.
_LOG_KM_KNOTS = (0.0, 1.0, 1.5, 2.0, 3.0)

# Pseudo-count of trips that shrinks each runner's pace towards the baseline.
_PRIOR_TRIPS = 3


@dataclass(frozen=True)
class DurationLimits:
    """Clamping bounds that limit the effect of data entry errors on fitting and prediction.

    No trips are dropped. Distances are capped at ``max_km`` and predictions at ``max_minutes``.
    When estimating a runner's pace, a trip counts as at most ``max_pace`` times slower or faster
    than the baseline. The time trend applies within ``trend_months`` of the training cutoff, and is
    flat outside that range.
    """

    max_km: float = 500.0
    max_minutes: float = 7 * 24 * 60
    max_pace: float = 2.0
    trend_months: tuple[float, float] = (-60.0, 2.0)


@dataclass(frozen=True)
class DurationModel:
    """A fitted model: baseline log minutes (``shared``) and a ``pace`` offset per runner."""

    trained_before: date | str
    shared: Column
    paces: DataFrame
    limits: DurationLimits

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` to rows with ``runner_id``, ``pickup_ts``, ``distance_km``."""
        features_df = _with_features(trips, self.trained_before, self.limits)
        max_log_minutes = math.log(self.limits.max_minutes)
        log_minutes = clamp(
            self.shared + coalesce("pace", lit(0.0)), 0.0, max_log_minutes
        )
        return lookup_join(features_df, self.paces, "runner_id", "left").select(
            *trips.columns, exp(log_minutes).alias("predicted_minutes")
        )


def fit_duration_model(
    deliveries: DataFrame,
    train_before: date | str,
    limits: DurationLimits = DurationLimits(),
) -> DurationModel:
    """Fit the model on valid trips picked up before ``train_before``."""
    train_deliveries = deliveries.where(_picked_up_before(train_before))
    trips = _with_features(_measured_trips(train_deliveries), train_before, limits)

    # Pre-aggregate to one weighted training row per distance bin, hour and month.
    binned_trips = trips.groupBy(ceil(col("log_km") * 4), "hour", "month").agg(
        count("*").alias("trips"),
        avg("log_km").alias("log_km"),
        avg(log("minutes")).alias("log_minutes"),
    )
    features = [
        col("log_km") == 0,
        *(greatest(col("log_km") - knot, lit(0.0)) for knot in _LOG_KM_KNOTS),
        col("month"),
    ]
    baseline = fit_linear_score(
        binned_trips,
        features,
        col("log_minutes"),
        "gaussian",
        weight=col("trips"),
        category=(col("hour"), 24),
    )

    max_residual = math.log(limits.max_pace)
    residual = clamp(log("minutes") - baseline, -max_residual, max_residual)
    pace = F.sum(residual) / (count("*") + _PRIOR_TRIPS)
    paces = trips.groupBy("runner_id").agg(pace.alias("pace"))
    return DurationModel(train_before, baseline, materialize(paces), limits)


def delivery_duration_model(
    deliveries: DataFrame,
    train_before: date | str = "2021-04-01",
    limits: DurationLimits = DurationLimits(),
) -> DataFrame:
    """Train on trips before ``train_before``; return actual and predicted minutes for the rest.

    Trips with unparseable values or a non-positive duration are excluded from training and scoring.
    """
    holdout_trips = _measured_trips(deliveries.where(~_picked_up_before(train_before)))
    return (
        fit_duration_model(deliveries, train_before, limits)
        .predict(holdout_trips)
        .select("order_id", col("minutes").alias("actual_minutes"), "predicted_minutes")
    )


def _picked_up_before(cutoff: date | str) -> Column:
    # Valid timestamp strings sort chronologically; comparing them allows Parquet predicate pushdown.
    return col("pickup_time") < str(cutoff)


def _measured_trips(deliveries: DataFrame) -> DataFrame:
    trips = parse_valid_trips(deliveries, "pickup_ts", "distance_km", "minutes")
    return trips.where(col("minutes") > 0)


def _with_features(
    trips: DataFrame, cutoff: date | str, limits: DurationLimits
) -> DataFrame:
    month_offset = datediff("pickup_ts", as_date(cutoff)) / 30
    return trips.withColumns(
        {
            "log_km": log1p(clamp(col("distance_km"), 0.0, limits.max_km)),
            "hour": hour("pickup_ts"),
            "month": floor(clamp(month_offset, *limits.trend_months)),
        }
    )

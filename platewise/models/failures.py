"""Pickup failure prediction for assigned orders.

A small logistic regression estimates baseline odds from the time of day, the order size and whether
a runner is assigned. The odds are multiplied by that runner's ratio of actual to expected failures.
The ratios are stored in a lookup table, so the model scales to any fleet size, and new runners
default to a ratio of 1.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    least,
    lit,
    log,
)

from platewise.functions.text import is_recorded
from platewise.functions.times import as_date
from platewise.models.linear import fit_linear_score, probability
from platewise.operators.joins import lookup_join
from platewise.orders.lines import join_deliveries, order_summaries
from platewise.sources.scratch import materialize

_HOURS_PER_PERIOD = 2

# Pseudo-count added to actual and expected failures to shrink each runner's ratio towards 1.
_PRIOR_FAILURES = 3


@dataclass(frozen=True)
class FailureModel:
    """A fitted model: baseline log odds (``shared``) and a ``log_ratio`` offset per runner."""

    shared: Column
    runners: DataFrame
    large_order: int

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``failure_probability``; needs ``runner_id``, ``order_time`` and ``pizza_count``."""
        log_odds = self.shared + coalesce("log_ratio", lit(0.0))
        features_df = _with_features(orders, self.large_order)
        return lookup_join(features_df, self.runners, "runner_id", "left").select(
            *orders.columns, probability(log_odds).alias("failure_probability")
        )


def assigned_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return orders that have an order time and a delivery record.

    ``failed`` is true if no pickup is recorded.
    """
    failed = ~is_recorded(col("pickup_time"))
    return (
        order_summaries(lines)
        .where(col("order_time").isNotNull())
        .transform(join_deliveries, deliveries)
        .select(
            "order_id", "runner_id", "order_time", "pizza_count", failed.alias("failed")
        )
    )


def fit_failure_model(orders: DataFrame, max_order_size: int = 10) -> FailureModel:
    """Fit the model on all the given rows, which come from ``assigned_orders``.

    Order size is capped at ``max_order_size`` pizzas in both training and scoring, so that a few
    very large orders do not dominate the fit.
    """
    features_df = _with_features(orders, max_order_size)
    binned_orders = features_df.groupBy("period", "size", "unassigned").agg(
        count("*").alias("orders"), avg(col("failed").cast("int")).alias("failure_rate")
    )
    baseline = fit_linear_score(
        binned_orders,
        [col("size"), col("unassigned")],
        col("failure_rate"),
        "binomial",
        weight=col("orders"),
        category=(col("period"), 24 // _HOURS_PER_PERIOD),
    )

    actual = count_if("failed")
    expected = F.sum(probability(baseline))
    ratio = (actual + _PRIOR_FAILURES) / (expected + _PRIOR_FAILURES)
    runner_ratios = features_df.groupBy("runner_id").agg(log(ratio).alias("log_ratio"))
    return FailureModel(baseline, materialize(runner_ratios), max_order_size)


def failed_pickup_model(
    lines: DataFrame,
    deliveries: DataFrame,
    train_before: date | str = "2021-04-01",
    max_order_size: int = 10,
) -> DataFrame:
    """Train on orders before ``train_before``; return outcomes and predictions for the rest."""
    orders = materialize(assigned_orders(lines, deliveries))
    is_train = col("order_time") < as_date(train_before).cast("timestamp_ntz")
    return (
        fit_failure_model(orders.where(is_train), max_order_size)
        .predict(orders.where(~is_train))
        .select("order_id", "failed", "failure_probability")
    )


def _with_features(orders: DataFrame, max_order_size: int) -> DataFrame:
    return orders.withColumns(
        {
            "period": (hour("order_time") / _HOURS_PER_PERIOD).cast("int"),
            "size": least("pizza_count", lit(max_order_size)),
            "unassigned": col("runner_id").isNull(),
        }
    )

"""Churn prediction for restaurant customers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    sqrt,
    when,
)

from platewise.functions.times import as_date
from platewise.models.linear import fit_linear_score, probability
from platewise.sources.scratch import materialize

_RECENT_DAYS = (30, 90, 180)

# Visits during and just after a new member's promotion week poorly predict long-term behaviour.
_WELCOME_DAYS = 9


def _build_snapshots(
    purchases: DataFrame,
    members: DataFrame,
    as_of: date | str,
    horizon_days: int,
    max_age: int,
) -> DataFrame:
    """Build point-in-time customer snapshots, one per horizon.

    ``age`` is the number of horizons before ``as_of``, from 0 to ``max_age``. Only the ``churned``
    label uses data on or after the snapshot date, and it looks ahead at most one horizon.
    """
    cutoff = date_sub(as_date(as_of), col("age") * horizon_days)
    days_ago = datediff(cutoff, "order_date")
    prior_days_ago = when(days_ago > 0, days_ago)
    member_days = greatest(datediff(cutoff, "join_date"), lit(0))
    in_promotion = datediff("order_date", "join_date").between(0, _WELCOME_DAYS - 1)
    return (
        purchases.dropna(subset=["customer_id", "order_date"])
        .select("customer_id", "order_date")
        .distinct()
        .join(members, "customer_id", "left")
        .withColumn("age", explode(sequence(lit(0), lit(max_age))))
        .groupBy("customer_id", "join_date", "age")
        .agg(
            count(prior_days_ago).alias("visits"),
            count(when(in_promotion, prior_days_ago)).alias("promotion_visits"),
            F.min(prior_days_ago).alias("idle_days"),
            F.max(prior_days_ago).alias("tenure_days"),
            *(
                count_if(prior_days_ago <= days).alias(f"visits_{days}")
                for days in _RECENT_DAYS
            ),
            (count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
        )
        .where(col("visits") > 0)
        .withColumn("member_days", member_days)
        .drop("join_date")
    )


def _features() -> list[Column]:
    count_cols = [
        "visits",
        "promotion_visits",
        "idle_days",
        "tenure_days",
        "member_days",
    ]
    count_cols += [f"visits_{days}" for days in _RECENT_DAYS]
    non_promo_visits = col("visits") - col("promotion_visits")
    missed_visits = col("idle_days") * non_promo_visits / (col("tenure_days") + 30)
    return [
        *map(log1p, count_cols),
        log1p(non_promo_visits),
        log1p(missed_visits),
        sqrt("idle_days"),
        col("member_days") > 0,
    ]


def customer_churn_model(
    purchases: DataFrame,
    members: DataFrame,
    as_of: date | str = "2021-04-01",
    horizon_days: int = 90,
    training_snapshots: int = 2,
) -> DataFrame:
    """Predict each existing customer's probability of no purchase in the horizon from ``as_of``.

    A logistic regression on recency, frequency and membership is trained on snapshots taken whole
    horizons earlier, so its labels also precede ``as_of``. ``churned`` is the actual outcome and
    never leaks into ``churn_probability``.
    """
    snapshots = materialize(
        _build_snapshots(purchases, members, as_of, horizon_days, training_snapshots)
    )
    train_df = snapshots.where(col("age") > 0)
    log_odds = fit_linear_score(train_df, _features(), col("churned"), "binomial")
    return snapshots.where(col("age") == 0).select(
        "customer_id", "churned", probability(log_odds).alias("churn_probability")
    )

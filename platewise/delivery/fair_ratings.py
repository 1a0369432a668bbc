"""Runner ratings adjusted for customer bias and sample size.

A rating is modelled as the global mean plus a customer effect plus a runner effect. Each iteration
re-estimates all customer effects, then all runner effects. It uses one row per customer-runner
pair, with the rating count (``ratings``) and the sum of deviations from the mean (``surplus``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from platewise.delivery.ratings import rated_orders
from platewise.operators.joins import join_with_salts, salt_counts
from platewise.sources.scratch import materialize


def adjusted_runner_ratings(
    submissions: DataFrame, deliveries: DataFrame, damping: int = 5, sweeps: int = 10
) -> DataFrame:
    """Return each runner's rating count, raw mean and adjusted rating (global mean plus effect).

    Effects are regularized with ``damping`` pseudo-ratings at the mean, which shrinks small-sample
    estimates towards zero. Ratings with a null customer or runner are excluded.
    """
    pairs = materialize(
        rated_orders(submissions, deliveries)
        .dropna(subset=["customer_id", "runner_id"])
        .groupBy("customer_id", "runner_id")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("stars"))
    )
    avg_rating = F.sum("stars") / F.sum("ratings")
    global_mean = lit(pairs.agg(avg_rating).first()[0]).cast("double")
    centred = pairs.withColumn(
        "surplus", col("stars") - col("ratings") * global_mean
    ).drop("stars")
    return (
        pairs.groupBy("runner_id")
        .agg(F.sum("ratings").alias("rating_count"), avg_rating.alias("avg_rating"))
        .join(_estimate_runner_effects(centred, damping, sweeps), "runner_id")
        .withColumn("adjusted_rating", global_mean + col("effect"))
        .drop("effect")
    )


def _estimate_runner_effects(pairs: DataFrame, damping: int, sweeps: int) -> DataFrame:
    """Alternately estimate customer and runner effects. Skewed join keys are detected only once."""
    salts = {key: salt_counts(pairs, [key]) for key in ("customer_id", "runner_id")}
    residual_sum = F.sum(col("surplus") - col("ratings") * col("effect"))

    def estimate_effects(
        group_key: str, join_key: str, other_effects: DataFrame
    ) -> DataFrame:
        joined = join_with_salts(pairs, other_effects, [join_key], salts[join_key])
        effect = residual_sum / (F.sum("ratings") + damping)
        return joined.groupBy(group_key).agg(effect.alias("effect"))

    runner_effects = pairs.select("runner_id", lit(0.0).alias("effect")).distinct()
    for _ in range(sweeps):
        customer_effects = estimate_effects("customer_id", "runner_id", runner_effects)
        runner_effects = materialize(
            estimate_effects("runner_id", "customer_id", customer_effects)
        )
    return runner_effects

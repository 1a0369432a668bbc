"""Estimate the incremental spend caused by joining the loyalty programme.

Members differ from non-members before they join, and many sign up during a visit. Both would bias
a naive comparison, so this model uses matched difference-in-differences:

* Each customer is assigned an index day. For members it is the join date. Non-members serve as
  controls twice: on one of their visit dates and on any date in the period, both sampled by hash.
* Members are compared only with controls in the same stratum, defined by the index day's month,
  whether it was a visit day, and bucketed pre-period visit count, spend and recency.
* The outcome is post-period spend minus pre-period spend. Both periods exclude the index day, and
  eligibility does not depend on activity after it.

Customers with no pre-period purchases cannot be matched, and those with an incomplete post-period
have no outcome yet; the estimate excludes both. It assumes that a member's join date is no more
predictive of future behaviour than a control's sampled date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log,
    min_by,
    pmod,
    sqrt,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from platewise.functions.times import month_start
from platewise.loyalty.customers import identified_purchases
from platewise.sources.scratch import materialize

_STRATIFICATION_COLUMNS = (
    "cohort_month",
    "on_visit",
    "visit_band",
    "spend_band",
    "idle_band",
)


def _build_treatment_control_rows(
    visits: DataFrame, members: DataFrame, window_days: int
) -> DataFrame:
    """Return one row per customer and index day, with ``member`` as the treatment indicator."""
    date_range = visits.agg(F.min("order_date"), F.max("order_date")).first()
    first_day, last_day = (lit(day).cast("date") for day in date_range)

    # Each customer has at most one row per day, so the date range bounds the window partition size.
    visit_hash = xxhash64(lit("visit"), "customer_id", "order_date")
    sampled_visit = min_by("order_date", visit_hash).over(
        Window.partitionBy("customer_id")
    )
    offset = pmod(
        xxhash64(lit("day"), "customer_id"), datediff(last_day, first_day) + 1
    )
    sampled_days = array_distinct(
        array("drawn_visit", date_add(first_day, offset.cast("int")))
    )
    # Members without a join date get a null index day, which excludes them from both groups.
    index_days = when(col("member"), array("join_date")).otherwise(sampled_days)

    relative_day = datediff("order_date", "index_day")
    is_pre = relative_day.between(-window_days, -1)
    is_post = relative_day.between(1, window_days)

    def sum_spend(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("spend"))), lit(0))

    def to_log_bucket(value: Column, base: int) -> Column:
        return floor(log(float(base), greatest(value, lit(0)) + 0.5))

    return (
        visits.join(members.withColumn("member", lit(True)), "customer_id", "left")
        .fillna(False, "member")
        .withColumn("drawn_visit", sampled_visit)
        .withColumn("index_day", explode(index_days))
        .where(datediff(last_day, "index_day") >= window_days)
        .groupBy("customer_id", "index_day", "member")
        .agg(
            bool_or(relative_day == 0).alias("on_visit"),
            to_log_bucket(count_if(is_pre), 2).alias("visit_band"),
            to_log_bucket(sum_spend(is_pre), 3).alias("spend_band"),
            floor(F.min(when(is_pre, -relative_day)) * 3 / (window_days + 1)).alias(
                "idle_band"
            ),
            (sum_spend(is_post) - sum_spend(is_pre)).cast("double").alias("change"),
        )
        .where(col("idle_band").isNotNull())
        .withColumn("cohort_month", month_start(col("index_day")))
    )


def membership_uplift_model(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, window_days: int = 90
) -> DataFrame:
    """Estimate dollar uplift per member over ``window_days`` after joining, by cohort and overall.

    The overall row has a null ``cohort_month``. ``members`` counts eligible members, and
    ``matched_members`` counts those with a control; only the latter contribute to the estimate.
    ``uplift`` is ``member_change`` minus ``control_change``. ``standard_error`` treats strata as
    independent, although a control may appear in two.
    """
    visits = materialize(
        identified_purchases(purchases, menu)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("price").alias("spend"))
    )
    is_member = col("member")
    change = col("change")
    strata = (
        _build_treatment_control_rows(visits, members, window_days)
        .groupBy(*_STRATIFICATION_COLUMNS)
        .agg(
            count_if(is_member).alias("joiners"),
            count_if(~is_member).alias("others"),
            avg(when(is_member, change)).alias("joiner_change"),
            avg(when(~is_member, change)).alias("other_change"),
            coalesce(var_samp(when(is_member, change)), var_samp(change)).alias(
                "joiner_var"
            ),
            coalesce(var_samp(when(~is_member, change)), var_samp(change)).alias(
                "other_var"
            ),
        )
        .where(col("joiners") > 0)
    )

    weight = when(col("others") > 0, col("joiners"))
    variance = col("joiner_var") / col("joiners") + try_divide("other_var", "others")
    member_change = F.sum(weight * col("joiner_change")) / F.sum(weight)
    control_change = F.sum(weight * col("other_change")) / F.sum(weight)
    return strata.rollup("cohort_month").agg(
        F.sum("joiners").alias("members"),
        coalesce(F.sum(weight), lit(0)).alias("matched_members"),
        F.sum("others").alias("controls"),
        member_change.alias("member_change"),
        control_change.alias("control_change"),
        (member_change - control_change).alias("uplift"),
        (sqrt(F.sum(variance * weight * weight)) / F.sum(weight)).alias(
            "standard_error"
        ),
    )

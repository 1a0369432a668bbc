"""Purchase reports relative to each customer's loyalty programme join date.

``members`` grows with the business, and purchases may be heavily skewed towards one account. Where
possible, purchases are therefore pre-aggregated to visits (one row per customer and date) before
the join with ``members``, which limits even a hot key to one row per calendar day. Elsewhere the
join distributes that key's rows across partitions.

Reports that accept ``members=None`` can share one such join. In that case, pass the result of
``with_join_dates`` as the purchases, or that of ``with_visit_attributes`` for item-level reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    rank,
    row_number,
    unix_date,
    when,
)

from platewise.functions.times import month_index, month_start
from platewise.loyalty.visits import visit_totals
from platewise.operators.joins import as_of_join, lookup_join

_LEDGER_COLUMNS = ("customer_id", "order_date", "product_name")
_NULL_DAY_SENTINEL = 2**31 - 1


def _is_member() -> Column:
    """Return true on or after the join date, or if only the order date is null."""
    return col("join_date") <= coalesce("order_date", "join_date")


def _member_flag(is_member: Column) -> Column:
    return when(is_member, "Y").otherwise("N").alias("member")


def _day_key() -> Column:
    """Return a non-null day number for use as both the sort key and the join key."""
    return coalesce(unix_date("order_date"), lit(_NULL_DAY_SENTINEL))


def _cumulative(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("customer_id").orderBy("day"))


def _visit_rank(item_count: Column) -> Column:
    """Return the rank shared by a visit's items when its customer's items are ordered by date."""
    return _cumulative(F.sum(item_count)) - item_count + 1


def with_join_dates(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Add each customer's ``join_date`` to the result of ``visit_totals``; null for non-members.

    Duplicate records in ``members`` fan out to one row per visit and record. ``_listing`` numbers
    those rows by join date, and is null for customers who are not in ``members``.
    """
    join_date_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_last("join_date")
    )
    numbered_members = members.withColumn(
        "_listing", row_number().over(join_date_window)
    )
    return visits.join(numbered_members, "customer_id", "left")


def is_first_member_record() -> Column:
    """Return a predicate that deduplicates ``with_join_dates`` output to one row per visit."""
    return coalesce("_listing", lit(1)) == 1


def with_visit_attributes(purchases: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``join_date``, the ledger ``ranking`` and a ``_first_day`` flag to each purchase.

    ``visits`` must come from ``with_join_dates``. A purchase repeats for each matching visit row.
    """
    day = col("day")
    is_first_day = (
        (day == _cumulative(F.min(day)))
        & (day != _NULL_DAY_SENTINEL)
        & is_first_member_record()
    )
    visit_attrs = (
        visits.withColumns(
            {"day": _day_key(), "ranked": when(_is_member(), col("_items"))}
        )
        .withColumns(
            {"ranking": _visit_rank(col("ranked")), "_first_day": is_first_day}
        )
        .where(col("_listing").isNotNull() | col("_first_day"))
        .select("customer_id", "day", "join_date", "_listing", "ranking", "_first_day")
    )
    keyed = purchases.withColumn("day", _day_key())
    # Force a sort-merge join: visits are unbounded, so unsafe to broadcast even if they compress well.
    return lookup_join(
        keyed, visit_attrs.hint("merge"), ["customer_id", "day"], "left"
    ).drop("day")


def _nearest_purchase(
    purchases: DataFrame, menu: DataFrame, members: DataFrame | None, direction: str
) -> DataFrame:
    # A visit with no menu items can still be the as-of match; the menu join then drops it.
    visits = visit_totals(purchases, menu)
    return (
        as_of_join(visits, members, "customer_id", "order_date", "join_date", direction)
        .join(menu, "product_id")
        .select(*_LEDGER_COLUMNS)
        .orderBy("customer_id")
    )


def first_member_purchase(
    purchases: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Return the menu item with the lowest id from each member's first visit on or after joining."""
    return _nearest_purchase(purchases, menu, members, "on_or_after")


def last_premember_purchase(
    purchases: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Return the menu item with the lowest id from each member's last visit before joining."""
    return _nearest_purchase(purchases, menu, members, "before")


def premember_totals(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame | None,
    detailed: bool = False,
) -> DataFrame:
    """Return pre-membership item count and spend for members with menu purchases before joining.

    By default the report omits the customer id and counts distinct product names. With ``detailed``
    it includes the id and counts every item.
    """
    item_count = count("*") if detailed else count_distinct("product_name")
    if members is not None:
        purchases = lookup_join(purchases, members, "customer_id")
    totals = (
        purchases.where(col("order_date") < col("join_date"))
        .join(menu, "product_id")
        .groupBy("customer_id")
        .agg(
            item_count.alias("total_items"),
            F.sum("price").cast("double").alias("amount_spent"),
        )
    )
    return totals if detailed else totals.drop("customer_id")


def membership_before_after(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return item count and spend before and since joining, for every member with a join date."""
    visits = (
        purchases.join(menu, "product_id")
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("items"), F.sum("price").alias("spent"))
    )
    is_before_joining = col("order_date") < col("join_date")

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    return (
        members.dropna(subset=["join_date"])
        .join(visits, "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(
            sum_if("items", is_before_joining).alias("items_before"),
            sum_if("spent", is_before_joining).cast("double").alias("spent_before"),
            sum_if("items", ~is_before_joining).alias("items_since"),
            sum_if("spent", ~is_before_joining).cast("double").alias("spent_since"),
        )
    )


def membership_ledger(
    purchases: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Return every menu purchase, flagged 'Y' if its customer had joined by then, else 'N'."""
    if members is not None:
        purchases = lookup_join(purchases, members, "customer_id", "left")
    return purchases.join(menu, "product_id").select(
        *_LEDGER_COLUMNS, col("price").cast("double"), _member_flag(_is_member())
    )


def _ranked_purchases(
    purchases: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    if members is None:
        return purchases.where(col("ranking").isNotNull() | is_first_member_record())
    menu_purchases = purchases.join(menu, "product_id", "left_semi").withColumn(
        "day", _day_key()
    )
    member_visits = (
        menu_purchases.groupBy("customer_id", "order_date", "day")
        .count()
        .join(members, "customer_id")
        .where(_is_member())
        .select("customer_id", "day", _visit_rank(col("count")).alias("ranking"))
    )
    return lookup_join(menu_purchases, member_visits, ["customer_id", "day"], "left")


def ranked_ledger(
    purchases: DataFrame, menu: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Return the ledger with each customer's 'Y' rows ranked by date (1, 1, 3), null dates last.

    All purchases in a visit share a rank, so visits are ranked, weighted by item count, and joined
    back on customer and date. This avoids sorting all of a customer's purchases in a single task.
    """
    return (
        _ranked_purchases(purchases, menu, members)
        .join(menu, "product_id")
        .select(
            *_LEDGER_COLUMNS,
            col("price").cast("double"),
            _member_flag(col("ranking").isNotNull()),
            "ranking",
        )
    )


def member_cohort_retention(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Return the share of each monthly cohort that makes a purchase in each month since joining."""
    cohort_members = members.dropna(subset=["join_date"]).withColumn(
        "cohort_month", month_start(col("join_date"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    months_since = month_index(col("last_date")) - month_index(col("join_date"))
    return (
        purchases.groupBy("customer_id", month_start(col("order_date")))
        .agg(F.max("order_date").alias("last_date"))
        .join(cohort_members, "customer_id")
        .where(col("last_date") >= col("join_date"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_members"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_members",
            (col("active_members") / col("cohort_size")).alias("retention"),
        )
    )


def monthly_product_ranks(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Rank product names by items sold per month, separately for members and non-members.

    This shows whether the programme shifts demand towards certain products. Ties share a rank.
    """
    rank_window = Window.partitionBy("order_month", "member").orderBy(
        desc("item_count")
    )
    return (
        membership_ledger(purchases.dropna(subset=["order_date"]), menu, members)
        .groupBy(
            month_start(col("order_date")).alias("order_month"),
            "member",
            "product_name",
        )
        .agg(count("*").alias("item_count"))
        .withColumn("ranking", rank().over(rank_window).cast("bigint"))
    )

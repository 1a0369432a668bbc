"""Scalability tests: physical plans, skewed keys and dimensions too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, spark_partition_id

from platewise.delivery.runners import runner_scorecard
from platewise.operators import dimensions, joins
from platewise.operators.ranking import sort_with_balanced_partitions
from platewise.orders.offers import untried_pizzas
from platewise.registry import QUERIES, get_equivalent_sql
from platewise.sources.tables import Database, read_tables
from tests.sql_support import assert_matches_sql
from tests.support import assert_same_rows, collect_rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

FIXED_PARTITIONS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1]
    in ("loyalty", "orders", "delivery", "kitchen", "quality")
    and name != "adjusted_runner_ratings"
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, empty_dir, name
):
    with settings(spark, NO_BROADCAST):
        plan = physical_plan(QUERIES[name](spark, empty_dir))
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_orders_are_not_broadcast_even_below_threshold(spark, empty_dir, name):
    assert "BroadcastHashJoin [order_id" not in physical_plan(
        QUERIES[name](spark, empty_dir)
    )


@pytest.mark.parametrize(
    "name", ["order_item_labels", "order_change_tokens", "delivery_speed"]
)
def test_row_level_reports_do_not_shuffle(spark, small_dir, name):
    assert " Exchange " not in physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "exchanges"),
    [
        ("change_breakdown", 3),
        ("avg_customer_distance", 3),
        ("active_runners_by_week", 4),
        ("runner_deliveries", 3),
        ("avg_pickup_minutes", 3),
    ],
)
def test_order_lines_are_shuffled_once_for_delivery_join(
    spark, small_dir, name, exchanges
):
    plan = physical_plan(QUERIES[name](spark, small_dir))
    assert plan.count("Exchange hashpartitioning(order_id") == 2
    assert plan.count(" Exchange ") == exchanges


def test_largest_delivered_orders_reuses_materialized_join(spark, small_dir):
    assert "Join" not in physical_plan(
        QUERIES["largest_delivered_orders"](spark, small_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        points_plan = physical_plan(QUERIES["promo_points"](spark, small_dir))
        deliveries_plan = physical_plan(QUERIES["runner_deliveries"](spark, small_dir))
    assert "LessThanOrEqual(order_date,2021-01-31)" in points_plan
    assert "Not(EqualTo(duration,null))" in deliveries_plan
    assert "ReadSchema: struct<order_id:bigint>" in deliveries_plan


def test_tables_bucketed_by_order_are_joined_without_a_shuffle(spark, small_dir):
    table_names = ("customer_orders", "runner_orders")
    for name, df in zip(table_names, read_tables(spark, small_dir, *table_names)):
        df.write.bucketBy(4, "order_id").saveAsTable(name)
    tables = read_tables(spark, Database("spark_catalog", "default"), *table_names)
    with settings(spark, NO_BROADCAST):
        result_df = runner_scorecard(*tables)
        assert "hashpartitioning(order_id" not in physical_plan(result_df)
        assert_matches_sql(
            result_df, get_equivalent_sql(QUERIES["runner_scorecard"]), small_dir
        )


@pytest.fixture
def half_copies(spark):
    """Return a skewed DataFrame of 16,000 rows in 16 partitions; every other row has key 0."""
    return spark.range(16_000, numPartitions=16).selectExpr("id * (id % 2) AS key")


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_distributes_hot_key_and_matches_plain_join(
    spark, half_copies, how
):
    lookup_df = spark.range(8_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, FIXED_PARTITIONS):
        joined_df = joins.lookup_join(half_copies, lookup_df, "key", how)
        assert max_partition_rows(joined_df) < 3_000
        assert_same_rows(
            joined_df, collect_rows(half_copies.join(lookup_df, "key", how))
        )


def test_only_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SAMPLE_SHARE", 1.0)
    # Rows per key vs. the average partition: 1,000x for key 0, 2x for keys 1-1,500, else 0.25x.
    key = "CASE WHEN id < 200000 THEN 0 WHEN id < 800000 THEN 1 + id % 1500 ELSE -1 - id % 4000 END"
    df = spark.range(1_000_000).selectExpr(f"{key} AS key")
    with settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "5000"}):
        num_salts = joins.salt_counts(df, ["key"])
    assert_same_rows(
        df.distinct().groupBy(num_salts).count(), [(1, 4000), (256, 1500), (65536, 1)]
    )


def test_lookup_join_preserves_matches_when_key_types_differ(spark, half_copies):
    lookup_df = spark.range(1).selectExpr("int(id) AS key")
    with settings(spark, NO_BROADCAST):
        assert joins.lookup_join(half_copies, lookup_df, "key").count() == 8_000


def test_sort_balances_duplicate_keys_across_partitions(half_copies):
    sorted_df = sort_with_balanced_partitions(half_copies, [asc("key")])
    assert max_partition_rows(sorted_df) < 4_000
    assert collect_rows(sorted_df) == sorted(collect_rows(half_copies))


@pytest.mark.parametrize(
    "name",
    [
        "first_day_items",
        "membership_ledger",
        "ranked_ledger",
        "premember_totals",
        "delivered_by_product",
        "revenue_rollup",
        "daily_ingredient_usage",
        "untried_pizzas",
        "delivery_territories",
        "change_breakdown",
        "active_runners_by_week",
        "avg_customer_distance",
    ],
)
@pytest.mark.usefixtures("repeated_keys_are_hot")
def test_reports_with_salted_joins_match_sql(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    assert "_salt" in physical_plan(result_df)
    assert_matches_sql(result_df, get_equivalent_sql(QUERIES[name]), awkward_dir)


def test_untried_pizzas_matches_sql_with_multiple_pages(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "customer_orders", "pizza_names")
    sql = get_equivalent_sql(QUERIES["untried_pizzas"])
    assert_matches_sql(untried_pizzas(*tables, page_size=2), sql, awkward_dir)

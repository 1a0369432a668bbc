"""Test that reports do expensive work once per run, not per row, without changing the results.

The malformed ID lists and the invalid UTF-8 name are synthetic.
"""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.delivery import queries as delivery
from platewise.functions.times import minutes_between
from platewise.kitchen import lists
from platewise.operators import dimensions
from platewise.plans import reports
from platewise.registry import QUERIES, get_equivalent_sql
from tests.sql_support import assert_matches_sql
from tests.support import assert_same_rows, nulls_last, collect_rows, write_tables


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["ingredient_lists", "ingredient_lists_own_recipe"])
def test_ingredient_lists_avoid_higher_order_functions(spark, awkward_dir, name):
    assert "lambdafunction" not in optimized_plan(QUERIES[name](spark, awkward_dir))


def test_ingredient_lists_are_complete_and_sorted_when_batches_are_split(
    spark, monkeypatch, awkward_dir
):
    monkeypatch.setattr(lists, "_TEXT_BYTES_AT_ONCE", 1)
    result = QUERIES["ingredient_lists"](spark, awkward_dir)
    assert_matches_sql(
        result, get_equivalent_sql(QUERIES["ingredient_lists"]), awkward_dir
    )
    sort_keys = [row[:4] for row in collect_rows(result)]
    assert sort_keys == sorted(sort_keys, key=nulls_last)


def test_ingredient_lists_ignore_malformed_ids(spark, tmp_path):
    raw_changes = [
        ("1\n,\t1,+1,1.0,0x1,١,1 1," + "1".zfill(19), "9" * 19),
        (" 01 ,,", "2".zfill(18)),
        (None, ",".join(["3"] * 300)),
        ("2,1", "4"),
    ]
    tables = {
        "customer_orders": [
            (order, 1, 1, *texts, None) for order, texts in enumerate(raw_changes)
        ],
        "pizza_recipes": [(1, "1, 2, 4")],
        "pizza_toppings": [(1, "Leek"), (2, "Fig"), (3, "Egg"), (4, None)],
    }
    result = QUERIES["ingredient_lists"](spark, write_tables(tmp_path, tables))
    actual = collect_rows(result.select("order_id", "ingredient_list"))
    assert actual == [(0, "Fig, Leek"), (1, "2xFig"), (2, "300xEgg")]


@pytest.mark.parametrize("name", ["top_extra", "top_exclusion", "ingredient_usage"])
def test_duplicate_id_lists_are_aggregated_before_parsing(spark, awkward_dir, name):
    plan = optimized_plan(QUERIES[name](spark, awkward_dir))
    assert re.search(r"Aggregate \[[^\]]*(extras|exclusions)#\d+\]", plan)


def test_reports_using_shared_join_do_not_reparse_delivery_columns(
    spark, monkeypatch, tmp_path, awkward_dir
):
    plans, publish_table = [], reports.publish_table

    def publish_table_spy(df, output_dir, name):
        plans.append(optimized_plan(df))
        return publish_table(df, output_dir, name)

    monkeypatch.setattr(reports, "publish_table", publish_table_spy)
    avg_queries = (delivery.avg_pickup_minutes, delivery.avg_customer_distance)
    report_set = reports.ReportSet(reports.DELIVERY_REPORTS.tables, avg_queries)
    reports.publish_reports(spark, report_set, awkward_dir, str(tmp_path))
    assert len(plans) == 2
    assert not any("RLIKE" in plan for plan in plans)


@pytest.mark.parametrize("name", ["customer_product_mix", "favourite_products"])
def test_result_is_unchanged_when_names_exceed_inline_limit(
    spark, monkeypatch, awkward_dir, name
):
    monkeypatch.setattr(dimensions, "MAX_INLINE_ROWS", 1)
    result = QUERIES[name](spark, awkward_dir)
    assert_matches_sql(result, get_equivalent_sql(QUERIES[name]), awkward_dir)


def test_encode_names_preserves_equality_ordering_and_nulls(spark):
    rows = [(1, "tea"), (2, None), (3, "Tea"), (4, "tea")]
    encoded, decode = dimensions.encode_names(
        spark.createDataFrame(rows, "id long, name string")
    )
    assert_same_rows(encoded, [(1, 3), (2, None), (3, 2), (4, 3)])
    assert_same_rows(encoded.select("id", decode(col("name"))), rows)


def test_encode_names_round_trips_invalid_utf8(spark):
    invalid_utf8_df = spark.range(1).selectExpr("id", "string(X'41FF') AS name")
    encoded, decode = dimensions.encode_names(invalid_utf8_df)
    assert collect_rows(encoded.select(F.hex(decode(col("name"))))) == [("41FF",)]


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00", 1),
        ("1969-12-31 23:58:59.5", "1970-01-01 00:01:59.5", 3),
        ("2021-03-14 01:59:59", "2021-03-14 03:00:00", 61),
    ],
)
def test_minutes_between_across_unix_epoch_and_dst_transition(
    spark, start, end, minutes
):
    df = spark.createDataFrame([(start, end)], "start string, end string")
    minutes_col = minutes_between(
        *(col(name).cast("timestamp_ntz") for name in df.columns)
    )
    assert collect_rows(df.select(minutes_col)) == [(minutes,)]

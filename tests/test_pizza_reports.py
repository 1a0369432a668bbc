"""Tests for the pizza reports, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from platewise.kitchen import changes, lists
from platewise.orders import takings, volume
from platewise.registry import QUERIES
from platewise.sources.tables import read_tables
from tests.support import assert_same_rows, create_df, write_tables

EXAMPLE_TABLES = {
    "pizza_names": [(1, "Meatlovers"), (2, "Vegetarian")],
    "pizza_toppings": [
        (1, "Ham"),
        (2, "BBQ"),
        (3, "Basil"),
        (4, "Feta"),
        (10, "Olive"),
    ],
    "pizza_recipes": [(1, "1, 2, 4"), (2, "3, 4, 10")],
    "customer_orders": [
        (1, 7, 1, "", "", "2021-01-01 18:00:50"),
        (2, 7, 1, "4", "1, 10", "2021-01-04 12:30:00"),
        *[(2, 7, 2, "null", None, "2021-01-04 12:30:00")] * 2,
        (3, 8, 2, None, "10", "2021-01-05 23:55:00"),
        (4, 9, 1, "2, 4", "1", "2021-01-09 18:20:00"),
        *[(4, 9, 1, "", "null", "2021-01-09 18:20:00")] * 3,
        (5, 8, 2, "", "", "2021-01-10 12:05:00"),
    ],
    "runner_orders": [
        (1, 1, "2021-01-01 18:10:10", "12km", "30 minutes"),
        (2, 1, "2021-01-04 12:50:00", "4.5 km", "9 mins"),
        (3, 2, "2021-01-06 00:10:00", "21", "105"),
        (4, 3, "null", "null", "null"),
        (5, 1, None, None, None),
    ],
}

UNDELIVERED = [(3, None, None, None, None), (1, None, None, None, None)]
EXPECTED = {
    "pizzas_ordered": [(10,)],
    "unique_orders": [(5,)],
    "runner_deliveries": [(1, 4), (2, 1)],
    "runner_deliveries_by_order": [(1, 2), (2, 1)],
    "delivered_by_product": [("Meatlovers", 2), ("Vegetarian", 3)],
    "largest_order": [(4,)],
    "largest_delivery": [(3,)],
    "change_breakdown": [
        (7, "No Change", 3),
        (7, "At Least 1 Change", 1),
        (8, "At Least 1 Change", 1),
    ],
    "both_changes": [(1,)],
    "volume_by_hour": [(12, 4), (18, 5), (23, 1)],
    "volume_by_weekday": [("Fri", 1), ("Mon", 3), ("Tue", 1), ("Sat", 4), ("Sun", 1)],
    "orders_by_weekday": [("Fri", 1), ("Mon", 1), ("Tue", 1), ("Sat", 1), ("Sun", 1)],
    "active_runners_by_week": [(53, 1), (1, 3)],
    "active_runners_by_period": [(date(2021, 1, 1), 2), (date(2021, 1, 8), 2)],
    "avg_pickup_minutes": [(1, 17.5), (2, 15)],
    "avg_pickup_minutes_by_order": [(1, 15), (2, 15)],
    "avg_customer_distance": [(7, 6.375), (8, 21)],
    "avg_customer_distance_by_order": [(7, 8.25), (8, 21)],
    "duration_spread": [(20,)],
    "full_duration_spread": [(96,)],
    "delivery_speed": [
        (1, 53, 30, 12, 0.4),
        (1, 1, None, 4.5, None),
        (2, 1, 10, 21, 2.1),
    ]
    + UNDELIVERED,
    "full_delivery_speed": [
        (1, 53, 30, 12, 0.4),
        (1, 1, 9, 4.5, 0.5),
        (2, 1, 105, 21, 0.2),
    ]
    + UNDELIVERED,
    "runner_success_rate": [(1, 80), (2, 100)],
    "runner_success_rate_by_order": [(1, 200 / 3), (2, 100), (3, 0)],
    "prep_time_by_order_size": [(1, 2, 12.5, 12.5), (3, 1, 20, 20)],
    "prep_time_regression": [(3, 3.75, 8.75, 0.75**0.5)],
    "standard_ingredients": [(1, "Ham, BBQ, Feta"), (2, "Basil, Feta, Olive")],
    "top_extra": [("Ham", 2)],
    "top_exclusion": [("Feta", 2)],
    "topping_swaps": [(2, 1, 1, 1), (4, 1, 2, 1), (4, 10, 1, 0.5)],
    "ingredient_usage": [
        ("Olive", 6),
        ("Ham", 5),
        ("BBQ", 4),
        ("Basil", 4),
        ("Feta", 3),
    ],
    "ingredient_usage_own_recipe": [
        ("Olive", 5),
        ("Feta", 4),
        ("Basil", 3),
        ("Ham", 3),
        ("BBQ", 2),
    ],
    "untried_pizzas": [(8, 1, "Meatlovers"), (9, 2, "Vegetarian")],
    "revenue": [(54,)],
    "revenue_with_extras": [(56,)],
    "revenue_per_extra": [(57,)],
}

LABELS = [
    *["Meatlovers"] * 4,
    *["Vegetarian"] * 3,
    "Meatlovers - Exclude Feta - Extra Ham, Olive",
    "Meatlovers - Exclude BBQ, Feta - Extra Ham",
]
EXPECTED_TEXTS = {
    "order_item_labels": LABELS,
    "all_order_item_labels": [*LABELS, "Vegetarian - Extra Olive"],
    "ingredient_lists": [
        *["BBQ, Basil, Feta, Ham, Olive"] * 7,
        "BBQ, Basil, 2xHam, 2xOlive",
        "Olive",
        "Basil, 2xHam, Olive",
    ],
    "ingredient_lists_own_recipe": [
        *["BBQ, Feta, Ham"] * 4,
        *["Basil, Feta, Olive"] * 3,
        "BBQ, 2xHam, Olive",
        "Basil, Feta, 2xOlive",
        "2xHam",
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), EXAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, example_dir, name):
    assert_same_rows(QUERIES[name](spark, example_dir), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_TEXTS)
def test_report_returns_expected_text_per_order_line(spark, example_dir, name):
    texts = [row[-1] for row in QUERIES[name](spark, example_dir).collect()]
    assert sorted(texts) == sorted(EXPECTED_TEXTS[name])


def test_totals_reconcile_across_reports(spark, awkward_dir):
    def total(name: str) -> int:
        return sum(row[-1] for row in QUERIES[name](spark, awkward_dir).collect())

    assert (
        total("volume_by_hour") == total("volume_by_weekday") == total("pizzas_ordered")
    )
    assert (
        total("runner_deliveries")
        == total("change_breakdown")
        > total("delivered_by_product")
    )
    assert total("revenue_rollup") == 3 * total("revenue_per_extra")
    assert total("daily_ingredient_usage") == total("ingredient_usage_own_recipe")


def test_revenue_with_custom_price_list(spark, example_dir):
    tables = read_tables(
        spark, example_dir, "customer_orders", "runner_orders", "pizza_names"
    )
    prices = takings.PriceList({"Vegetarian": 7}, default_price=20, extra_fee=2)
    assert_same_rows(
        takings.revenue_with_extras(*tables, prices), [(3 * 7 + 2 * 20 + 2 * 2,)]
    )


@pytest.mark.parametrize(
    ("extras", "expected"), [("0, 0, 3", []), ("0, 3", [("Basil", 1)])]
)
def test_top_extra_is_empty_only_if_unknown_id_is_strictly_most_frequent(
    spark, extras, expected
):
    lines = create_df(spark, "customer_orders", [(1, 1, 1, None, extras, None)])
    toppings = create_df(spark, "pizza_toppings", EXAMPLE_TABLES["pizza_toppings"])
    assert_same_rows(changes.top_extra(lines, toppings), expected)


def test_invalid_options_raise_value_error(spark, example_dir):
    lines, recipes, toppings = read_tables(
        spark, example_dir, "customer_orders", "pizza_recipes", "pizza_toppings"
    )
    with pytest.raises(ValueError, match="grain"):
        volume.volume_by_weekday(lines, grain="pizza")
    with pytest.raises(ValueError, match="recipe_scope"):
        lists.ingredient_lists(lines, recipes, toppings, recipe_scope="pooled")

"""Test reports on small inputs against hand-calculated results, independent of their SQL.

All rows, including the malformed ones, are synthetic test data.
"""

from datetime import date

import pytest

from platewise.registry import QUERIES
from tests.support import assert_same_rows, write_tables

MENU = [(1, "tea", "2.50"), (2, "cake", None), (3, "tea", 3)]
PIZZAS = [(1, "Plain"), (2, "Plain"), (3, "plain")]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, tables))


def jan(day: int) -> date:
    return date(2021, 1, day)


def order_line(
    order, customer=1, pizza=1, time=None, exclusions=None, extras=None
) -> tuple:
    return (order, customer, pizza, exclusions, extras, time)


def delivery_record(
    order, runner=1, pickup=None, distance=None, duration=None
) -> tuple:
    return (order, runner, pickup, distance, duration)


def test_membership_ledger(report):
    purchases = [
        (1, jan(4), 1),
        (1, jan(5), 1),
        (1, jan(5), 1),
        (1, None, 2),
        (1, jan(6), 9),
    ]
    nonmember_purchases = [(2, jan(9), 3), (3, jan(9), 3), (None, jan(9), 3)]
    members = [(1, jan(5)), (2, None)]
    assert_same_rows(
        report(
            "membership_ledger",
            purchases=purchases + nonmember_purchases,
            menu=MENU,
            members=members,
        ),
        [
            (1, jan(4), "tea", 2.5, "N"),
            (1, jan(5), "tea", 2.5, "Y"),
            (1, jan(5), "tea", 2.5, "Y"),
            (1, None, "cake", None, "Y"),
            (2, jan(9), "tea", 3, "N"),
            (3, jan(9), "tea", 3, "N"),
            (None, jan(9), "tea", 3, "N"),
        ],
    )


def test_visit_history(report):
    purchases = [
        (1, jan(10), 1),
        (1, jan(1), 1),
        (1, jan(1), None),
        (1, jan(3), 9),
        (2, jan(3), 1),
    ]
    assert_same_rows(
        report(
            "visit_history", purchases=[*purchases, (1, None, 1), (None, jan(2), 1)]
        ),
        [
            (1, jan(1), 2, 1, 0, None),
            (1, jan(3), 1, 2, 2, 2),
            (1, jan(10), 1, 3, 9, 7),
            (2, jan(3), 1, 1, 0, None),
        ],
    )


def test_monthly_product_ranks(report):
    february = date(2021, 2, 1)
    member_purchases = [(1, jan(5), product) for product in (1, 3, 2, 2, 4)] + [
        (1, february, 4)
    ]
    purchases = [*member_purchases, (1, jan(4), 2), (None, jan(31), 2), (1, None, 1)]
    tables = {
        "purchases": purchases,
        "menu": [*MENU, (4, "soup", 5)],
        "members": [(1, jan(5))],
    }
    assert_same_rows(
        report("monthly_product_ranks", **tables),
        [
            (jan(1), "Y", "tea", 2, 1),
            (jan(1), "Y", "cake", 2, 1),
            (jan(1), "Y", "soup", 1, 3),
            (jan(1), "N", "cake", 2, 1),
            (february, "Y", "soup", 1, 1),
        ],
    )


def test_member_cohort_retention(report):
    members = [
        (1, jan(10)),
        (2, jan(31)),
        (3, jan(1)),
        (4, jan(2)),
        (5, "2020-12-31"),
        (6, None),
    ]
    included = [
        (1, "2021-03-01"),
        (1, "2021-03-09"),
        (2, jan(31)),
        (2, "2021-03-31"),
        (5, jan(1)),
    ]
    excluded = [(1, jan(9)), (3, None), (6, jan(5)), (7, jan(5))]
    purchases = [(customer, day, None) for customer, day in included + excluded]
    assert_same_rows(
        report("member_cohort_retention", purchases=purchases, members=members),
        [
            (jan(1), 0, 4, 1, 0.25),
            (jan(1), 2, 4, 2, 0.5),
            (date(2020, 12, 1), 1, 1, 1, 1),
        ],
    )


def test_customer_product_mix(report):
    customer_pizzas = [
        (None, 1),
        (2, 1),
        (2, 1),
        (2, 2),
        (2, 3),
        (1, 3),
        (1, 9),
        (3, None),
    ]
    lines = [order_line(None, customer, pizza) for customer, pizza in customer_pizzas]
    result_df = report(
        "customer_product_mix", customer_orders=lines, pizza_names=PIZZAS
    )
    expected_sorted_rows = [
        (1, "plain", 1),
        (2, "Plain", 3),
        (2, "plain", 1),
        (None, "Plain", 1),
    ]
    assert result_df.collect() == expected_sorted_rows


def test_largest_delivered_orders(report):
    lines = [
        order_line(order)
        for order in (1, 1, 2, 2, 3, 4, 4, 4, 5, 5, 5, None, None, None)
    ]
    deliveries = [
        delivery_record(1, 7, duration=""),
        delivery_record(2, None, duration="NULL"),
        delivery_record(3, duration="9"),
    ]
    failed_delivery = delivery_record(4, pickup="2021-01-01 10:00:00", duration="null")
    assert_same_rows(
        report(
            "largest_delivered_orders",
            customer_orders=lines,
            runner_orders=[*deliveries, failed_delivery],
        ),
        [(1, 7, 2), (2, None, 2)],
    )


def test_order_volume_grid(report):
    order_times = [
        (1, "01 23:58"),
        (1, "01 23:58"),
        (1, "02 00:01"),
        (None, "02 23:00"),
        (2, "09 00:30"),
    ]
    lines = [
        order_line(order, time=f"2021-01-{time}:00") for order, time in order_times
    ]
    assert_same_rows(
        report("order_volume_grid", customer_orders=[*lines, order_line(3)]),
        [
            ("Fri", 23, 1, 2),
            ("Sat", 0, 2, 2),
            ("Sat", 23, 0, 1),
            ("Fri", None, 1, 2),
            ("Sat", None, 2, 3),
            (None, 0, 2, 2),
            (None, 23, 1, 3),
            (None, None, 2, 5),
        ],
    )


def test_usual_orders(report):
    orders = [(1, 3, 19), (1, 3, 12), (1, 1, 19), (2, 2, 20), (2, 1, 21), (None, 1, 10)]
    unknown_pizza_orders = [(1, 9, 11)] * 3
    lines = [
        order_line(1, c, p, f"2021-01-01 {hour}:00:00")
        for c, p, hour in orders + unknown_pizza_orders
    ]
    assert_same_rows(
        report(
            "usual_orders",
            customer_orders=[*lines, order_line(1, 3, 2)],
            pizza_names=PIZZAS,
        ),
        [(1, 3, "plain", 19), (2, 1, "Plain", 20), (3, 2, "Plain", None)],
    )


def test_idle_runners(report):
    deliveries = [
        delivery_record(1, 1, "null"),
        delivery_record(2, None),
        delivery_record(3, 9),
    ]
    runners = [(1, None), (2, jan(1)), (3, None)]
    result_df = report("idle_runners", runners=runners, runner_orders=deliveries)
    assert_same_rows(result_df, [(2,), (3,)])


def test_runner_signups_by_week(report):
    order_days = [(1, 7), (1, 8), (2, 8), (3, 14), (4, 20)]
    tables = {
        "runners": [(1, "2020-12-31"), (2, jan(1)), (3, jan(7)), (4, None)],
        "customer_orders": [
            order_line(order, time=jan(day)) for order, day in order_days
        ],
        "runner_orders": [
            delivery_record(1, 1),
            delivery_record(2, 1),
            delivery_record(3, 9),
            delivery_record(4, None),
        ],
    }
    assert_same_rows(
        report("runner_signups_by_week", **tables),
        [(date(2020, 12, 25), 1, 0), (jan(1), 2, 1), (jan(8), 0, 2)],
    )


def test_runner_scorecard(report):
    order_times = [
        (1, "10:00:50"),
        (1, "10:05:00"),
        (2, "11:00:00"),
        (3, "12:00:00"),
        (4, "13:00:00"),
    ]
    lines = [
        order_line(order, time=f"2021-01-01 {time}") for order, time in order_times
    ] + [order_line(5), order_line(6)]
    deliveries = [
        delivery_record(1, 1, "2021-01-01 10:10:10"),
        delivery_record(2, 1, "2021-01-01 10:57:00"),
        delivery_record(3, 1, ""),
        delivery_record(4, 1, "null"),
        delivery_record(5, 2),
        delivery_record(6, None, "2021-01-01 10:00:00"),
        delivery_record(7, 3, "2021-01-01 10:00:00"),
    ]
    assert_same_rows(
        report("runner_scorecard", customer_orders=lines, runner_orders=deliveries),
        [(1, 4, 3, 75, (10 - 3) / 2), (2, 1, 0, 0, None)],
    )


def test_customer_delivery_profile(report):
    order_customers = [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 3),
        (None, 1),
        (2, None),
    ]
    distances = [(1, "4km"), (2, " 1.5 km"), (3, "3,4km")]
    tables = {
        "customer_orders": [
            order_line(order, customer) for order, customer in order_customers
        ],
        "runner_orders": [
            delivery_record(order, distance=text) for order, text in distances
        ],
    }
    assert_same_rows(
        report("customer_delivery_profile", **tables),
        [(1, 3, 4, 2, 5.5, 2.75), (2, 1, 1, 1, 4, 4), (3, 1, 1, 0, None, None)],
    )


def test_runner_speed_trend(report):
    deliveries = [
        delivery_record(1, 1, "2021-01-04 00:00:00", "10km", "20 mins"),
        delivery_record(2, 1, "2021-01-10 23:59:59", "2km", "100"),
        delivery_record(3, 1, "2021-01-27 12:00:00", "3", "9mins"),
        delivery_record(4, 1, "2021-01-12 12:00:00", "3", "0"),
        delivery_record(5, 1, "2021-01-12 12:00:00", "5 KM", "10"),
        delivery_record(6, None, "2021-01-12 12:00:00", "3", "10"),
    ]
    assert_same_rows(
        report("runner_speed_trend", runner_orders=deliveries),
        [(1, jan(4), 2, 6, None), (1, jan(25), 1, 20, 6)],
    )


def test_rating_by_delivery_time(report):
    durations = [
        (1, "", "9"),
        (2, "", "10"),
        (3, "", "19 mins"),
        (4, "null", "10"),
        (5, "", "ten"),
    ]
    revised_ratings = [
        (1, 1, 1, jan(1)),
        (2, 1, 5, jan(2)),
        (2, 1, 5, jan(2)),
        (3, 1, 2, None),
    ]
    tied_ratings = [(5, 2, 4, jan(1)), (6, 2, 2, jan(1))]
    other_ratings = [
        (4, 1, 6, jan(3)),
        (7, 3, 3, None),
        (8, 4, 1, jan(1)),
        (9, 5, 1, jan(1)),
    ]
    submissions = revised_ratings + tied_ratings + other_ratings
    tables = {
        "runner_orders": [
            delivery_record(order, 1, pickup, None, text)
            for order, pickup, text in durations
        ],
        "runner_ratings": [
            (rating_id, order, 1, stars, ts, None)
            for rating_id, order, stars, ts in submissions
        ],
    }
    assert_same_rows(
        report("rating_by_delivery_time", **tables), [(0, 1, 5, 0), (10, 2, 2.5, 1)]
    )


def test_order_change_tokens(report):
    lines = [
        order_line(1, exclusions="4,", extras=" 04 , 7x,9"),
        order_line(2, exclusions="null", extras=""),
    ]
    assert_same_rows(
        report(
            "order_change_tokens", customer_orders=lines, pizza_toppings=[(4, "Cheese")]
        ),
        [
            (1, 1, "exclusion", 1, "4", 4, "Cheese"),
            (1, 1, "exclusion", 2, "", None, None),
            (1, 1, "extra", 1, "04", 4, "Cheese"),
            (1, 1, "extra", 2, "7x", None, None),
            (1, 1, "extra", 3, "9", 9, None),
        ],
    )


def test_frequent_customisations(report):
    frequent = [order_line(1, extras="10, 2"), order_line(1, extras="02,10,10,x")] * 748
    at_threshold = [order_line(1, exclusions="3")] * 3
    below_threshold = [order_line(1, pizza=2, extras="2,10")]
    excluded = [order_line(1, extras="x"), order_line(1, pizza=None, extras="5")] * 400
    lines = frequent + at_threshold + below_threshold + excluded
    assert_same_rows(
        report("approx_frequent_customisations", customer_orders=lines),
        [(1, "", "2,10", 1496), (1, "3", "", 3)],
    )


def test_missing_value_profile(report):
    values = [None, "", "", "null", "NULL", " ", "1", "1"]
    assert_same_rows(
        report(
            "missing_value_profile",
            customer_orders=[order_line(1, exclusions=v) for v in values],
        ),
        [
            ("exclusions", 1, 2, 1, 4, 3),
            ("extras", 8, 0, 0, 0, 0),
            ("pickup_time", 0, 0, 0, 0, 0),
            ("distance", 0, 0, 0, 0, 0),
            ("duration", 0, 0, 0, 0, 0),
        ],
    )


def test_orphan_key_audit(report):
    tables = {
        "purchases": [(1, None, product) for product in (1, 8, 8, 9, None)],
        "menu": MENU,
        "customer_orders": [
            order_line(1),
            order_line(1),
            order_line(2, pizza=3),
            order_line(None, pizza=None),
        ],
        "pizza_names": PIZZAS,
        "pizza_recipes": [(3, "1")],
        "runner_orders": [
            delivery_record(1, 5),
            delivery_record(3, 5),
            delivery_record(4, None),
        ],
    }
    assert_same_rows(
        report("orphan_key_audit", **tables),
        [
            ("purchases", "menu", 5, 1, 3, 2),
            ("customer_orders", "pizza_names", 4, 1, 0, 0),
            ("customer_orders", "pizza_recipes", 4, 1, 2, 1),
            ("customer_orders", "runner_orders", 4, 1, 1, 1),
            ("runner_orders", "customer_orders", 3, 0, 2, 2),
            ("runner_ratings", "runner_orders", 0, 0, 0, 0),
            ("runner_orders", "runners", 3, 1, 2, 1),
        ],
    )


def test_delivered_test_conflicts(report):
    deliveries = [
        delivery_record(1, 1, "", "NULL", "9"),
        delivery_record(2, 1, "x", "1", ""),
        delivery_record(3, 1, "null", "2"),
    ]
    lines = [order_line(order) for order in (1, 1, 2, 9, None)]
    assert_same_rows(
        report(
            "delivered_test_conflicts", customer_orders=lines, runner_orders=deliveries
        ),
        [(True, True, True, 2, 3), (False, True, False, 1, 0)],
    )


def test_delivery_timeline_audit(report):
    deliveries = [
        # Trip 1 ends exactly when trip 2 starts; trip 2 crosses midnight and overlaps trip 3.
        delivery_record(1, 1, "2021-01-01 23:30:00", "1", "20"),
        delivery_record(2, 1, "2021-01-01 23:50:00", "1", "11"),
        delivery_record(3, 1, "2021-01-02 00:00:59", "0km", "5"),
        delivery_record(4, 1, "2021-01-01 23:35:00", "1", "0"),
        # A 69-day trip overlaps the March trip but not the April trip.
        delivery_record(5, 2, "2021-01-01 00:00:00", "1", "99999"),
        delivery_record(6, 2, "2021-03-05 00:00:00", "1", "5"),
        delivery_record(7, 2, "2021-04-05 00:00:00", "x", "5"),
        *(
            delivery_record(order, 3, "2021-01-01 23:30:00", "1", "1")
            for order in (8, 9)
        ),
        *(
            delivery_record(order, None, "2021-01-01 23:30:00", "-1", "1")
            for order in (10, 11)
        ),
    ]
    order_times = [(1, "23:30:00"), (1, "23:40:00"), (2, "23:50:01"), (2, "23:50:01")]
    lines = [
        order_line(order, time=f"2021-01-01 {time}") for order, time in order_times
    ]
    assert_same_rows(
        report(
            "delivery_timeline_audit", customer_orders=lines, runner_orders=deliveries
        ),
        [
            (2, "early_pickup", 1),
            *(
                (order, "empty_trip", r)
                for order, r in [(3, 1), (4, 1), (10, None), (11, None)]
            ),
            *((order, "overlap", 1) for order in (2, 3)),
            *((order, "overlap", 2) for order in (5, 6)),
            *((order, "overlap", 3) for order in (8, 9)),
        ],
    )

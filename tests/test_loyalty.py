"""Tests for the loyalty reports, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from platewise.loyalty import baskets, customers, habits, membership, points
from tests.support import assert_same_rows, create_df

EARLY, LATE, GUEST, ABSENT = 1, 2, 3, 4
SUSHI, UDON, GYOZA = 1, 2, 3


def january(day: int) -> date:
    return date(2021, 1, day)


@pytest.fixture(scope="module")
def menu(spark):
    rows = [
        (SUSHI, "sushi", 9),
        (UDON, "udon", 14),
        (GYOZA, "gyoza", 6),
        (4, "mochi", 4),
    ]
    return create_df(spark, "menu", rows)


@pytest.fixture(scope="module")
def members(spark):
    rows = [(EARLY, january(10)), (LATE, january(28)), (ABSENT, january(5))]
    return create_df(spark, "members", rows)


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        (EARLY, january(4), UDON),
        (EARLY, january(4), GYOZA),
        (EARLY, january(4), GYOZA),
        (EARLY, january(10), UDON),
        (EARLY, january(10), SUSHI),
        (EARLY, january(16), GYOZA),
        (EARLY, january(17), UDON),
        (EARLY, january(20), SUSHI),
        (LATE, january(27), SUSHI),
        (LATE, january(31), GYOZA),
        (LATE, "2021-02-01", UDON),
        (GUEST, january(2), UDON),
        (GUEST, january(9), GYOZA),
    ]
    return create_df(spark, "purchases", rows)


def test_customer_spend_and_visit_days(purchases, menu):
    assert_same_rows(
        habits.customer_spend(purchases, menu), [(EARLY, 78), (LATE, 29), (GUEST, 20)]
    )
    assert_same_rows(habits.visit_days(purchases), [(EARLY, 5), (LATE, 3), (GUEST, 2)])


def test_first_day_items_keep_duplicates_and_first_pick_breaks_ties_by_lowest_id(
    purchases, menu
):
    assert_same_rows(
        habits.first_day_items(purchases, menu),
        [
            (EARLY, "udon"),
            (EARLY, "gyoza"),
            (EARLY, "gyoza"),
            (LATE, "sushi"),
            (GUEST, "udon"),
        ],
    )
    assert_same_rows(
        habits.first_pick(purchases, menu),
        [
            (EARLY, january(4), "udon"),
            (LATE, january(27), "sushi"),
            (GUEST, january(2), "udon"),
        ],
    )


def test_top_and_favourite_products_include_ties(purchases, menu):
    assert_same_rows(habits.top_products(purchases, menu), [("udon", 5), ("gyoza", 5)])
    assert_same_rows(
        habits.favourite_products(purchases, menu).where(f"customer_id = {EARLY}"),
        [(EARLY, "udon", 3), (EARLY, "gyoza", 3)],
    )


def test_membership_includes_join_date(purchases, menu, members):
    assert_same_rows(
        membership.first_member_purchase(purchases, menu, members),
        [(EARLY, january(10), "sushi"), (LATE, january(31), "gyoza")],
    )
    assert_same_rows(
        membership.last_premember_purchase(purchases, menu, members),
        [(EARLY, january(4), "udon"), (LATE, january(27), "sushi")],
    )


def test_totals_before_and_after_join_date(purchases, menu, members):
    assert_same_rows(
        membership.premember_totals(purchases, menu, members), [(2, 26), (1, 9)]
    )
    assert_same_rows(
        membership.premember_totals(purchases, menu, members, detailed=True),
        [(EARLY, 3, 26), (LATE, 1, 9)],
    )
    assert_same_rows(
        membership.membership_before_after(purchases, menu, members).drop("join_date"),
        [(EARLY, 3, 26, 5, 52), (LATE, 1, 9, 2, 20), (ABSENT, 0, 0, 0, 0)],
    )


def test_same_day_purchases_share_rank_with_gaps(purchases, menu, members):
    ledger = membership.ranked_ledger(purchases, menu, members).where(
        f"customer_id = {EARLY}"
    )
    assert_same_rows(
        ledger.select("member", "ranking"),
        [("N", None)] * 3 + [("Y", 1), ("Y", 1), ("Y", 3), ("Y", 4), ("Y", 5)],
    )


def test_bonuses_do_not_stack_and_promotion_ends_at_cutoff(purchases, menu, members):
    assert_same_rows(
        points.loyalty_points(purchases, menu),
        [(EARLY, 960), (LATE, 380), (GUEST, 200)],
    )
    assert_same_rows(
        points.promo_points(purchases, menu, members), [(EARLY, 900), (LATE, 120)]
    )


def test_promo_points_with_custom_scheme_and_cutoff(purchases, menu, members):
    scheme = points.PointsScheme(
        rate=1, bonus_product="udon", multiplier=3, promo_days=1
    )
    assert_same_rows(
        points.promo_points(purchases, menu, members, "2021-02-01", scheme),
        [(EARLY, 42 + 27 + 6 + 42 + 9), (LATE, 6 + 42)],
    )


def test_points_statement_computes_running_balance(purchases, menu, members):
    statement = points.points_statement(purchases, menu, members).where(
        f"customer_id = {LATE}"
    )
    assert_same_rows(statement.select("points", "balance"), [(120, 120), (280, 400)])


def test_rfm_scores_count_strictly_lower_ranked_customers(purchases, menu):
    scores = customers.customer_rfm_scores(purchases, menu)
    assert_same_rows(
        scores.drop("last_visit", "visit_count", "spend"),
        [(EARLY, 2, 4, 4), (LATE, 4, 2, 2), (GUEST, 1, 1, 1)],
    )


def test_lift_includes_single_product_visits(purchases, menu):
    assert_same_rows(
        baskets.products_bought_together(purchases, menu),
        [(SUSHI, UDON, 1, 10 / (3 * 5)), (UDON, GYOZA, 1, 10 / (5 * 4))],
    )

"""Compare the approximate and iterative reports with exact Python reference implementations."""

from collections import defaultdict
from itertools import product
from statistics import mean

import pytest

from platewise.delivery import fair_ratings
from platewise.registry import QUERIES, get_equivalent_sql
from platewise.sources.tables import read_table, read_tables
from tests.sql_support import connect_duckdb
from tests.support import assert_same_rows, collect_rows

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_distinct_customer_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    buyers = defaultdict(list)
    for customer, day, product_id in collect_rows(
        read_table(spark, data_dir, "purchases").dropna()
    ):
        for key in product([day.replace(day=1), None], [product_id, None]):
            buyers[key].append(customer)

    rows = collect_rows(QUERIES["approx_active_customers"](spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(ids)) for key, ids in buyers.items()]
    )
    pairs = [(row[3], len(set(buyers[row[:2]]))) for row in rows]
    assert all(
        abs(estimate - exact) <= max(3, 0.15 * exact) for estimate, exact in pairs
    )
    close_count = sum(
        abs(estimate - exact) <= max(1, 0.05 * exact) for estimate, exact in pairs
    )
    assert close_count >= 0.95 * len(pairs)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_pickup_percentile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with connect_duckdb(data_dir) as connection:
        facts_sql = get_equivalent_sql(QUERIES["order_facts"])
        timestamps = connection.sql(
            f"SELECT order_time, pickup_ts FROM ({facts_sql})"
        ).fetchall()
    waits = defaultdict(list)
    for order_ts, pickup_ts in filter(all, timestamps):
        waits[order_ts.hour].append(
            (pickup_ts - order_ts.replace(microsecond=0)).total_seconds()
        )

    rows = collect_rows(QUERIES["approx_pickup_percentiles"](spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows], [(hour, len(w)) for hour, w in waits.items()]
    )
    for hour, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                sum(wait < estimate for wait in waits[hour])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(wait <= estimate for wait in waits[hour])
                >= (quantile - 0.005) * count
            )


def latest_valid_ratings(tables) -> list[tuple[int, int, int]]:
    """Return (customer, runner, rating) for each picked-up order's latest valid (1-5) rating."""
    runners = {
        row[0]: row[1]
        for row in tables["runner_orders"]
        if row[2] not in (None, "null")
    }
    valid_rows = [row for row in tables["runner_ratings"] if row[3] in range(1, 6)]
    valid_rows.sort(key=lambda row: (row[4] is not None, row[4], row[0]))
    latest = {
        order: (customer, runners.get(order), n)
        for _, order, customer, n, *_ in valid_rows
    }
    return [row for row in latest.values() if None not in row]


@pytest.mark.parametrize("salted", [False, True])
def test_adjusted_ratings_match_python_reference(
    spark, request, awkward, awkward_dir, salted
):
    if salted:
        request.getfixturevalue("repeated_keys_are_hot")
    valid_ratings = latest_valid_ratings(awkward)
    global_mean = mean(rating for _, _, rating in valid_ratings)

    def estimate_effects(idx: int, other_effects: dict) -> dict:
        residuals = defaultdict(list)
        for row in valid_ratings:
            residuals[row[idx]].append(
                row[2] - global_mean - other_effects.get(row[1 - idx], 0)
            )
        return {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }

    effects = {}
    for _ in range(10):
        effects = estimate_effects(1, estimate_effects(0, effects))
    ratings = {
        runner: [n for _, r, n in valid_ratings if r == runner] for runner in effects
    }
    assert_same_rows(
        QUERIES["adjusted_runner_ratings"](spark, awkward_dir),
        [
            (r, len(ratings[r]), mean(ratings[r]), global_mean + effects[r])
            for r in effects
        ],
    )


def test_adjusted_ratings_are_empty_for_empty_input(spark, empty_dir):
    tables = read_tables(spark, empty_dir, "runner_ratings", "runner_orders")
    assert fair_ratings.adjusted_runner_ratings(*tables, sweeps=2).isEmpty()

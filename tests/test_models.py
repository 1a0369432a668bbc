"""Tests for the models: holdout accuracy, data leakage, and edge-case or missing input."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_set, regexp_replace, sort_array, when

from platewise.models import (
    churn,
    demand,
    durations,
    failures,
    recommendations,
    segments,
    uplift,
)
from platewise.quality.cleaning import parse_valid_trips
from platewise.registry import QUERIES
from platewise.sources.tables import read_table, read_tables
from tests.support import assert_same_rows, create_df, collect_rows, write_tables

SPLIT_DATE = date(2021, 4, 1)
MODELS = [name for name, query in QUERIES.items() if ".models." in query.__module__]


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_duration_model_beats_median_baseline_without_label_leakage(spark, medium_dir):
    runner_orders = read_table(spark, medium_dir, "runner_orders")
    trips = as_pandas(
        parse_valid_trips(runner_orders, "pickup_ts", "distance_km", "minutes")
    )
    trips = trips[trips.minutes > 0]
    is_holdout = trips.pickup_ts.dt.date >= SPLIT_DATE

    scored = as_pandas(durations.delivery_duration_model(runner_orders))
    assert sorted(scored.order_id) == sorted(trips.order_id[is_holdout])
    mae = (scored.actual_minutes - scored.predicted_minutes).abs().mean()
    assert (
        mae
        <= 0.35
        * (scored.actual_minutes - trips.minutes[~is_holdout].median()).abs().mean()
    )

    inflated = regexp_replace("duration", "^[1-9]", "77")
    altered = when(col("pickup_time") >= str(SPLIT_DATE), inflated).otherwise(
        col("duration")
    )
    rescored = durations.delivery_duration_model(
        runner_orders.withColumn("duration", altered)
    )
    assert_same_rows(
        rescored.drop("actual_minutes"), zip(scored.order_id, scored.predicted_minutes)
    )


def test_fitted_duration_model_scores_in_progress_trips(spark):
    slow, fast, unseen = 1, 2, 3
    train_rows = [
        (
            10 * km + runner,
            runner,
            "2021-03-01 12:00:00",
            f"{km}km",
            str(km * minutes_per_km),
        )
        for km in range(1, 31)
        for runner, minutes_per_km in ((slow, 4), (fast, 2))
    ]
    model = durations.fit_duration_model(
        create_df(spark, "runner_orders", train_rows), SPLIT_DATE
    )
    open_trips = create_df(
        spark,
        "runner_id bigint, pickup_ts timestamp_ntz, distance_km double",
        [
            (runner, "2021-04-02 12:00:00", 10.0)
            for runner in (slow, fast, unseen, None)
        ],
    )
    minutes = {
        row.runner_id: row.predicted_minutes
        for row in model.predict(open_trips).collect()
    }
    assert minutes == pytest.approx({slow: 40, fast: 20, unseen: 28, None: 28}, rel=0.1)


def test_fitted_failure_model_scores_open_orders(spark):
    schema = "runner_id bigint, order_time timestamp_ntz, pizza_count bigint"
    high_risk, low_risk, unseen = 1, 2, 3
    train_rows = [
        (runner, "2021-03-01 12:00:00", 1, attempt < failure_count)
        for attempt in range(200)
        for runner, failure_count in ((high_risk, 30), (low_risk, 10))
    ]
    model = failures.fit_failure_model(
        create_df(spark, f"{schema}, failed boolean", train_rows)
    )
    open_orders = create_df(
        spark, schema, [(r, "2021-04-02 12:00:00", 1) for r in (1, 2, 3)]
    )
    risk = {
        row.runner_id: row.failure_probability
        for row in model.predict(open_orders).collect()
    }
    assert risk == pytest.approx(
        {high_risk: 0.15, low_risk: 0.05, unseen: 0.1}, abs=0.02
    )


def test_failure_model_meets_auc_threshold_without_label_leakage(spark, medium_dir):
    lines, runner_orders = read_tables(
        spark, medium_dir, "customer_orders", "runner_orders"
    )
    result = failures.failed_pickup_model(lines, runner_orders)
    scored = as_pandas(result)
    order_ts = (
        as_pandas(lines.join(runner_orders, "order_id"))
        .groupby("order_id")
        .order_time.min()
    )
    assert sorted(scored.order_id) == sorted(
        order_ts.index[order_ts >= str(SPLIT_DATE)]
    )
    assert area_under_roc(scored.failed, scored.failure_probability) >= 0.68

    relabelled = runner_orders.join(result, "order_id", "left").withColumn(
        "pickup_time", when(col("failed").isNull(), col("pickup_time"))
    )
    rescored = failures.failed_pickup_model(
        lines, relabelled.select(*runner_orders.columns)
    )
    assert_same_rows(
        rescored.drop("failed"), zip(scored.order_id, scored.failure_probability)
    )


def test_churn_model_meets_auc_threshold_without_data_leakage(spark, medium_dir):
    purchases, members = read_tables(spark, medium_dir, "purchases", "members")
    scored = as_pandas(churn.customer_churn_model(purchases, members))
    visits = collect_rows(purchases.select("customer_id", "order_date").dropna())
    retained = {
        customer for customer, day in visits if 0 <= (day - SPLIT_DATE).days < 90
    }
    assert dict(zip(scored.customer_id, scored.churned)) == {
        customer: customer not in retained
        for customer, day in visits
        if day < SPLIT_DATE
    }
    assert area_under_roc(scored.churned, scored.churn_probability) >= 0.85

    rescored = churn.customer_churn_model(
        purchases.where(col("order_date") < SPLIT_DATE),
        members.where(col("join_date") < SPLIT_DATE),
    )
    assert_same_rows(
        rescored.drop("churned"), zip(scored.customer_id, scored.churn_probability)
    )


def products_by_customer(spark, data_dir, in_history: bool) -> dict[int, set[int]]:
    purchases, menu = read_tables(spark, data_dir, "purchases", "menu")
    purchased = defaultdict(set)
    for row in purchases.dropna().join(menu, "product_id").collect():
        if (row.order_date < SPLIT_DATE) == in_history:
            purchased[row.customer_id].add(row.product_id)
    return purchased


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    history = products_by_customer(spark, medium_dir, in_history=True)
    holdout = products_by_customer(spark, medium_dir, in_history=False)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular if p not in purchased][:5]
            )
        )
        for customer, purchased in history.items()
    )
    rows = collect_rows(QUERIES["product_recommendations"](spark, medium_dir))
    assert (
        sum(product in holdout[customer] for customer, _, product in rows)
        > 1.5 * baseline_hits
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_recommendations_are_independent_of_block_size(
    spark, request, monkeypatch, folder
):
    data_dir = request.getfixturevalue(folder)
    history = products_by_customer(spark, data_dir, in_history=True)
    candidates = set().union(*history.values())
    rows = collect_rows(QUERIES["product_recommendations"](spark, data_dir))
    assert {customer for customer, _, _ in rows} <= set(history)
    for customer, purchased in history.items():
        top_k = sorted(row[1:] for row in rows if row[0] == customer)
        assert [rank for rank, _ in top_k] == [1, 2, 3, 4, 5][
            : len(candidates - purchased)
        ]
        assert len({product for _, product in top_k} & (candidates - purchased)) == len(
            top_k
        )

    monkeypatch.setattr(recommendations, "MATRIX_CELLS", 2 * len(candidates))
    assert_same_rows(QUERIES["product_recommendations"](spark, data_dir), rows)


def test_recommendations_match_brute_force_for_large_menu_with_hot_product(spark):
    rng = random.Random(3)
    num_products = 1500
    num_customers = 1200
    user_item = np.zeros((num_customers, num_products))
    for customer in range(num_customers):
        user_item[customer, [0, *rng.sample(range(num_products), rng.randrange(8))]] = 1
    cooccurrence = user_item.T @ user_item
    buyer_counts = user_item.sum(axis=0)
    assert np.count_nonzero(buyer_counts) > 1000
    norms = np.sqrt(np.maximum(buyer_counts, 1))
    scores = user_item @ np.ceil(cooccurrence / np.outer(norms, norms) * 1_000_000)
    expected = []
    for customer in range(num_customers):
        ranked = np.lexsort((-buyer_counts, -scores[customer]))
        eligible = ranked[
            (user_item[customer, ranked] == 0) & (buyer_counts[ranked] > 0)
        ]
        expected += [
            (customer, rank, int(product))
            for rank, product in enumerate(eligible[:5], 1)
        ]

    purchases = [(int(c), "2021-01-01", int(p)) for c, p in zip(*np.nonzero(user_item))]
    menu = create_df(
        spark, "menu", [(product, "dish", 1) for product in range(num_products)]
    )
    result = recommendations.product_recommendations(
        create_df(spark, "purchases", purchases), menu
    )
    assert_same_rows(result, expected)


def test_segments_have_low_within_cluster_variance_and_are_ordered_by_spend(
    spark, medium_dir
):
    customers = as_pandas(QUERIES["customer_segments"](spark, medium_dir))
    features = np.log1p(customers[["visit_count", "spend", "idle_days"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    by_segment = features.groupby(customers.segment)
    assert list(by_segment.mean().sort_values("spend").index) == [0, 1, 2, 3, 4]
    squared_errors = (features - by_segment.transform("mean")) ** 2
    assert squared_errors.to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()


def test_segments_include_customer_features(spark):
    menu = create_df(spark, "menu", [(1, "tea", "2.50"), (2, "water", None)])
    rows = [
        (1, "2021-01-01", 1),
        (1, "2021-01-01", 1),
        (1, "2021-01-03", 2),
        (2, "2021-01-10", 2),
    ]
    invalid_rows = [(1, "2021-02-01", 9), (None, "2021-02-01", 1), (3, None, 1)]
    result = segments.customer_segments(
        create_df(spark, "purchases", rows + invalid_rows), menu
    )
    assert_same_rows(result, [(1, 2, 5, 7, 1), (2, 1, 0, 0, 0)])


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, medium_dir):
    lines, names = read_tables(spark, medium_dir, "customer_orders", "pizza_names")
    sales = collect_rows(lines.select("pizza_id", "order_time").dropna())
    daily_sales = Counter((pizza, ts.date()) for pizza, ts in sales)
    start_date = date(2021, 6, 1)

    def predict_naive(pizza, day):
        return daily_sales[
            pizza, start_date + timedelta(days=(day - start_date).days % 7 - 7)
        ]

    rows = collect_rows(demand.pizza_demand_forecast(lines, names))
    assert len(rows) == 28 * names.count()
    assert all(actual == daily_sales[pizza, day] for pizza, day, actual, _ in rows)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error < 0.85 * sum(
        abs(actual - predict_naive(pizza, day)) for pizza, day, actual, _ in rows
    )

    rerun = demand.pizza_demand_forecast(
        lines.where(col("order_time") < str(start_date)), names
    )
    assert_same_rows(
        rerun, [(pizza, day, 0, forecast) for pizza, day, _, forecast in rows]
    )


def test_forecast_uses_full_order_history(spark):
    def forecast_totals(*older_sales: tuple) -> dict[int, float]:
        recent_sales = [(1, f"2021-05-{day:02d}") for day in range(1, 32)]
        lines = [
            (1, 1, pizza, "", "", ts) for pizza, ts in [*recent_sales, *older_sales]
        ]
        names = create_df(spark, "pizza_names", [(1, "Plain"), (2, "Seasonal")])
        result = demand.pizza_demand_forecast(
            create_df(spark, "customer_orders", lines), names
        )
        return dict(collect_rows(result.groupBy("pizza_id").sum("forecast_pizzas")))

    assert forecast_totals() == pytest.approx({1: 28, 2: 0})
    assert (
        forecast_totals((2, "2020-01-15"))[2]
        > forecast_totals((2, "1900-01-01"))[2]
        > 0
    )


def test_delivery_model_limits_are_configurable(spark):
    history = [
        (km, 1, "2021-03-01 12:00:00", f"{km}km", str(3 * km)) for km in range(1, 60)
    ]
    schema = "runner_id bigint, pickup_ts timestamp_ntz, distance_km double"
    long_trip = create_df(spark, schema, [(1, "2021-04-02 12:00:00", 50.0)])
    limits = durations.DurationLimits(max_minutes=100)
    model = durations.fit_duration_model(
        create_df(spark, "runner_orders", history), SPLIT_DATE, limits
    )
    assert model.predict(long_trip).first().predicted_minutes == pytest.approx(100)

    schema = (
        "runner_id bigint, order_time timestamp_ntz, pizza_count bigint, failed boolean"
    )
    rows = [
        (1, "2021-03-01 12:00:00", size, n < size)
        for size in (12, 40)
        for n in range(100)
    ]
    orders = create_df(spark, schema, rows)
    for large_order_threshold, expected_distinct_count in ((10, 1), (50, 2)):
        scored = failures.fit_failure_model(orders, large_order_threshold).predict(
            orders
        )
        assert (
            scored.select("failure_probability").distinct().count()
            == expected_distinct_count
        )


def overall_uplift(purchases, menu, members):
    by_cohort = uplift.membership_uplift_model(purchases, menu, members)
    return by_cohort.where("cohort_month IS NULL").first()


@pytest.mark.parametrize("on_a_visit", [True, False])
def test_uplift_is_not_significant_for_placebo_memberships(
    spark, large_dir, on_a_visit
):
    purchases, menu, members = read_tables(
        spark, large_dir, "purchases", "menu", "members"
    )
    non_member_purchases = purchases.join(members, "customer_id", "left_anti")
    visit_dates = sort_array(collect_set("order_date"))
    visits = non_member_purchases.dropna().groupBy("customer_id").agg(visit_dates)

    # These memberships are synthetic and have no effect on purchases.
    rng = random.Random(1)
    all_days = [date(2020, 1, 1) + timedelta(n) for n in range(547)]
    placebo_rows = [
        (customer, rng.choice(days if on_a_visit else all_days))
        for customer, days in sorted(collect_rows(visits))
        if rng.random() < 0.25
    ]
    overall = overall_uplift(
        non_member_purchases, menu, create_df(spark, "members", placebo_rows)
    )
    assert overall.matched_members > 300
    assert abs(overall.uplift) < 2 * overall.standard_error


@pytest.mark.parametrize("extra_visits", [0, 2])
def test_uplift_recovers_simulated_effect_despite_selection_bias(spark, extra_visits):
    rng, start = random.Random(5), date(2020, 1, 1)
    purchases, members = [], []
    for customer in range(20_000):
        # Customers visit about once a month, sign up during a visit, and eventually churn.
        # High spenders are more likely to sign up, which introduces selection bias.
        quantity, churn_day = rng.choice([1, 4]), rng.choice([150, 250, 400, 400])
        days = [day for day in range(churn_day) if rng.random() < 1 / 30]
        purchase_days = [
            day for day in days for _ in range(quantity + (quantity > 1 and day > 200))
        ]
        if days and rng.random() < quantity / 8:
            join_day = rng.choice(days)
            members.append((customer, start + timedelta(join_day)))
            purchase_days += [
                join_day + rng.randint(1, 90) for _ in range(extra_visits)
            ]
        purchases += [
            (customer, start + timedelta(day), 1) for day in purchase_days if day < 400
        ]

    overall = overall_uplift(
        create_df(spark, "purchases", purchases),
        create_df(spark, "menu", [(1, "tea", 10)]),
        create_df(spark, "members", members),
    )
    assert overall.uplift == pytest.approx(10 * extra_visits, abs=4)
    assert 0 < overall.standard_error < 2
    assert overall.matched_members > 1000


def assert_usable_predictions(df) -> None:
    """Assert that the last column is non-null and that any scores are finite and non-negative."""
    for *_, prediction in df.collect():
        assert prediction is not None
        assert isinstance(prediction, int) or 0 <= prediction < math.inf


@pytest.mark.parametrize("name", MODELS)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name", [name for name in MODELS if name != "membership_uplift_model"]
)
def test_models_score_edge_case_and_minimal_tables(spark, tmp_path, awkward_dir, name):
    assert_usable_predictions(QUERIES[name](spark, awkward_dir))
    minimal_tables = {
        "menu": [(1, "tea", 2)],
        "purchases": [(1, "2020-11-01", 1)],
        "pizza_names": [(1, "Plain")],
        "customer_orders": [
            (1, 1, 1, "", "", "2021-03-01 12:00:00"),
            (2, None, 1, "", "", "2021-05-30 03:00:00"),
        ],
        "runner_orders": [
            (1, 1, "2021-03-01 12:10:00", "3km", "10"),
            (2, None, "9999-05-30 03:10:00", "9" * 400, "10"),
        ],
    }
    assert_usable_predictions(
        QUERIES[name](spark, write_tables(tmp_path, minimal_tables))
    )

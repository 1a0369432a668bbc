"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import random

import pytest

from platewise.llm.urls import UrlRule, fit_url_model, classify_urls
from tests.llm.support import physical_plan, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "a.org", "/xy"),
    UrlRule("block", "org", "/xy/z"),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) rows in which gambling hosts and piracy paths are blocked.

    A gambling term in the path represents news coverage and does not block the URL.
    """
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site = rng.choice(["casino", "poker", "daily", "museum", "garden", "forum"])
        page = rng.choice(["casino", "warez", "about", "photos", "story", "index"])
        noise = "".join(rng.choices("bcdfghjklm", k=4))
        host = f"{noise}{site}{rng.randrange(99)}.example"
        url = f"https://{host}/{page}-{rng.randrange(9999)}?q=poker"
        rows.append((url, site in ("casino", "poker") or page == "warez"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, False),
        ("no scheme", False),
        ("https://casino.example/", None),
    ]
    labelled = with_conflicting_columns(
        create_df(
            spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1, 300) * 2 + edge_cases
        ),
        "id features",
    )
    return fit_url_model(labelled)


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    classified = classify_urls(
        create_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 500)), model
    )
    assert "Exchange" not in physical_plan(classified)
    rows = classified.collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 0.99 * 500
    assert all(row.rule is None and 0 <= row.block_score <= 1 for row in rows)


def test_parsing_and_rules_handle_edge_case_urls_and_conflicting_columns(spark, model):
    long_path = "/" + "story/" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("http://WWW.Example.NET/En/", "www.example.net", "/En/", "net/", "block"),
        (
            "x://casino.example.net/en/?a",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/#/x", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://daily.net?/en/", "daily.net", "", None, "allow"),
        ("http://ÄB.net:80/x", "Äb.net:80", "/x", None, "allow"),
        ("a\nb://c\nd/e\nf://g.net/", "c\nd", "/e\nf://g.net/", None, "allow"),
        ("http://a.org/xy/z", "a.org", "/xy/z", "org/xy/z", "block"),
        ("http://poker.example/", "poker.example", "/", None, "block"),
        (f"http://daily.example{long_path}", "daily.example", long_path, None, "allow"),
    ] * 2
    pages = create_df(spark, "url string", [row[:1] for row in expected])
    classified = classify_urls(
        with_conflicting_columns(pages, "host path rule verdict block_score"),
        model,
        RULES,
    )
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_training_sample_respects_max_examples(spark):
    labelled = create_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(3, 200))
    assert len(fit_url_model(labelled, max_examples=1, l1=0).buckets) < 3 * 40


def test_handles_empty_input_and_rejects_invalid_rule_verdict(spark):
    untrained_model = fit_url_model(create_df(spark, LABELLED_URL_SCHEMA, []))
    pages = create_df(spark, "url string", [("http://poker.example/",)])
    classified = classify_urls(pages, untrained_model)
    assert collect_rows(classified.select("block_score", "verdict")) == [(0.5, "allow")]
    assert classify_urls(pages.limit(0), untrained_model, RULES).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, untrained_model, [UrlRule("deny", "net")])

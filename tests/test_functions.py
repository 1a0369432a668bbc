"""Tests for text parsing and wall-clock time arithmetic. The malformed inputs are synthetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, weekday

from platewise.functions import text, times
from tests.support import create_df, collect_rows, settings

PARSER_CASES = {
    "ids": (
        text.parse_ids,
        {
            "14, 3": [14, 3],
            "07 ,7,7": [7, 7, 7],
            "4,,n/a,7x,5": [4, 5],
            "3\n": [],
            "-3, 3 4": [],
            "9" * 19: [],
            "null": [],
            None: [],
        },
    ),
    "km": (
        text.parse_km,
        {
            "6.3km": 6.3,
            " 7 km ": 7.0,
            "-1": -1.0,
            "5 KM": None,
            "3,4km": None,
            "1e3": None,
        },
    ),
    "metres": (
        text.parse_metres,
        {"16.1km": 16100.0, "0.0005": 0.5, "7e": None, "km": None},
    ),
    "minutes": (
        text.parse_minutes,
        {"9mins": 9, "105": 105, "00": 0, " 25": None, "1234567890": None, "": None},
    ),
    "two digits": (
        lambda column: text.parse_minutes(column, two_digits=True),
        {"9 mins": None, "105": 10, "00 mins": 0, "null": None},
    ),
    "timestamp": (
        text.parse_timestamp,
        {
            "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
            "2021-02-30 10:00:00": None,
            "2021-03-14T02:30:00": None,
            "2021-03-14": None,
        },
    ),
    "recorded": (
        text.is_recorded,
        {"": True, "NULL": True, "null": False, None: False},
    ),
    "present": (
        text.is_present,
        {" ": True, "NULL": True, "": False, "null": False, None: False},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parsers(spark, kind, ansi):
    parser, expected = PARSER_CASES[kind]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_df(spark, "text string", [(value,) for value in expected])
        assert dict(df.select("text", parser(col("text"))).collect()) == expected


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2021-01-01 10:00:50", "2021-01-01 10:10:10", 10),
        ("2021-01-01 10:10:10", "2021-01-01 10:00:50", -10),
        ("2021-03-14 01:55:00", "2021-03-14 02:05:00", 10),
        ("2020-11-01 00:30:00", "2020-11-01 02:30:00", 120),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00", 1),
    ],
)
def test_minutes_between_counts_wall_clock_minute_boundaries(
    spark, start, end, minutes
):
    df = create_df(spark, "a timestamp_ntz, b timestamp_ntz", [(start, end)])
    assert collect_rows(df.select(times.minutes_between(col("a"), col("b")))) == [
        (minutes,)
    ]


def test_parse_ids_matches_python_reference(spark):
    rng = random.Random(6)
    pieces = [
        "1",
        "07",
        "9" * 17,
        ",",
        ",",
        ",",
        " ",
        " ",
        "\n",
        "\t",
        "-",
        "x",
        "null",
        "٣",
    ]
    inputs = {"".join(rng.choices(pieces, k=rng.randrange(10))) for _ in range(5000)}

    def parse_ids_reference(value: str) -> list[int]:
        tokens = [token.strip(" ") for token in value.split(",")]
        return [int(t) for t in tokens if t.isascii() and t.isdigit() and len(t) <= 18]

    df = create_df(spark, "text string", [(value,) for value in inputs])
    parsed = dict(df.select("text", text.parse_ids(col("text"))).collect())
    assert parsed == {value: parse_ids_reference(value) for value in inputs}


def test_date_parts_ignore_session_time_zone(spark):
    ts_col = col("time")
    date_parts = create_df(
        spark, "time timestamp_ntz", [("2021-03-14 02:30:00",)]
    ).select(
        times.hour_start(ts_col),
        times.hour_of_day(ts_col),
        times.weekday_name(weekday(ts_col)),
        times.iso_week(ts_col),
        times.week_start(ts_col, "2021-04-02"),
        times.month_start(ts_col),
    )
    assert collect_rows(date_parts) == [
        (datetime(2021, 3, 14, 2), 2, "Sun", 10, date(2021, 3, 12), date(2021, 3, 1))
    ]


def test_as_date_rejects_malformed_date(spark):
    with pytest.raises(ValueError):
        times.as_date("31/01/2021")

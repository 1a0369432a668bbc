"""Small edge-case tables with nulls, ties, duplicates and malformed values.

All values, including the malformed strings, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

MAX_ID = 2**63 - 1

LIST_TOKENS = (
    *("1", "2", "3", "4", "5", "6", "7", "10", "11") * 3,
    *("007", "0", "99", "9" * 18, "9" * 19),
    *("", " ", "null", "NULL", "7x", "-3", "+3", "3.0", "3 4", "3\n", "\t3", "٣"),
)
DISTANCES = (
    *(
        "5km",
        "6.3 km",
        "7",
        "0km",
        "14.9km",
        "15",
        "-2.5km",
        " 4 km ",
        "1km2",
        "kkmm3",
        "km",
    ),
    *(
        "5 KM",
        "3,4km",
        ".5",
        "5.",
        "1e3",
        "NaN",
        "4\n",
        "\t4",
        "",
        "null",
        "NULL",
        None,
    ),
)
DURATIONS = (
    *(
        "9mins",
        "31 minutes",
        "105",
        "20",
        "00 mins",
        "0",
        "600 min",
        "3000",
        "12.5 mins",
        "07",
    ),
    *(
        "999999999",
        "1234567890",
        " 25 mins",
        "about 20",
        "-5",
        "٢٥",
        "\n25",
        "",
        "null",
        None,
    ),
)
INVALID_PICKUP_TIMES = (
    *(
        "2021-02-30 10:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 23:59:60",
        "2021-1-1 10:00:00",
    ),
    *(
        "2021-01-01T10:00:00",
        "2021-01-01 10:00:00.5",
        "2021-01-01 10:00:00\n",
        "2021-01-01",
    ),
    *("pending", "NULL", "", "null", "null", "null", None, None),
)
BUSY_DAYS = (date(2020, 8, 28), date(2021, 1, 24), date(2021, 1, 24), date(2021, 4, 1))
# Covers an ISO year boundary, both New York DST transitions and a month boundary.
BUSY_TIMES = (
    datetime(2020, 11, 1, 0, 30),
    datetime(2020, 12, 31, 22, 30),
    datetime(2021, 1, 3, 22, 30),
    datetime(2021, 3, 14, 1, 0),
    datetime(2021, 3, 31, 22, 30),
    datetime(2021, 5, 31, 22, 30),
)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all ten tables. Only unique keys and identical rating duplicates are guaranteed."""
    rng = random.Random(seed)
    return {
        **_generate_loyalty_tables(rng),
        **_pizza_dimensions(),
        **_generate_pizza_activity(rng),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.07 else value


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_loyalty_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_date() -> date:
        return rng.choice(BUSY_DAYS) + timedelta(days=rng.randrange(10))

    customers = [*range(-1, 28), MAX_ID, -MAX_ID - 1]
    products = [*range(1, 11), -1, MAX_ID]
    purchases = [
        (
            _maybe_null(
                rng, rng.choice([1, rng.choice(customers), rng.choice(customers)])
            ),
            _maybe_null(rng, random_date()),
            _maybe_null(rng, rng.choice(products)),
        )
        for _ in range(300)
    ]
    purchases += [(40, None, 1), (41, "2021-01-25", 5)]
    purchases += [(42, "2021-01-25", 10), (42, "2021-02-01", 1)]
    members = [
        (customer_id, _maybe_null(rng, random_date())) for customer_id in customers[::2]
    ]
    return {
        "purchases": _with_duplicates(rng, purchases),
        "members": [
            *members,
            *((customer_id, "2021-01-20") for customer_id in (40, 41, 42, 43)),
        ],
        "menu": [
            (1, "sushi", "9.99"),
            (2, "sushi", "0.10"),
            (3, "Sushi", "14.20"),
            (4, "sushi ", "0.00"),
            (5, "udon", None),
            (6, None, "3.33"),
            (7, "café", "2.50"),
            (8, "cafe\N{COMBINING ACUTE ACCENT}", "2.50"),
            (-1, "voucher", "-5.00"),
            (MAX_ID, "", "9999999999.99"),
            (50, "never sold", "1.00"),
        ],
    }


def _pizza_dimensions() -> dict[str, list[tuple]]:
    return {
        "pizza_names": [
            (1, "Meatlovers"),
            (2, "meatlovers"),
            (3, "Garden"),
            (4, "Garden"),
            (5, None),
            (6, ""),
            (20, "never ordered"),
        ],
        "pizza_recipes": [
            (1, "10, 2, 4, 2"),
            (2, "3,4,99"),
            (3, None),
            (4, "5"),
            (6, "junk, 11"),
            (7, " 01 , 6"),
        ],
        "pizza_toppings": [
            (0, "\U0001f336"),
            (1, "Olive"),
            (2, "BBQ"),
            (3, "Basil"),
            (4, 'Cook\'s "salt", smoked\\'),
            (5, None),
            (6, "Olive"),
            (7, "Ａnchovy"),
            (10, "rocket"),
            (11, ""),
        ],
    }


def _generate_pizza_activity(rng: random.Random) -> dict[str, list[tuple]]:
    def random_id_list() -> str | None:
        if rng.random() < 0.45:
            return rng.choice(["", "null", None])
        return rng.choice([",", ", ", " , "]).join(
            rng.choices(LIST_TOKENS, k=rng.randint(1, 5))
        )

    order_lines, deliveries, ratings = [], [], []
    for order_id in [*range(-2, 220), MAX_ID]:
        area = rng.randrange(6)
        customer_id = 4 * area + rng.randrange(5)
        order_time = rng.choice(BUSY_TIMES) + timedelta(minutes=10 * rng.randrange(30))
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 6])):
            line_time = order_time + timedelta(
                seconds=rng.choice([0, 0, 0, 50.75, 4000])
            )
            order_lines.append(
                (
                    _maybe_null(rng, order_id),
                    _maybe_null(rng, customer_id if rng.random() < 0.95 else 30),
                    _maybe_null(rng, rng.randint(1, 8)),
                    random_id_list(),
                    random_id_list(),
                    _maybe_null(rng, line_time),
                )
            )
        wait_seconds = rng.choice([-590, 600, 1200, 1800, 1859, 1860, 3600])
        pickup_time = str(order_time + timedelta(seconds=wait_seconds))
        if rng.random() < 0.93:
            deliveries.append(
                (
                    order_id,
                    _maybe_null(rng, 2 * area + rng.randrange(2)),
                    (
                        pickup_time
                        if rng.random() < 0.75
                        else rng.choice(INVALID_PICKUP_TIMES)
                    ),
                    rng.choice(DISTANCES + DISTANCES[:8] * 2),
                    rng.choice(DURATIONS + DURATIONS[:8] * 2),
                )
            )
        for _ in range(rng.choice([0, 1, 1, 3])):
            ratings.append(
                (
                    len(ratings),
                    _maybe_null(rng, order_id),
                    _maybe_null(rng, customer_id),
                    _maybe_null(rng, rng.choice([0, 1, 2, 3, 4, 4, 5, 5, 6])),
                    _maybe_null(
                        rng, order_time + timedelta(days=rng.choice([1, 1, 200]))
                    ),
                    rng.choice([None, None, "", 'said "cold"\nagain']),
                )
            )
    first_signup = date(2020, 12, 20)
    return {
        "customer_orders": _with_duplicates(rng, order_lines),
        "runner_orders": deliveries,
        "runner_ratings": _with_duplicates(rng, ratings),
        "runners": [
            (n, _maybe_null(rng, first_signup + timedelta(days=n)))
            for n in range(2, 22)
        ],
    }

"""Small synthetic test tables covering edge cases in the input data."""

import itertools
import json
import random
from datetime import date, timedelta

from tenorline.conventions import INDICATOR_NAMES, STANDARD_TENORS
from tests.support import make_body, at_minute

MATURITIES = [tenor.maturity for tenor in STANDARD_TENORS]

# Economy 2 has no short leg, 3 has unknown maturities, 4 extreme values and 6 no catalog entry.
CURVES = {
    1: MATURITIES,
    2: ["3M", "1Y", "10Y", "30Y"],
    3: [*MATURITIES[1:9], "10y", "15Y", "Ü", "\U0001f4c8", "￮", ""],
    4: MATURITIES,
    6: MATURITIES[:9],
    -7: ["3M", "2Y", "5Y", "10Y"],
}

NUMBERS = [
    "1.005",
    "-1.005",
    " 2.5 ",
    "+.5",
    "3.",
    "1e0",
    "25E-1",
    "0",
    "0.00",
    "-0.004",
    "1.00",
]
EDGE_NUMBERS = [
    "9999.994",
    "9999.995",
    "-10000",
    "99999999.994",
    "99999999.995",
    "1e12",
]
INVALID_NUMBERS = [
    None,
    "",
    " . ",
    "..",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "1,5",
    "١",
    "1\n",
    "1e999",
]

# Intentionally malformed response bodies.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"observations": []}]',
    "<html>Back soon</html>",
    '{"observations": [{"date": "2020-01-02", "value": "1"}',
    '{"observations": [{"date": "2020-01-02", "value": "1"}]} trailing',
    '{"observations": []}{"observations": []}',
    '{"observations": [{"date": "2020-01-02", "value": "1"}]}],"seal":1} junk',
    "{'observations': []}",
    '{"observations": null}',
    '{"observations": {"date": "2020-01-02", "value": "1"}}',
    '{"observations": "none"}',
]

EDGE_CASE_BODIES = [
    "{}",
    '{"observations": []}',
    '\n {"count": 1,\r\n "observations": [{"x": [1], "value": "1.5", "date": "2020-01-02"}]}\n',
    '{"observations": [{"date": "2020-01-02", "value": "1"}, 7, null]}',
    '{"observations": [7]}',
    '{"observations": [{"date": "2020-01-02"}]}',
    '{"observations": [{"value": "1"}]}',
    '{"observations": [{"value": "."}]}',
    make_body(("1959-12-31", "1")),
    make_body(("1959-12-31", "x"), ("2020-01-02", "1")),
    make_body(("2020-01-02", "."), ("2020-01-02", "1"), ("junk", ".")),
    make_body(("2020-01-02", "1"), ("2020-01-02", "1e9")),
    *(
        make_body((day, "1"))
        for day in ["2023-02-29", "2020-1-2", "2020-01-02 ", "2020-01-02T00:00"]
    ),
    *(make_body(("2020-01-02", value)) for value in EDGE_NUMBERS + INVALID_NUMBERS),
]

EDGE_CASE_IDS = [
    "_hidden",
    ".dot",
    "a/b",
    "../up",
    "50%25+x y",
    "ünï",
    "a.json",
    "q?x&y#z",
    "c:d",
    "[*]",
]


def _generate_dates() -> list[date]:
    """Return historical dates, monthly dates with gaps, and daily ranges ending on leap days."""
    monthly = [
        date(year, month, 2)
        for year in range(2017, 2024)
        for month in (1, 2, 3, 5, 8, 12)
    ]
    daily = [
        date(year, 2, 29) - timedelta(n)
        for year in (1968, 2020, 2024)
        for n in range(40)
    ]
    edge_cases = [
        date(2019, 2, 28),
        date(2019, 3, 1),
        date(2022, 2, 28),
        date(2023, 3, 3),
    ]
    historical = [
        date(1958, 1, 1),
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2007, 12, 1),
    ]
    return sorted({*monthly, *daily, *edge_cases, *historical})


def _generate_yields(rng: random.Random) -> list[tuple]:
    typical_values = ["-0.50", "0.00", "0.01", "0.50", "0.55", "1.00", "2.33"]
    extreme_values = [*typical_values, "9999.99", "-9999.99", "-100"]
    return [
        (
            economy,
            day,
            maturity,
            rng.choice(extreme_values if economy == 4 else typical_values),
        )
        for economy, maturities in CURVES.items()
        for day in _generate_dates()
        if rng.random() < 0.9
        for maturity in maturities
        if rng.random() < 0.88
    ]


def _generate_indicators(rng: random.Random) -> list[tuple]:
    value_generators = {
        1: lambda: rng.randint(-200, 900) / 100,
        3: lambda: rng.choice([0, 1, 2]),
        4: lambda: rng.randint(-9_999_999_999, 9_999_999_999) / 100,
        6: lambda: 2.1,
    }
    rows = [
        (economy, day, f"{economy}-{name}", name, generate_value())
        for economy, generate_value in value_generators.items()
        for name in (*INDICATOR_NAMES, "Unemployment", "10Y")
        for day in _generate_dates()[30:110]
        if rng.random() < 0.9
    ]
    short_series_rows = [
        (-7, day, "x", name, index**3)
        for length, name in enumerate(INDICATOR_NAMES, 1)
        for index, day in enumerate(_generate_dates()[:length])
    ]
    return rows + short_series_rows


def _generate_payloads(rng: random.Random, series_ids: list[str]) -> list[tuple]:
    def make_history_body() -> str:
        days = rng.sample(_generate_dates(), 120)
        return make_body(
            *((day.isoformat(), rng.choice([*NUMBERS, "."])) for day in days)
        )

    statuses = [200] * 12 + [500, None]
    return [
        (id_, at_minute(0), rng.choice(statuses), make_history_body())
        for id_ in series_ids
        if rng.random() < 0.95
    ]


def _generate_responses(rng: random.Random, catalog: list[tuple]) -> list[tuple]:
    rows = []
    polled_ids = [row[0] for row in catalog if row[1] in (2, 5, -7)] + ["stray"]
    for run_minute, series_id in itertools.product(range(0, 1800, 45), polled_ids):
        latest_obs = rng.choice(["2025-11-27", "2025-11-28"]), rng.choice(
            [*NUMBERS, ".", "12345.675"]
        )
        body = json.dumps(
            json.loads(make_body(latest_obs, ("2025-11-26", "junk"))), indent=1
        )
        if rng.random() < 0.05:
            body = rng.choice(MALFORMED_BODIES + EDGE_CASE_BODIES)
        status = rng.choice([200] * 40 + [429, None])
        delay = rng.choice([0, 0, 0, 0.01, 15, 200])
        row = (
            series_id,
            at_minute(run_minute),
            at_minute(run_minute + delay),
            status,
            body,
        )
        rows += [row] * rng.choice([1] * 30 + [0, 2, 3])
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random, series_ids: list[str]) -> list[tuple]:
    series_ids = (
        series_ids
        + [id_ for id_ in series_ids if id_.endswith(("-10Y", "-2Y"))] * 8
        + ["1-10Y ", "stray"]
    )
    days = [
        None,
        date(1958, 1, 1),
        *(date(2024, 2, 25) + timedelta(n) for n in range(10)),
    ]
    values = NUMBERS * 5 + ["."] * 10 + EDGE_NUMBERS + INVALID_NUMBERS
    timestamps = [at_minute(n) for n in (0, 1, 1439.99, 1440, 1441, 4400, 10000)]
    rows = [
        (
            seq,
            rng.choice(series_ids),
            rng.choice(days),
            rng.choice(values),
            rng.choice(timestamps),
        )
        for seq in rng.sample(range(-500, 5000), 1500)
    ]
    rows += [(9000, "stray", None, None, at_minute(20000)), *rng.choices(rows, k=200)]
    rng.shuffle(rows)
    return rows


def _generate_price_levels(rng: random.Random) -> list[tuple]:
    days = [
        *_generate_dates()[::2],
        date(1959, 1, 1),
        date(1960, 1, 1),
        date(2023, 2, 28),
        date(2024, 2, 29),
    ]
    values = ["200", "202.00001", "-3", "0.0000005", "999999999999.999999", "1e12", "."]
    rows = [
        (economy, basket, day, rng.choice(values + NUMBERS + INVALID_NUMBERS[:4]))
        for economy, basket in itertools.product((1, 2), ("food", "Food", "cafés"))
        for day in sorted(set(days))
    ]
    return rows + rng.choices(rows, k=40)


def _generate_events(rng: random.Random) -> list[tuple]:
    days = [None, date(1900, 1, 1), date(2030, 1, 1)] * 20
    days += [
        day + timedelta(offset)
        for day in _generate_dates()
        for offset in (-30, 0, 0, 1, 30)
    ]
    rows = [
        (rng.choice([*CURVES, 5, 99]), "event", rng.choice(days)) for _ in range(150)
    ]
    return [(event_id, *row) for event_id, row in enumerate(rows + rows[:30])]


def _generate_recessions(rng: random.Random) -> list[tuple]:
    rows = [(-7, date(2021, 3, 2), None), (1, date(1971, 12, 31), date(1960, 1, 1))]
    for economy in (1, 1, 1, 3, 3, 4, 4, 99):
        start = rng.choice(_generate_dates()[35:100])
        rows.append((economy, start, start + timedelta(rng.choice([0, 5, 400]))))
    return rows + rows[2:5]

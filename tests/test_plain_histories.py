"""Parity tests for the Arrow and Spark history parsers on synthetic and corrupted payloads."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, to_json

from tenorline.functions.plain_histories import plain_points
from tenorline.operators import payloads
from tests.support import (
    assert_same_rows,
    make_body,
    make_df,
    at_minute,
    collect_sorted,
    make_series,
)

VALID_BODY = make_body(
    ("2020-01-02", "1.005"), ("2020-01-03", "."), ("2020-01-06", "-1.005")
)


def assess(spark, bodies: list[str | None], status: int | None = 200):
    series_keys = [
        (economy, "2Y" if economy % 2 else "cpi_yoy") for economy in range(len(bodies))
    ]
    responses = [
        (f"{i}-{name}", at_minute(0), status, bodies[i]) for i, name in series_keys
    ]
    catalog_df = make_df(
        spark,
        "series_catalog",
        [row for key in series_keys for row in make_series(*key)],
    )
    return payloads.validate_histories(
        make_df(spark, "history_payloads", responses), catalog_df
    )


def make_edge_case_bodies() -> list[str | None]:
    days = [
        f"{year}-{month:02}-{day:02}"
        for year in ("0000", "1500", "1900", "1996", "2000", "2023", "2100")
        for month in range(14)
        for day in (0, 1, 28, 29, 30, 31, 32)
    ]
    values = [
        "-0.004",
        "-0.005",
        "0.00499999999",
        "9999.995",
        "9999999.995",
        "99999999.995",
    ]
    values += ["007", "+1", "1.", ".5", ".", "", " 1", "1e2", "1,2", "NaN", None, 1]
    observation = {
        "realtime_start": "[{",
        "value": "2",
        "date": "2020-01-02",
        "source": "a, b",
    }
    rng = random.Random(1)
    fuzzed_bodies = [
        VALID_BODY[:pos]
        + rng.choice(['"', *"{}[],:\\ \n\f0-.é", ""])
        + VALID_BODY[pos + rng.randrange(2) :]
        for pos in [*range(len(VALID_BODY) + 1)] * 6
    ]
    return [
        *(make_body((day, "1")) for day in days),
        *(make_body(("2020-01-02", value)) for value in values for _ in range(2)),
        *fuzzed_bodies,
        *(
            None,
            "",
            "{}",
            make_body(),
            VALID_BODY * 2,
            make_body(*[("2020-01-02", "1")] * 2),
        ),
        VALID_BODY[:-1] + ', "observations": 1}',
        VALID_BODY.replace('"value"', '"date": "2021-01-04", "value"', 1),
        '{"units": "lin", "units": 1, ' + VALID_BODY[1:],
        json.dumps(
            {"count": 1, "observations": [observation], "units": "lin"}, indent="\t"
        ),
    ]


def test_arrow_and_spark_parsers_return_same_statuses_and_points(spark, monkeypatch):
    bodies = make_edge_case_bodies()
    points_json = to_json("points")
    arrow_df = assess(spark, bodies).withColumn("points", points_json)
    monkeypatch.setattr(payloads, "plain_points", lambda _: lit(None))
    assert_same_rows(arrow_df, assess(spark, bodies).withColumn("points", points_json))


def test_fast_path_parses_plain_history_without_fallback(spark, monkeypatch):
    null_observations = lit(None).cast("array<struct<date: string, value: string>>")
    monkeypatch.setattr(payloads, "observations", lambda _: null_observations)
    observations_df = payloads.explode_observations(assess(spark, [VALID_BODY]))
    expected = [("2020-01-02", "1.01"), ("2020-01-06", "-1.01")]
    assert collect_sorted(observations_df, "obs_date", "obs_value") == expected


def test_fast_path_returns_null_for_malformed_or_null_bodies(spark):
    bodies_df = spark.createDataFrame(
        [(VALID_BODY[:-1],), (None,), (VALID_BODY,)], "body string"
    ).coalesce(1)
    null_flags_df = bodies_df.select(plain_points(col("body")).isNull())
    assert [flag for (flag,) in null_flags_df.collect()] == [True, True, False]


@pytest.mark.parametrize(
    "status, expected",
    [
        (200, ("loaded", 2, "2020-01-02", "2020-01-06")),
        (500, ("http_error", 0, None, None)),
    ],
)
def test_load_report_does_not_require_points_column(spark, status, expected):
    report = payloads.load_report(assess(spark, [VALID_BODY], status).drop("points"))
    assert collect_sorted(report) == [("0-cpi_yoy", *expected)]

"""Landed responses: failures, quarantine reasons, lenient values, time zones, fetch health."""

from __future__ import annotations

import json

from hourcast.schema import RAW_RESPONSE_SCHEMA
from hourcast.sources import responses as S
from tests.builders import ts

TIMES = ["2026-06-01T00:00", "2026-06-01T01:00", "2026-06-01T02:00"]


def body(**over):
    """A made-up forecast body for tests; keyword arguments replace or drop fields."""
    hourly = {"time": TIMES, "temperature_2m": [1.5, 2.5, 3.5], "weather_code": [3, 51, 3],
              "precipitation": [0, 0.25, 0]}
    doc = {"latitude": 52.25, "longitude": -1.5, "elevation": 88.0, "hourly": hourly}
    for k, v in over.items():
        if k.startswith("h_"):
            hourly[k[2:]] = v
        elif v is None:
            doc.pop(k, None)
        else:
            doc[k] = v
    return json.dumps(doc)


def raw(spark, bodies, errors=None, run_ids=None):
    rows = []
    for i, b in enumerate(bodies):
        err = (errors or {}).get(i)
        rows.append((i + 1, (run_ids or {}).get(i, 1), f"L{i % 2}", ts(2026, 6, 1, 0, i),
                     ts(2026, 6, 1, 0, i, 1), 500 if err else 200, err, None if err else b))
    return spark.createDataFrame(rows, RAW_RESPONSE_SCHEMA)


def test_quarantine_reasons_in_order(spark):
    bad = [
        '{"latitude": 52.25, "hourly": {"time": [',  # truncated JSON, made up for the test
        body(hourly=None),
        body(latitude=None),
        body(h_precipitation=[0, 1]),
        json.dumps({"latitude": 1, "longitude": 2,
                    "hourly": {"time": TIMES, "Wind Speed": [1, 2, 3], "wind_speed ": [1, 2, 3]}}),
        body(h_weather_code=[3, 3.5, 3]),
        body(h_weather_code=["3.0", 3, None]),
        body(latitude="52.25"),
    ]
    got = {r["response_id"]: r["reason"] for r in S.quarantine_responses(raw(spark, bad)).collect()}
    assert got == {1: "unparsable_json", 2: "no_hourly", 3: "no_coordinates",
                   4: "unequal_lengths", 5: "name_collision", 6: "non_integral_code",
                   8: "no_coordinates"}


def test_lenient_values_and_absent_fields(spark):
    b = body(elevation=None, h_temperature_2m=[1.5, "x", None],
             h_precipitation=["", "NaN", "2"], h_weather_code=["3.0", "1d", "n/a"])
    rows = S.clean_responses(raw(spark, [b])).orderBy("pos").collect()
    assert [r["temperature_2m"] for r in rows] == [1.5, None, None]
    assert [r["precipitation"] for r in rows] == [None, None, 2.0]
    assert [r["weather_code"] for r in rows] == [3, None, None]
    assert all(r["elevation_m"] is None and r["surface_pressure"] is None for r in rows)


def test_spellings_are_normalised(spark):
    b = json.dumps({"latitude": 1, "longitude": 2,
                    "hourly": {"time": TIMES, " Temperature_2m": [1, 2, 3],
                               "Wind Speed_10m ": [4, 5, 6]}})
    r = S.clean_responses(raw(spark, [b])).orderBy("pos").first()
    assert (r["temperature_2m"], r["wind_speed_10m"]) == (1.0, 4.0)
    parsed = S.parse_responses(raw(spark, [b])).first()
    assert parsed["variables"] == ["temperature_2m", "wind_speed_10m"] and parsed["n_hours"] == 3


def test_first_row_per_key_within_a_run(spark):
    b1 = body(h_temperature_2m=[1.0, 1.0, 1.0])
    b2 = body(h_temperature_2m=[2.0, 2.0, 2.0])
    df = raw(spark, [b1, "", b2], run_ids={0: 1, 1: 1, 2: 1})
    df = df.withColumn("location_name", df["location_name"].substr(1, 1))  # same tag for all
    rows = S.clean_responses(df).collect()
    assert len(rows) == 3 and all(r["temperature_2m"] == 1.0 for r in rows)


def test_london_wall_clock_time(spark):
    times = ["2026-03-29T00:00", "2026-03-29T01:00", "2026-03-29T02:00",
             "2026-10-25T01:00", "2026-06-01T12:00", "bad"]
    b = json.dumps({"latitude": 1, "longitude": 2,
                    "hourly": {"time": times, "temperature_2m": list(range(6))}})
    rows = S.flatten_responses(raw(spark, [b]), "Europe/London").orderBy("pos").collect()
    got = [None if r["time"] is None else r["time"].strftime("%m-%d %H") for r in rows]
    assert got == ["03-29 00", "03-29 01", "03-29 01", "10-25 00", "06-01 11", None]


def test_failures_and_health(spark):
    df = raw(spark, [body(), body(), body(), body()], errors={2: "HTTPError: 500", 3: "Timeout"})
    split = S.split_fetch_failures(df)
    assert [r["response_id"] for r in split.failures.collect()] == [3, 4]
    health = {r["location_name"]: r for r in S.fetch_health(df).collect()}
    assert (health["L0"]["attempts"], health["L0"]["failures"],
            health["L0"]["consecutive_failures"]) == (2, 1, 1)
    only_failed = raw(spark, [body()], errors={0: "Timeout"}, run_ids={0: 9})
    assert [r["run_id"] for r in S.split_fetch_failures(only_failed).failed_runs.collect()] == [9]

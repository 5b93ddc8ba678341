"""Response decoding against a plain-Python reading of every landed body (json module)."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from hourcast.sources import responses as S
from hourcast.sources.tables import read_table

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")
MEASURES = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m",
            "wind_direction_10m", "weather_code", "surface_pressure"]


def norm(k):
    return re.sub(r"^\s+|\s+$", "", k.lower()).replace(" ", "_")


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def lenient(v):
    if is_number(v):
        return float(v)
    if isinstance(v, str) and PLAIN.match(v):
        return float(v)
    return None


def read_time(v):
    if not isinstance(v, str) or not TIME.match(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def decode(body):
    """(reason, doc) for one usable body, following the quarantine rules in order."""
    try:
        doc = json.loads(body, parse_constant=lambda c: {"NaN": math.nan}.get(c))
    except ValueError:
        return "unparsable_json", None
    if not isinstance(doc, dict):
        return "unparsable_json", None
    hourly = doc.get("hourly")
    times = None
    if isinstance(hourly, dict):
        for k, v in hourly.items():
            if norm(k) == "time":
                times = v if isinstance(v, list) else None
                break
    if not isinstance(hourly, dict) or times is None:
        return "no_hourly", doc
    if not is_number(doc.get("latitude")) or not is_number(doc.get("longitude")):
        return "no_coordinates", doc
    if any(not isinstance(v, list) or len(v) != len(times) for v in hourly.values()):
        return "unequal_lengths", doc
    names = [norm(k) for k in hourly]
    if len(set(names)) < len(names):
        return "name_collision", doc
    codes = {norm(k): v for k, v in hourly.items()}.get("weather_code") or []
    if any(lenient(c) is not None and lenient(c) != math.floor(lenient(c)) for c in codes):
        return "non_integral_code", doc
    return None, doc


def landed(data_dir):
    con = duckdb.connect()
    return con.execute(f"SELECT response_id, run_id, location_name, received_at, error, body "
                       f"FROM '{data_dir}/raw_responses.parquet'").fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, read_table(spark, data_dir, "raw_responses")


def test_quarantine_and_parse_match(tables):
    data_dir, raw = tables
    expected_q, expected_p = {}, {}
    for rid, run, name, _, error, body in landed(data_dir):
        if error is not None or body is None:
            continue
        reason, doc = decode(body)
        if reason:
            expected_q[rid] = reason
        if doc is not None:
            hourly = doc.get("hourly") if isinstance(doc.get("hourly"), dict) else {}
            times = next((v for k, v in hourly.items() if norm(k) == "time"), None)
            coords = [float(doc[c]) if is_number(doc.get(c)) else None
                      for c in ("latitude", "longitude", "elevation")]
            expected_p[rid] = (sorted(norm(k) for k in hourly if norm(k) != "time"),
                               reason is None, *coords,
                               len(times) if isinstance(times, list) else None)
    got_q = {r["response_id"]: r["reason"] for r in S.quarantine_responses(raw).collect()}
    assert got_q == expected_q
    got_p = {r["response_id"]: (list(r["variables"]), r["is_valid"], r["latitude"],
                                r["longitude"], r["elevation_m"], r["n_hours"])
             for r in S.parse_responses(raw).collect()}
    assert got_p == expected_p


def test_variable_spellings_match(tables, spark):
    data_dir, raw = tables
    counts = {}
    for rid, run, name, _, error, body in landed(data_dir):
        if error is not None or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("hourly"), dict):
            for k in doc["hourly"]:
                counts[k] = counts.get(k, 0) + 1
    variables = read_table(spark, data_dir, "forecast_variables")
    enabled = {r["variable"] for r in variables.filter("enabled").collect()} | {"time"}
    expected = {k: (norm(k), n, norm(k) in enabled) for k, n in counts.items()}
    got = {r["raw_name"]: (r["normalised_name"], r["responses"], r["is_requested"])
           for r in S.variable_name_audit(raw, variables).collect()}
    assert got == expected


def test_clean_rows_match(tables):
    data_dir, raw = tables
    expected = {}
    for rid, run, name, received, error, body in landed(data_dir):
        if error is not None or body is None:
            continue
        reason, doc = decode(body)
        if reason:
            continue
        hourly = {norm(k): v for k, v in doc["hourly"].items()}
        for pos, t in enumerate(hourly["time"]):
            values = []
            for m in MEASURES:
                arr = hourly.get(m)
                v = lenient(arr[pos]) if arr is not None else None
                values.append(None if v is None else (int(v) if m == "weather_code" else v))
            key = (run, name, read_time(t))
            row = (rid, pos, *values)
            if key not in expected or row[:2] < expected[key][:2]:
                expected[key] = row
    got = {}
    rows = S.clean_responses(raw).select(
        "run_id", "location_name", F.date_format("time", "yyyy-MM-dd HH:mm").alias("t"),
        "response_id", "pos", *MEASURES).collect()
    for r in rows:
        t = dt.datetime.strptime(r["t"], "%Y-%m-%d %H:%M") if r["t"] else None
        got[(r["run_id"], r["location_name"], t)] = tuple(r[c] for c in ["response_id", "pos",
                                                                           *MEASURES])
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], k


def test_london_clean_rows_match_zoneinfo(tables):
    from zoneinfo import ZoneInfo
    london = ZoneInfo("Europe/London")
    data_dir, raw = tables
    expected = {}
    for rid, run, name, _, error, body in landed(data_dir):
        if error is not None or body is None:
            continue
        reason, doc = decode(body)
        if reason:
            continue
        times = {norm(k): v for k, v in doc["hourly"].items()}["time"]
        for pos, t in enumerate(times):
            local = read_time(t)
            # fold=0: a repeated hour takes the earlier instant; a skipped hour keeps the
            # offset in force before the change.
            when = None if local is None else (local.replace(tzinfo=london, fold=0)
                                               .astimezone(dt.timezone.utc).replace(tzinfo=None))
            key = (run, name, when)
            if key not in expected or (rid, pos) < expected[key]:
                expected[key] = (rid, pos)
    rows = S.clean_responses(raw, "Europe/London").select(
        "run_id", "location_name", F.date_format("time", "yyyy-MM-dd HH:mm").alias("t"),
        "response_id", "pos").collect()
    got = {(r["run_id"], r["location_name"],
            dt.datetime.strptime(r["t"], "%Y-%m-%d %H:%M") if r["t"] else None):
           (r["response_id"], r["pos"]) for r in rows}
    assert got == expected

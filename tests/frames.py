"""Comparing result tables from Spark and DuckDB value by value."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import time

import duckdb

# Spark hands timestamps to Python as naive local times; compare them in UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["hourly_forecasts", "forecast_batches", "raw_responses", "locations",
          "forecast_variables", "backup_lines"]


class Result:
    def __init__(self, columns, rows):
        self.columns, self.rows = list(columns), rows


def duck(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(spark_df, expected: Result, ordered: bool = False) -> None:
    cols = spark_df.columns
    assert cols == expected.columns, (cols, expected.columns)
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected.rows]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for i, (a, b) in enumerate(zip(got, exp)):
        assert a == b, f"row {i}: spark {a} != expected {b}"

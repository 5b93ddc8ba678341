"""Approximate queries against exact answers, within the error each one promises."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from hourcast import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW b AS SELECT * FROM '{data_dir}/forecast_batches.parquet'")
    con.execute(f"CREATE VIEW h AS SELECT * FROM '{data_dir}/hourly_forecasts.parquet'")
    return con.execute(sql).fetchall()


def test_distinct_keys_within_five_percent(spark, data_dir):
    exact = {r[0]: (r[1], r[2]) for r in _duck(data_dir, """
        SELECT location_name, count(*), count(DISTINCT (location_name, "time")) FROM b
        WHERE "time" IS NOT NULL GROUP BY ROLLUP (location_name)""")}
    got = {r["location_name"]: (r["rows"], r["distinct_keys"])
           for r in jobs.approx_distinct_keys(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - n) <= 0.05 * n, (k, got[k], n)


def test_distinct_locations_per_day_within_five_percent(spark, data_dir):
    exact = {r[0]: (r[1], r[2]) for r in _duck(data_dir, """
        SELECT CAST(fetched_at AS DATE), count(*), count(DISTINCT location_name) FROM b
        GROUP BY 1""")}
    got = {r["fetch_day"]: (r["rows"], r["distinct_locations"])
           for r in jobs.approx_distinct_locations_per_day(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows and abs(got[k][1] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, data_dir):
    values = {}
    for name, t in _duck(data_dir, """SELECT location_name, temperature_2m FROM h
                                      WHERE temperature_2m IS NOT NULL
                                        AND NOT isnan(temperature_2m)"""):
        values.setdefault(name, []).append(t)
    got = {r["location_name"]: r for r in jobs.approx_temperature_quantiles(spark, data_dir)
           .collect()}
    assert got.keys() == values.keys()
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[name]["n"] == n
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            v = got[name][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (name, col)

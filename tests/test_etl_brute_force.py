"""The whole ETL run against a plain-Python merge of the same landed responses, run by run."""

from __future__ import annotations

import os

import duckdb
import pytest

from hourcast import jobs
from tests.frames import _norm
from tests.test_responses_brute_force import MEASURES, decode, lenient, norm, read_time

COLUMNS = ["id", "location_name", "latitude", "longitude", "elevation_m", "time",
           *MEASURES, "fetched_at"]


def expected_run(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    stored = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in COLUMNS)} "
                         f"FROM '{data_dir}/hourly_forecasts.parquet'").fetchall()
    table = {(r[1], _norm(r[5])): list(r) for r in stored}
    max_id = max(r[0] for r in stored)
    raw = con.execute(f"SELECT response_id, run_id, location_name, received_at, error, body "
                      f"FROM '{data_dir}/raw_responses.parquet' ORDER BY run_id, response_id"
                      ).fetchall()
    summary = {}
    for run in sorted({r[1] for r in raw}):
        rows = [r for r in raw if r[1] == run]
        usable = [r for r in rows if r[4] is None and r[5] is not None]
        flat, quarantined = [], 0
        for rid, _, name, received, _, body in usable:
            reason, doc = decode(body)
            if reason:
                quarantined += 1
                continue
            hourly = {norm(k): v for k, v in doc["hourly"].items()}
            elev = doc.get("elevation")
            for pos, t in enumerate(hourly["time"]):
                vals = []
                for m in MEASURES:
                    v = lenient(hourly[m][pos]) if m in hourly else None
                    vals.append(None if v is None else (int(v) if m == "weather_code" else v))
                flat.append((rid, pos, name, float(doc["latitude"]), float(doc["longitude"]),
                             None if not isinstance(elev, (int, float)) else float(elev),
                             read_time(t), vals, received))
        kept = {}
        for row in sorted(flat, key=lambda x: (x[0], x[1])):
            kept.setdefault((row[2], row[6]), row)
        bad = not usable or any(k[1] is None or len(k[0]) > 100 for k in kept)
        inserted = updated = 0
        if not bad:
            for row in sorted(kept.values(), key=lambda x: (x[0], x[1])):
                key = (row[2], _norm(row[6]))
                if key in table:
                    table[key][6:] = [*row[7], row[8]]
                    updated += 1
                else:
                    max_id += 1
                    inserted += 1
                    table[key] = [max_id, row[2], row[3], row[4], row[5], row[6], *row[7], row[8]]
        summary[run] = (len(rows), len(rows) - len(usable), quarantined, len(flat), len(kept),
                        "rejected" if bad else "applied", inserted, updated)
    return table, summary


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_etl_run_and_summary_match_plain_python(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], name)
    table, summary = expected_run(data_dir)
    got = {r["run_id"]: tuple(r)[1:] for r in jobs.etl_run_summary(spark, data_dir).collect()}
    assert got == summary
    final = jobs.forecast_etl_run(spark, data_dir).collect()
    got_rows = sorted(tuple(_norm(x) for x in r) for r in final)
    exp_rows = sorted(tuple(_norm(x) for x in r) for r in table.values())
    assert len(got_rows) == len(exp_rows)
    assert got_rows == exp_rows

"""First loads, dump checks and repairs of the stored series on small hand-built tables."""

from __future__ import annotations

import json

from hourcast.operators.batches import forecast_history
from hourcast.sources.backup import copy_header, export_backup, verify_backup
from tests.builders import batch_rows, table_rows, ts


def dump_of(spark, table):
    lines = [copy_header(), *[r["line"] for r in export_backup(table).orderBy("id").collect()], "\\."]
    return spark.createDataFrame(list(enumerate(lines)), "line_no BIGINT, line STRING")


def test_a_dump_of_the_same_table_differs_nowhere_and_each_change_is_listed(spark):
    nan = float("nan")
    rows = [{"location_name": "a\tb", "time": ts(2026, 5, 1, h), "temperature_2m": v, "weather_code": 3}
            for h, v in enumerate([1e-7, nan, None, 4.0])]
    table = table_rows(spark, rows)
    assert verify_backup(dump_of(spark, table), table).count() == 0
    other = [dict(rows[0], time=ts(2026, 5, 2)), rows[1], dict(rows[2], temperature_2m=nan, weather_code=1), rows[3]]
    found = verify_backup(dump_of(spark, table), table_rows(spark, other)).orderBy("time").collect()
    assert [(r["status"], r["backup_id"], r["table_id"], r["changed_columns"]) for r in found] == [
        ("only_in_backup", 1, None, []), ("changed", 3, 3, ["temperature_2m", "weather_code"]),
        ("only_in_table", None, 1, [])]


def test_history_skips_repeats_and_closes_each_period(spark):
    def fetched(batch, hour, value):
        return {"batch_id": batch, "seq": batch, "pos": 0, "location_name": "a", "time": ts(2026, 5, 2),
                "temperature_2m": value, "fetched_at": ts(2026, 5, 1, hour)}
    rows = [fetched(1, 3, None), fetched(2, 1, None), fetched(3, 2, 5.0), fetched(4, 2, 6.0), fetched(5, 4, None)]
    got = forecast_history(batch_rows(spark, rows)).orderBy("version").collect()
    assert [(r["version"], r["batch_id"], r["temperature_2m"]) for r in got] == [(1, 2, None), (2, 4, 6.0), (3, 1, None)]
    assert [r["valid_to"] for r in got] == [got[1]["valid_from"], got[2]["valid_from"], None]

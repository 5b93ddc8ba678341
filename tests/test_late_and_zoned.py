"""Late batches, restores from text files, zones of responses, fetching in slices, joined names, attached weather."""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import functions as F
from hourcast.operators.attach import attach_weather
from hourcast.plans import upsert
from hourcast.schema import RAW_RESPONSE_SCHEMA
from hourcast.sources import backup
from hourcast.sources.responses import RESPONSE_ZONE, ZONES, flatten_responses
from tests.builders import UTC, batch_rows, table_rows, ts
from tests.test_responses import body


def _batch(batch, hour, temperature, fetched_day, name="A"):
    return {"batch_id": batch, "seq": batch, "pos": hour, "location_name": name, "time": ts(2026, 6, 1, hour),
            "temperature_2m": temperature, "fetched_at": ts(2026, 5, fetched_day)}


def _values(table):
    return {(r["location_name"], r["time"].hour): (r["temperature_2m"], r["fetched_at"]) for r in table.collect()}


def test_late_batches_change_only_what_no_later_fetch_has_set(spark, tmp_path):
    stored = table_rows(spark, [{"location_name": "A", "time": ts(2026, 6, 1, 0), "temperature_2m": 0.5, "fetched_at": ts(2026, 5, 9)}])
    rows = [_batch(1, 0, 1.0, 3), _batch(1, 1, 1.5, 3), _batch(2, 1, 2.0, 8), _batch(2, 2, 2.5, 8), _batch(3, 2, 3.0, 8),
            _batch(3, 0, 3.5, 9), _batch(4, 1, 4.0, 2), _batch(4, 3, 4.5, 2), _batch(5, 3, 9.0, 9, "N" * 101)]
    once = upsert.merge_late_batches(spark, str(tmp_path / "once"), stored, batch_rows(spark, rows))
    wanted = _values(once)
    assert {k: v[0] for k, v in wanted.items()} == {("A", 0): 3.5, ("A", 1): 2.0, ("A", 2): 3.0, ("A", 3): 4.5}
    for wave in (2, 4, 1, 3, 1):
        late = upsert.merge_late_batches(spark, str(tmp_path / "late"), stored, batch_rows(spark, [r for r in rows if r["batch_id"] == wave]))
    assert _values(late) == wanted
    assert late.select("id").distinct().count() == 4


def test_upsert_takes_a_batch_that_comes_after_higher_ones(spark, tmp_path):
    stored = table_rows(spark, [{"location_name": "A", "time": ts(2026, 6, 1, 3), "temperature_2m": 0.5}])
    rows = [_batch(1, 0, 1.0, 3), _batch(1, 1, 1.5, 3), _batch(1, 3, 1.7, 3), _batch(2, 1, 2.0, 2)]
    for wave in (2, 1):
        found = upsert.upsert_into_store(spark, str(tmp_path / "s"), stored, batch_rows(spark, [r for r in rows if r["batch_id"] == wave]))
    assert {k[1]: v[0] for k, v in _values(found).items()} == {0: 1.0, 1: 2.0, 3: 1.7}


def test_dump_restores_from_its_text_files(spark, tmp_path):
    table = table_rows(spark, [{"location_name": f"A\t{i}\\n\r", "time": ts(2026, 6, 1, i), "temperature_2m": i / 7, "fetched_at": ts(2026, 5, 1)}
                               for i in range(20)]).repartition(5)
    backup.write_backup(table, str(tmp_path / "dump"))
    found = backup.checked_restore(backup.read_dump(spark, str(tmp_path / "dump")))
    assert found.exceptAll(table).isEmpty() and table.exceptAll(found).isEmpty()
    merged = upsert.recover_store(spark, str(tmp_path / "s"), str(tmp_path / "dump"), batch_rows(spark, [_batch(1, 0, 9.0, 3)]))
    assert merged.count() == 21 and merged.agg(F.max("id")).first()[0] == 21


def test_hours_stay_unbroken_across_clock_changes_in_every_zone(spark):
    assert spark.range(1).select(*[F.to_utc_timestamp(F.lit("2026-06-01"), z).alias(z) for z in ZONES]).first()
    starts = {"Europe/London": dt.datetime(2026, 10, 24, 12, tzinfo=UTC), "America/New_York": dt.datetime(2026, 10, 31, 12, tzinfo=UTC),
              "Australia/Sydney": dt.datetime(2026, 4, 4, 0, tzinfo=UTC), "no such zone": dt.datetime(2026, 3, 28, 12, tzinfo=UTC)}
    rows, wanted = [], {}
    for i, (zone, start) in enumerate(starts.items()):
        real = zoneinfo.ZoneInfo(zone if "/" in zone else "Europe/London")
        wanted[i] = [start + dt.timedelta(hours=h) for h in range(40)]
        local = [t.astimezone(real).strftime("%Y-%m-%dT%H:%M") for t in wanted[i]]
        made = body(timezone=zone, h_time=local, h_temperature_2m=[1.0] * 40, h_weather_code=[1] * 40, h_precipitation=[0] * 40)
        rows.append((i, 1, zone, None, None, 200, None, made))
    found = {}
    for r in flatten_responses(spark.createDataFrame(rows, RAW_RESPONSE_SCHEMA), RESPONSE_ZONE).orderBy("pos").collect():
        found.setdefault(r["response_id"], []).append(r["time"].replace(tzinfo=UTC))
    assert found == wanted


def test_records_get_the_latest_hour_within_the_age(spark):
    table = table_rows(spark, [{"location_name": "A", "time": ts(2026, 6, 1, h), "temperature_2m": float(h)} for h in (0, 1, 5)])
    times = [None, ts(2026, 5, 31, 23), ts(2026, 6, 1, 1), ts(2026, 6, 1, 4), ts(2026, 6, 1, 4, 1), ts(2026, 6, 1, 7, 59)]
    records = spark.createDataFrame([(i, "A", t) for i, t in enumerate(times)] * 2 + [(9, "B", times[2]), (10, None, times[2])],
                                    "n INT, location_name STRING, event_time TIMESTAMP")
    found = [(r["n"], r["temperature_2m"]) for r in attach_weather(records, table).collect()]
    assert len(found) == 14 and dict(found) == {0: None, 1: None, 2: 1.0, 3: 1.0, 4: None, 5: 5.0, 9: None, 10: None}

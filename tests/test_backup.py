"""Dump lines: escaping, number and time text, lossless round trip, restore checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.sources import backup as BK
from hourcast.sources.tables import read_table
from tests.builders import table_rows, ts


def _lines(spark, table):
    data = BK.export_backup(table).select(F.col("id").alias("line_no"), "line")
    edges = spark.createDataFrame([(-1, BK.copy_header()), (10**9, BK.END_OF_DATA),
                                   (10**9 + 1, "SELECT 1;")], "line_no BIGINT, line STRING")
    return edges.unionByName(data)


def test_round_trip_keeps_awkward_text_and_numbers(spark):
    table = table_rows(spark, [
        {"location_name": "Tab\there", "time": ts(2026, 6, 1, 0), "temperature_2m": 14.2,
         "fetched_at": dt.datetime(2026, 6, 1, 0, 0, 0, 120000, tzinfo=dt.timezone.utc)},
        {"location_name": "Back\\slash\nnew\rline", "time": ts(2026, 6, 1, 1),
         "temperature_2m": float("nan"), "precipitation": 0.0001, "elevation_m": 404.0},
        {"location_name": "", "time": ts(2026, 6, 1, 2), "weather_code": 3,
         "wind_speed_10m": -0.25},
        {"location_name": "Ynys Môr’", "time": ts(2026, 6, 1, 3)},
    ])
    lines = {r["id"]: r["line"] for r in BK.export_backup(table).collect()}
    assert lines[1].split("\t")[1] == "Tab\\there"
    assert lines[1].split("\t")[6] == "14.2"
    assert lines[1].split("\t")[13] == "2026-06-01 00:00:00.12+00"
    assert lines[2].split("\t")[4] == "404" and lines[2].split("\t")[8] == "0.0001"
    assert lines[2].split("\t")[6] == "NaN"
    assert lines[2].split("\t")[1] == "Back\\\\slash\\nnew\\rline"
    assert lines[3].split("\t")[1] == "" and lines[3].split("\t")[2] == "\\N"
    back = BK.checked_restore(_lines(spark, table))
    a = table.withColumn("n", F.isnan("temperature_2m"))
    b = back.withColumn("n", F.isnan("temperature_2m"))
    cols = [c for c in a.columns if c != "temperature_2m"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert b.select(cols).exceptAll(a.select(cols)).count() == 0


def test_restore_reads_offsets_and_checks_rules(spark, data_dir):
    lines = read_table(spark, data_dir, "backup_lines")
    restored = BK.checked_restore(lines)
    assert restored.filter(F.col("time").isNull()).count() == 0
    assert restored.select("id").distinct().count() == restored.count()
    dup = spark.createDataFrame(
        [(1, BK.copy_header()),
         (2, "1\tA\t\\N\t\\N\t\\N\t2026-06-15 22:00:00+01\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N"),
         (3, "1\tB\t\\N\t\\N\t\\N\t2026-06-15 22:00:00+01\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N"),
         (4, BK.END_OF_DATA)], "line_no BIGINT, line STRING")
    row = BK.restore_backup(dup).orderBy("location_name").first()
    assert row["time"].hour == 21 or row["time"] == dt.datetime(2026, 6, 15, 21, 0)
    with pytest.raises(ValueError, match="duplicate_id"):
        BK.checked_restore(dup)


def test_export_then_restore_equals_stored_table(spark, data_dir):
    table = read_table(spark, data_dir, "hourly_forecasts")
    back = BK.checked_restore(_lines(spark, table))
    norm = [F.when(F.isnan(c), F.lit("nan")).otherwise(F.col(c).cast("string")).alias(c)
            if t == "double" else F.col(c) for c, t in table.dtypes]
    a, b = table.select(norm), back.select(norm)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_doubles_have_their_shortest_text(spark):
    values = {2e23: "2" + "0" * 23, 8.41e21: "841" + "0" * 19, -1.5e-7: "-0.00000015", 1e7: "10000000",
              12345678.25: "12345678.25", 0.001: "0.001", -2.0: "-2", float("nan"): "NaN", 1e-300: "0." + "0" * 299 + "1"}
    rows = table_rows(spark, [{"location_name": "A", "time": ts(2026, 1, 1, i), "temperature_2m": v}
                              for i, v in enumerate(values)])
    lines = [r["line"].split("\t")[6] for r in BK.export_backup(rows).orderBy("id").collect()]
    assert lines == list(values.values())

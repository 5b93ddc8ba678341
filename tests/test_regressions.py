"""Cases that once lost rows or values: tables stored as folders, late responses, extreme numbers."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hourcast import jobs
from hourcast.operators.batches import measures_nan_to_null
from hourcast.operators.ranking import number_rows
from hourcast.operators.reports import prevailing_wind
from hourcast.sources.backup import _double_text
from hourcast.sources.responses import fetch_latency
from hourcast.sources.tables import read_table
from hourcast.streaming.jobs import batch_stream, hourly_ingest_counts


def test_streams_read_folder_tables_and_no_neighbours(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "forecast_batches")
    rows.repartition(3).write.parquet(str(tmp_path / "forecast_batches.parquet"))
    rows.write.parquet(str(tmp_path / "forecast_batches_old.parquet"))
    counts = hourly_ingest_counts(spark, batch_stream(spark, str(tmp_path)), str(tmp_path / "state"))
    assert counts.agg(F.sum("rows")).first()[0] == rows.filter("fetched_at is not null").count()


def test_average_view_sees_rows_added_later(spark, small_dir, tmp_path):
    table, path = read_table(spark, small_dir, "hourly_forecasts"), str(tmp_path / "hourly_forecasts.parquet")
    table.write.parquet(path)
    before = jobs.avg_city_temp(spark, str(tmp_path)).count()
    table.limit(1).withColumn("location_name", F.lit("A new place")).write.mode("append").parquet(path)
    assert spark.table("avg_city_temp").count() == before + 1


def test_dump_text_reads_back_to_the_same_double(spark):
    values = [1.2345678901234568e-05, 1e-19, 1e21, -2.5e-7, 12345678.9, 1e7, 0.1, -3.0, 1.7976931348623157e308]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", _double_text("v").alias("t"))
    for v, t in rows.collect():
        assert float(t) == v and "E" not in t, (v, t)


def test_missing_coordinates_become_null(spark):
    row = spark.createDataFrame([(float("nan"), float("nan"))], "elevation_m double, latitude double")
    assert tuple(measures_nan_to_null(row).first()) == (None, None)


def test_rows_are_numbered_in_order_over_many_tasks(spark):
    rows = number_rows(spark.range(1000).select((999 - F.col("id")).alias("v")), ["v"], "n").collect()
    assert sorted((r["v"], r["n"]) for r in rows) == [(i, i + 1) for i in range(1000)]


def test_fetch_latency_takes_nearest_ranks(spark):
    start = dt.datetime(2026, 3, 1, 12)
    rows = [("a", start, start + dt.timedelta(milliseconds=k), None, "{}") for k in range(1, 21)]
    raw = spark.createDataFrame(rows + [("a", start, None, "timeout", None)], "location_name string, "
                                "requested_at timestamp, received_at timestamp, error string, body string")
    row = fetch_latency(raw).first()
    assert (row["fetches"], row["min_ms"], row["median_ms"], row["p95_ms"], row["max_ms"]) == (20, 1, 10, 19, 20)


def test_prevailing_wind_averages_vectors(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("north", t, 10.0, 350.0), ("north", t, 10.0, 10.0), ("calm", t, 5.0, 90.0), ("calm", t, 5.0, 270.0)]
    table = spark.createDataFrame(rows, "location_name string, time timestamp, wind_speed_10m double, "
                                        "wind_direction_10m double")
    found = {r["location_name"]: r for r in prevailing_wind(table).collect()}
    assert found["north"]["prevailing_direction"] == 0.0 and found["north"]["hours"] == 2
    assert found["calm"]["prevailing_direction"] is None and found["calm"]["resultant_speed_kmh"] == 0.0

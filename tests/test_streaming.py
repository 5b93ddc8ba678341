"""Streaming jobs: same results as the batch jobs, across micro-batches and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourcast.operators.batches import null_audit
from hourcast.plans.upsert import upsert_forecasts
from hourcast.schema import BATCH_SCHEMA, RAW_RESPONSE_SCHEMA
from hourcast.sources.responses import clean_responses, fetch_health
from hourcast.sources.tables import read_table
from hourcast.streaming import jobs as J


def _split(df, column, folder, pieces):
    """Write ``df`` as several files ordered by ``column`` (one per slice), oldest first."""
    ids = [r[0] for r in df.select(column).distinct().orderBy(column).collect()]
    step = max(1, len(ids) // pieces)
    for i in range(0, len(ids), step):
        part = df.filter(F.col(column).isin(ids[i:i + step]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:05d}")
    return ids


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_stream_restarts_without_double_application(spark, data_dir, tmp_path):
    table = read_table(spark, data_dir, "hourly_forecasts")
    batches = read_table(spark, data_dir, "forecast_batches")
    src = str(tmp_path / "src")
    ids = _split(batches.filter(F.col("batch_id") <= 500004), "batch_id", src + "/a", 2)
    assert ids
    stream = lambda: J.folder_stream(spark, src + "/*/*", BATCH_SCHEMA, files_per_trigger=1)
    root = str(tmp_path / "job")
    J.stream_upsert_batches(spark, stream(), table, root)           # first run, then a stop
    _split(batches.filter(F.col("batch_id") > 500004), "batch_id", src + "/b", 3)
    again = J.stream_upsert_batches(spark, stream(), table, root)   # restart from checkpoint
    _same(again, upsert_forecasts(table, batches).table)
    J.stream_upsert_batches(spark, stream(), table, root)           # nothing new: unchanged
    _same(J.stream_upsert_batches(spark, stream(), table, root), again)


def test_clean_stream_dedupes_across_micro_batches(spark, data_dir, tmp_path):
    raw = read_table(spark, data_dir, "raw_responses")
    src = str(tmp_path / "src")
    _split(raw, "response_id", src, 6)
    stream = J.folder_stream(spark, src + "/*", RAW_RESPONSE_SCHEMA, files_per_trigger=1)
    got = J.stream_clean_responses(spark, stream, str(tmp_path / "job"))
    expected = clean_responses(raw)
    _same(got.select(*expected.columns), expected)


def test_health_and_audit_streams_match_batch_figures(spark, data_dir, tmp_path):
    raw = read_table(spark, data_dir, "raw_responses")
    _split(raw, "response_id", str(tmp_path / "raw"), 4)
    health = J.stream_fetch_health(
        spark, J.folder_stream(spark, str(tmp_path / "raw/*"), RAW_RESPONSE_SCHEMA, 1),
        str(tmp_path / "h"))
    _same(health, fetch_health(raw))
    batches = read_table(spark, data_dir, "forecast_batches")
    _split(batches, "batch_id", str(tmp_path / "b"), 4)
    audit = J.stream_null_audit(
        spark, J.folder_stream(spark, str(tmp_path / "b/*"), BATCH_SCHEMA, 1), str(tmp_path / "a"))
    expected = (null_audit(batches).groupBy("column_name")
                .agg(F.sum("null_count").cast("bigint").alias("null_count"),
                     F.count("*").alias("batches")))
    _same(audit, expected)
    counts = J.hourly_ingest_counts(
        spark, J.folder_stream(spark, str(tmp_path / "b/*"), BATCH_SCHEMA, 1), str(tmp_path / "c"))
    hours = batches.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count("*").alias("rows"), F.countDistinct("batch_id").alias("batches"),
        F.countDistinct("location_name").alias("locations"))
    _same(counts.select("window_start", "rows", "batches", "locations"), hours)


def test_alerts_are_emitted_once_with_first_batch(spark, data_dir, tmp_path):
    batches = read_table(spark, data_dir, "forecast_batches")
    _split(batches, "batch_id", str(tmp_path / "b"), 5)
    alerts = J.stream_extreme_alerts(
        spark, J.folder_stream(spark, str(tmp_path / "b/*"), BATCH_SCHEMA, 1), str(tmp_path / "j"))
    n = alerts.count()
    assert n == alerts.select("location_name", "time").distinct().count() and n > 0
    hot = F.when(~F.isnan("temperature_2m"), F.col("temperature_2m"))
    wind = F.when(~F.isnan("wind_speed_10m"), F.col("wind_speed_10m"))
    rain = F.when(~F.isnan("precipitation"), F.col("precipitation"))
    breaking = batches.filter(F.col("time").isNotNull() & (
        (hot >= 30) | (hot <= 0) | (wind >= 50) | (rain >= 3)))
    first = breaking.groupBy("location_name", "time").agg(F.min("batch_id").alias("first_batch_id"))
    _same(alerts.select("location_name", "time", "first_batch_id"), first)

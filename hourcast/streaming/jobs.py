"""Streaming jobs over landed responses and merge batches.

Every job reads a Parquet table as a file stream, keeps its progress in a Structured Streaming
checkpoint and makes each micro-batch's effect idempotent, so a restart after any failure gives
the same final result with nothing lost or counted twice:

* every attempt at a micro-batch writes a new folder, and a commit record names the one that
  counts, so a replayed micro-batch adds nothing;
* the merged forecast table lives in a ``ForecastStore`` whose commit log records the last
  applied batch, so a replayed batch is never applied twice;
* running figures (fetch health, counts, audits) are kept as partial results per micro-batch,
  which readers combine.

Run a job with ``trigger="available"`` to consume what is there and stop, or with a processing
time such as ``"1 minute"`` to keep it running.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hourcast.functions import nan_to_null
from hourcast.operators.batches import keep_first, null_audit
from hourcast.operators.merge import merge_groups
from hourcast.operators.validation import batch_violations
from hourcast.plans.store import ForecastStore
from hourcast.plans.upsert import batch_rows
from hourcast.schema import BATCH_SCHEMA, KEY, RAW_RESPONSE_SCHEMA
from hourcast.sources.responses import (
    failed, flatten_responses, health_figures, health_parts, open_failures, quarantined_bodies,
)

# ---------------------------------------------------------------- sources and sinks
def table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir``, whether ``name.parquet`` is one file or a folder of parts.

    A file source needs a folder or a pattern; the pattern here matches exactly the one path.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, schema,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of a folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
         trigger: str = "available", output_mode: str = "append"):
    writer = (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if trigger == "available"
              else writer.trigger(processingTime=trigger))
    query = writer.start()
    if trigger == "available":
        query.awaitTermination()
    return query


EPOCH_COMMIT_SCHEMA = "epoch BIGINT, attempt STRING"


def _committed_epochs(spark: SparkSession, folder: str, epoch: int | None = None) -> DataFrame:
    """(epoch, attempt) of every micro-batch, or of one, whose rows were written completely."""
    try:
        return spark.read.schema(EPOCH_COMMIT_SCHEMA).json(
            f"{folder}/_commits/{'' if epoch is None else f'{epoch}-'}*")
    except AnalysisException:
        return spark.createDataFrame([], EPOCH_COMMIT_SCHEMA)


def _write_epoch(df: DataFrame, folder: str, epoch: int, partition: str | None = None) -> None:
    """Write one micro-batch's rows exactly once.

    Rows go to a new ``epoch=<n>/attempt=<id>`` folder, then a one-row commit record names that
    attempt. A replay of an epoch that already has a record writes nothing, and readers join
    rows with records, so an attempt interrupted at any point is never read.
    """
    spark = df.sparkSession
    if not _committed_epochs(spark, folder, epoch).isEmpty():
        return
    attempt = uuid.uuid4().hex
    path = f"{folder}/epoch={epoch}/attempt={attempt}"
    if partition:
        # Ranges of (partition value, key): few files per value, yet a large value spans many tasks.
        df.repartitionByRange(partition, *KEY).write.mode("errorifexists").partitionBy(partition).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    (spark.createDataFrame([(epoch, attempt)], EPOCH_COMMIT_SCHEMA).coalesce(1)
     .write.mode("errorifexists").json(f"{folder}/_commits/{epoch}-{attempt}"))


def _read_epochs(spark: SparkSession, folder: str, schema: str, before: int | None = None,
                 extra: str = ""):
    """Rows of all committed epochs (optionally only those before ``before``).

    ``extra`` names further partition columns of the sink (``", run_id BIGINT"``); filters on
    them prune the folders read.
    """
    full = schema + ", epoch BIGINT, attempt STRING" + extra
    try:
        df = spark.read.schema(full).option("basePath", folder).parquet(f"{folder}/epoch=*")
    except AnalysisException:
        df = spark.createDataFrame([], full)
    commits = _committed_epochs(spark, folder)
    if before is not None:
        df, commits = df.filter(F.col("epoch") < before), commits.filter(F.col("epoch") < before)
    # The commit table has one row per micro-batch: small, and AQE broadcasts it by its size.
    return df.join(commits, ["epoch", "attempt"], "left_semi").drop("attempt")


# ---------------------------------------------------------------- merge batches into the table
def stream_upsert_batches(spark: SparkSession, batches: DataFrame, table: DataFrame, root: str,
                          trigger: str = "available", table_path: str | None = None) -> DataFrame:
    """Merge each complete batch of the stream into the snapshot store at ``root``.

    Skipped batches and their violations are written to ``root/skipped``.
    """
    store = ForecastStore(spark, root + "/table")
    store.initialise(table, table_path)

    def merge(current, rows, max_id):
        result = merge_groups(current, rows, "batch_id", ("seq", "pos"), max_id=max_id)
        return result.table, result.summary

    def each(mb: DataFrame, epoch: int) -> None:
        rows = batch_rows(mb)
        _write_epoch(batch_violations(rows, "batch_id"), root + "/skipped", epoch)
        store.apply(rows, "batch_id", merge)

    _run(batches, each, root + "/checkpoint", trigger)
    return store.read()


# ---------------------------------------------------------------- clean responses
CLEAN_SCHEMA = ("run_id BIGINT, response_id BIGINT, pos INT, location_name STRING, "
                "latitude DOUBLE, longitude DOUBLE, elevation_m DOUBLE, time TIMESTAMP, "
                "temperature_2m DOUBLE, relative_humidity_2m DOUBLE, precipitation DOUBLE, "
                "wind_speed_10m DOUBLE, wind_direction_10m DOUBLE, weather_code INT, "
                "surface_pressure DOUBLE, fetched_at TIMESTAMP")
CLEAN_SCHEMA_NO_RUN = CLEAN_SCHEMA.replace("run_id BIGINT, ", "")


def stream_clean_responses(spark: SparkSession, raw: DataFrame, root: str,
                           trigger: str = "available") -> DataFrame:
    """Clean responses as they land; keep the first row per key within each fetch run.

    Rows go to ``root/clean``, quarantined bodies to ``root/quarantine``. A key already written
    by an earlier micro-batch for the same run is not written again: the sink itself is the
    de-duplication state, read only for the runs present in the micro-batch.
    """
    clean_dir, quarantine_dir = root + "/clean", root + "/quarantine"

    def each(mb: DataFrame, epoch: int) -> None:
        _write_epoch(quarantined_bodies(mb), quarantine_dir, epoch)
        rows = keep_first(flatten_responses(mb), "run_id", ("response_id", "pos"))
        # A micro-batch spans a few fetch runs; only their sink folders are read back.
        runs = [r[0] for r in mb.select("run_id").distinct().collect()]
        seen = (_read_epochs(spark, clean_dir, CLEAN_SCHEMA_NO_RUN, before=epoch,
                             extra=", run_id BIGINT")
                .filter(F.col("run_id").isin(runs)).select("run_id", *KEY))
        fresh = rows.join(seen, [rows["run_id"].eqNullSafe(seen["run_id"]),
                                 rows["location_name"].eqNullSafe(seen["location_name"]),
                                 rows["time"].eqNullSafe(seen["time"])], "left_anti")
        _write_epoch(fresh, clean_dir, epoch, partition="run_id")

    _run(raw, each, root + "/checkpoint", trigger)
    cols = [c.split()[0] for c in CLEAN_SCHEMA.split(", ")]
    return _read_epochs(spark, clean_dir, CLEAN_SCHEMA_NO_RUN, extra=", run_id BIGINT").select(*cols)


# ---------------------------------------------------------------- extreme alerts
ALERT_SCHEMA = ("location_name STRING, time TIMESTAMP, first_batch_id BIGINT, "
                "first_fetched_at TIMESTAMP, rules ARRAY<STRING>")


def stream_extreme_alerts(spark: SparkSession, batches: DataFrame, root: str,
                          trigger: str = "available", **thresholds) -> DataFrame:
    """One alert per (location, hour) the first time a batch row breaks a threshold."""
    alert_dir = root + "/alerts"

    def each(mb: DataFrame, epoch: int) -> None:
        rows = mb.filter(F.col("time").isNotNull()).select(
            "batch_id", "fetched_at", *KEY, "temperature_2m", "wind_speed_10m", "precipitation")
        breaks = _breaking_rows(rows, thresholds)
        first = breaks.groupBy(*KEY).agg(F.min("batch_id").alias("first_batch_id"))
        in_first = breaks.join(first, KEY).filter(F.col("batch_id") == F.col("first_batch_id"))
        alerts = in_first.groupBy(*KEY, "first_batch_id").agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_rules")))).alias("rules"))
        # Earlier alerts are read back only for the months this micro-batch forecasts.
        month = F.trunc("time", "month")
        months = [r[0] for r in alerts.select(month).distinct().collect()]
        done = (_read_epochs(spark, alert_dir, ALERT_SCHEMA, before=epoch, extra=", month DATE")
                .filter(F.col("month").isin(months)).select(*KEY))
        fresh = alerts.join(done, KEY, "left_anti").withColumn("month", month)
        _write_epoch(fresh, alert_dir, epoch, partition="month")

    _run(batches, each, root + "/checkpoint", trigger)
    return _read_epochs(spark, alert_dir, ALERT_SCHEMA, extra=", month DATE").select(
        "location_name", "time", "first_batch_id", "first_fetched_at", "rules")


def _breaking_rows(rows: DataFrame, thresholds: dict) -> DataFrame:
    """Rows breaking any rule of ``extreme_conditions``, with the sorted names of those rules."""
    hot, cold = thresholds.get("hot", 30), thresholds.get("cold", 0)
    gale, downpour = thresholds.get("gale", 50), thresholds.get("downpour", 3)
    t, w, p = (nan_to_null(c) for c in ("temperature_2m", "wind_speed_10m", "precipitation"))
    names = F.array(F.when(t <= cold, F.lit("cold")), F.when(t >= hot, F.lit("hot")),
                    F.when(p >= downpour, F.lit("wet")), F.when(w >= gale, F.lit("windy")))
    return (rows.withColumn("_rules", F.filter(names, lambda x: x.isNotNull()))
            .filter(F.size("_rules") > 0))


# ---------------------------------------------------------------- fetch health
HEALTH_PARTS = ("location_name STRING, attempts BIGINT, failures BIGINT, last_attempt_at TIMESTAMP, "
                "last_success_at TIMESTAMP, last_ok STRUCT<requested_at: TIMESTAMP, response_id: BIGINT>")
OPEN_FAILURES = "location_name STRING, requested_at TIMESTAMP, response_id BIGINT"


def stream_fetch_health(spark: SparkSession, raw: DataFrame, root: str,
                        trigger: str = "available") -> DataFrame:
    """Per-location fetch health over all landed responses streamed so far.

    Each micro-batch adds one row of partial figures per location, and the failures that no later
    success in it ends. The final figures combine them, so fetches may arrive in any order.
    """
    parts_dir, failures_dir = root + "/parts", root + "/failures"

    def each(mb: DataFrame, epoch: int) -> None:
        parts = health_parts(mb)
        _write_epoch(parts, parts_dir, epoch)
        _write_epoch(open_failures(mb.filter(failed()), parts), failures_dir, epoch)

    _run(raw, each, root + "/checkpoint", trigger)
    per = _read_epochs(spark, parts_dir, HEALTH_PARTS).groupBy("location_name").agg(
        F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"),
        *[F.max(c).alias(c) for c in ("last_attempt_at", "last_success_at", "last_ok")])
    return health_figures(per, open_failures(_read_epochs(spark, failures_dir, OPEN_FAILURES), per))


# ---------------------------------------------------------------- counts and audits
COUNT_PARTS = "window_start TIMESTAMP, batch_id BIGINT, location_name STRING, rows BIGINT"


def hourly_ingest_counts(spark: SparkSession, batches: DataFrame, root: str,
                         trigger: str = "available") -> DataFrame:
    """Rows, batches and locations per UTC hour of fetch time, late batches included.

    Each micro-batch adds exact partial counts per (hour, batch, location); the final figures
    combine the partials, so a batch counts into its hour however late it arrives.
    """
    part_dir = root + "/partials"

    def each(mb: DataFrame, epoch: int) -> None:
        parts = (mb.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"),
                            "batch_id", "location_name")
                 .agg(F.count(F.lit(1)).alias("rows")))
        _write_epoch(parts, part_dir, epoch)

    _run(batches, each, root + "/checkpoint", trigger)
    parts = _read_epochs(spark, part_dir, COUNT_PARTS)
    return (parts.groupBy("window_start")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.countDistinct("batch_id").alias("batches"),
                 F.countDistinct("location_name").alias("locations"))
            .select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "rows", "batches", "locations"))


AUDIT_PARTS = "batch_id BIGINT, column_name STRING, null_count BIGINT"


def stream_null_audit(spark: SparkSession, batches: DataFrame, root: str,
                      trigger: str = "available") -> DataFrame:
    """Running missing-value counts per column over all kept rows of the streamed batches."""
    part_dir = root + "/partials"

    def each(mb: DataFrame, epoch: int) -> None:
        _write_epoch(null_audit(mb.select(*BATCH_SCHEMA.fieldNames())), part_dir, epoch)

    _run(batches, each, root + "/checkpoint", trigger)
    parts = _read_epochs(spark, part_dir, AUDIT_PARTS)
    return (parts.groupBy("column_name")
            .agg(F.sum("null_count").cast("bigint").alias("null_count"),
                 F.countDistinct("batch_id").alias("batches")))


def raw_response_stream(spark: SparkSession, data_dir: str, files_per_trigger=None) -> DataFrame:
    return table_stream(spark, data_dir, "raw_responses", RAW_RESPONSE_SCHEMA, files_per_trigger)


def batch_stream(spark: SparkSession, data_dir: str, files_per_trigger=None) -> DataFrame:
    return table_stream(spark, data_dir, "forecast_batches", BATCH_SCHEMA, files_per_trigger)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Final results of the streams once the whole table is read, over view ``forecast_batches``.
HOURLY_INGEST_COUNTS_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start,
       date_trunc('hour', fetched_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS "rows", count(DISTINCT batch_id) AS batches,
       count(DISTINCT location_name) AS locations
FROM forecast_batches GROUP BY 1, 2
"""


def _stream_null_audit_sql() -> str:
    from hourcast.operators.batches import NULL_AUDIT_SQL
    return (f"SELECT column_name, sum(null_count) AS null_count, count(DISTINCT batch_id) "
            f"AS batches FROM ({NULL_AUDIT_SQL}) GROUP BY column_name")


STREAM_NULL_AUDIT_SQL = _stream_null_audit_sql()

STREAM_EXTREME_ALERTS_SQL = """
WITH b AS (
  SELECT location_name, "time", batch_id, fetched_at,
         list_filter([CASE WHEN temperature_2m <= 0 AND NOT isnan(temperature_2m) THEN 'cold' END,
                      CASE WHEN temperature_2m >= 30 AND NOT isnan(temperature_2m) THEN 'hot' END,
                      CASE WHEN precipitation >= 3 AND NOT isnan(precipitation) THEN 'wet' END,
                      CASE WHEN wind_speed_10m >= 50 AND NOT isnan(wind_speed_10m)
                           THEN 'windy' END], lambda x: x IS NOT NULL) AS r
  FROM forecast_batches WHERE "time" IS NOT NULL),
h AS (SELECT * FROM b WHERE len(r) > 0),
f AS (SELECT location_name, "time", min(batch_id) AS first_batch_id FROM h GROUP BY ALL)
SELECT h.location_name, h."time", f.first_batch_id, min(h.fetched_at) AS first_fetched_at,
       list_sort(list_distinct(flatten(list(h.r)))) AS rules
FROM h JOIN f ON h.location_name = f.location_name AND h."time" = f."time"
             AND h.batch_id = f.first_batch_id
GROUP BY h.location_name, h."time", f.first_batch_id
"""

"""Runnable jobs: one function per report or pipeline step, taking ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<name>.parquet`` (``hourly_forecasts``, ``forecast_batches``,
``raw_responses``, ``locations``, ``forecast_variables``, ``backup_lines``). Each function reads
what it needs with declared schemas and returns the result as a DataFrame; jobs that keep
state (snapshots, stream checkpoints, side tables) write it to a new folder under
``spark.checkpoint.dir``. Parameters a caller would choose per run take documented defaults;
where the choice depends on the data (a second location, a moment in time), it is derived from
the tables by a small aggregate.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import batches as B
from hourcast.operators import repair as RP
from hourcast.operators import reports as R
from hourcast.plans import etl as E
from hourcast.plans import upsert as U
from hourcast.plans.store import ForecastStore
from hourcast.session import work_dir
from hourcast.sources import backup as BK
from hourcast.sources import requests as Q
from hourcast.sources import responses as S
from hourcast.sources.tables import read_table, table_path
from hourcast.streaming import jobs as J


log = logging.getLogger(__name__)


def _t(spark, d, name="hourly_forecasts"):
    return read_table(spark, d, name)


# ---------------------------------------------------------------- reports on the stored table
def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.location_summary(_t(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_summary(_t(spark, data_dir))


def daily_summary_london(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_summary(_t(spark, data_dir), zone="Europe/London")


def windiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.windiest_hours(_t(spark, data_dir))


def daily_temperature_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_temperature_rank(_t(spark, data_dir))


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weather_conditions(_t(spark, data_dir))


def hourly_temperature_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_temperature_change(_t(spark, data_dir))


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_precipitation(_t(spark, data_dir))


def second_location(table: DataFrame, first: str = "Harrowmere Quay") -> str:
    """The busiest location other than ``first`` (ties by name): the default comparison."""
    row = (table.filter(F.col("location_name") != first).groupBy("location_name").count()
           .orderBy(F.col("count").desc(), "location_name").select("location_name").first())
    return row[0] if row else first


def compare_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _t(spark, data_dir)
    return R.compare_locations(table, "Harrowmere Quay", second_location(table))


def avg_city_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view reads the table by its path, so every query sees the files that are there then."""
    return R.register_avg_city_temp(spark, f"parquet.`{table_path(data_dir, 'hourly_forecasts')}`")


def extreme_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.extreme_conditions(_t(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.moving_average(_t(spark, data_dir))


def moving_average_time_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.moving_average_time_frame(_t(spark, data_dir))


def rolling_24h_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rolling_24h_precip(_t(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.series_gaps(_t(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_completeness(_t(spark, data_dir))


def wet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.wet_spells(_t(spark, data_dir))


def condition_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.condition_hours(_t(spark, data_dir))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.condition_transitions(_t(spark, data_dir))


def hottest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hottest_hour_per_day(_t(spark, data_dir))


def top_windiest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_windiest_per_location(_t(spark, data_dir))


def monthly_precipitation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_precipitation_rank(_t(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_temperature_quantiles(_t(spark, data_dir))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.location_coverage(_t(spark, data_dir))


def prevailing_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.prevailing_wind(_t(spark, data_dir))


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.fill_missing_hours(_t(spark, data_dir))


def correct_stored_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corrected table as a complete new snapshot and return it."""
    store = ForecastStore(spark, work_dir(spark, "correct_stored_times"))
    store.initialise(RP.correct_stored_times(_t(spark, data_dir)))
    return store.read()


def join_split_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joined table as a complete new snapshot, and beside it the names that changed."""
    table, root = _t(spark, data_dir), work_dir(spark, "join_split_series")
    RP.place_names(table).filter("location_name != new_name").write.parquet(f"{root}/renamed")
    store = ForecastStore(spark, f"{root}/table")
    store.initialise(RP.join_split_series(table))
    return store.read()


def table_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.table_integrity_check(_t(spark, data_dir))


# ---------------------------------------------------------------- merge batches
def _b(spark, d):
    return read_table(spark, d, "forecast_batches")


def dedupe_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.dedupe_batches(_b(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.duplicate_report(_b(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.null_audit(_b(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.constraint_violations(_b(spark, data_dir))


def midpoint_fetch_time(batches: DataFrame):
    """Halfway between the first and last fetch of the batches: the default as-of moment."""
    row = batches.agg(F.min(F.unix_micros("fetched_at")).alias("lo"),
                      F.max(F.unix_micros("fetched_at")).alias("hi")).first()
    if row["lo"] is None:
        return None
    mid = row["lo"] + (row["hi"] - row["lo"]) // 2
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=mid)


def latest_forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = _b(spark, data_dir)
    return B.latest_forecast_as_of(batches, midpoint_fetch_time(batches))


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all forecasts as a table and return it."""
    path = work_dir(spark, "forecast_history")
    B.forecast_history(_b(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.forecast_revisions(_b(spark, data_dir))


def approx_distinct_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_distinct_locations_per_day(_b(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_distinct_keys(_b(spark, data_dir))


def upsert_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into a snapshot store (new folder) and return the committed table."""
    return U.upsert_into_store(spark, work_dir(spark, "upsert_forecasts"),
                               _t(spark, data_dir), _b(spark, data_dir),
                               table_path=table_path(data_dir, "hourly_forecasts"))


def merge_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches so that only a later fetch replaces a value; returns the committed table."""
    return U.merge_late_batches(spark, work_dir(spark, "merge_late_batches"), _t(spark, data_dir), _b(spark, data_dir),
                                table_path(data_dir, "hourly_forecasts"))


def changes_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches and list every summary figure that this changed, read by the table's SQL name."""
    store = ForecastStore(spark, work_dir(spark, "changes_by_load"), view="stored_forecasts")
    store.initialise(_t(spark, data_dir), table_path(data_dir, "hourly_forecasts"))
    return U.changes_by_load(spark, store, _b(spark, data_dir))


def upsert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.upsert_summary(_t(spark, data_dir), _b(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.stale_overwrites(_t(spark, data_dir), _b(spark, data_dir))


def revision_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.revision_by_lead_day(_t(spark, data_dir), _b(spark, data_dir))


def forecast_skill_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.forecast_skill_by_location(_t(spark, data_dir), _b(spark, data_dir))


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def write_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into an embedded in-memory Derby database (inside Spark's JVM) and read back."""
    from hourcast.sources.jdbc import write_to_database as merge_into_db
    name = work_dir(spark, "db").rsplit("/", 1)[-1].replace("-", "_")
    url = f"jdbc:derby:memory:{name};create=true"
    return merge_into_db(spark, url, _t(spark, data_dir), _b(spark, data_dir),
                         driver=DERBY_DRIVER, nan_mask=True)


# ---------------------------------------------------------------- landed responses
def _raw(spark, d):
    return read_table(spark, d, "raw_responses")


def split_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed fetches; usable responses are landed in order, and lost runs are logged."""
    split = S.split_fetch_failures(_raw(spark, data_dir))
    split.usable.write.parquet(work_dir(spark, "usable_responses"))
    for run in split.failed_runs.toLocalIterator():
        log.warning("run %s: all %s responses failed", run["run_id"], run["responses"])
    return split.failures


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_responses(_raw(spark, data_dir))


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined responses; their bodies are kept in a side table."""
    side = work_dir(spark, "quarantine")
    S.quarantined_bodies(_raw(spark, data_dir)).write.parquet(side)
    return spark.read.parquet(side).select("response_id", "run_id", "location_name", "reason")


def variable_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.variable_name_audit(_raw(spark, data_dir), read_table(spark, data_dir,
                                                                   "forecast_variables"))


def _cleaned(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    """Clean all responses, decoded once, and log how many duplicate rows each run loses."""
    landed = work_dir(spark, "flat_responses")
    S.flatten_responses(_raw(spark, data_dir), zone).write.parquet(landed)
    rows = spark.read.parquet(landed)
    E.log_duplicates(rows)
    return B.keep_first(rows, "run_id", ("response_id", "pos"))


def clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir, "UTC")


def clean_responses_london_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir, "Europe/London")


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fetch_health(_raw(spark, data_dir))


def fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fetch_latency(_raw(spark, data_dir))


def stale_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stale_locations(read_table(spark, data_dir, "locations"), _raw(spark, data_dir))


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.coordinate_drift(read_table(spark, data_dir, "locations"), _raw(spark, data_dir))


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.forecast_requests(read_table(spark, data_dir, "locations"),
                               read_table(spark, data_dir, "forecast_variables"))


def plan_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.plan_fetches(read_table(spark, data_dir, "locations"),
                          read_table(spark, data_dir, "forecast_variables"), _raw(spark, data_dir))


def validate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_locations(read_table(spark, data_dir, "locations"))


# The forecast service address; ".invalid" never resolves, so without a configured service
# every request lands as a failure row instead of reaching a real endpoint.
DEFAULT_SERVICE_URL = "https://forecast.example.invalid/v1/forecast"


def fetch_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every request from the service named by ``hourcast.forecast.url`` and land it."""
    base = spark.conf.get("hourcast.forecast.url", DEFAULT_SERVICE_URL)
    requests = forecast_requests(spark, data_dir)
    return Q.land(Q.fetch_forecasts(requests, base), work_dir(spark, "fetch") + "/landed")


def etl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.etl_run_summary(_raw(spark, data_dir), _t(spark, data_dir))


def forecast_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.forecast_etl_run(spark, _raw(spark, data_dir), _t(spark, data_dir),
                              work_dir(spark, "forecast_etl_run"),
                              table_path=table_path(data_dir, "hourly_forecasts"))


def zoned_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored hours once, then load all responses, each read in the zone that it names."""
    return E.forecast_etl_run(spark, _raw(spark, data_dir), RP.correct_stored_times(_t(spark, data_dir)),
                              work_dir(spark, "zoned_etl_run"), source_zone=S.RESPONSE_ZONE)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses into a new table with a column for each enabled variable."""
    listed = Q.enabled_variables(read_table(spark, data_dir, "forecast_variables")).split(",")
    return E.first_load(spark, _raw(spark, data_dir), listed, work_dir(spark, "first_load"))


# ---------------------------------------------------------------- backups
def export_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines of the table; the text dump is written under a new work folder."""
    return BK.write_backup(_t(spark, data_dir), work_dir(spark, "export_backup") + "/dump")


def restore_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore, check the rules, write the table as a store snapshot and return it."""
    restored = BK.checked_restore(read_table(spark, data_dir, "backup_lines"))
    store = ForecastStore(spark, work_dir(spark, "restore_backup"))
    store.initialise(restored)
    return store.read()


def verify_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    return BK.verify_backup(read_table(spark, data_dir, "backup_lines"), _t(spark, data_dir))


# ---------------------------------------------------------------- streaming
def stream_upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.stream_upsert_batches(spark, J.batch_stream(spark, data_dir), _t(spark, data_dir),
                                   work_dir(spark, "stream_upsert_batches"),
                                   table_path=table_path(data_dir, "hourly_forecasts"))


def stream_clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.stream_clean_responses(spark, J.raw_response_stream(spark, data_dir),
                                    work_dir(spark, "stream_clean_responses"))


def stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.stream_extreme_alerts(spark, J.batch_stream(spark, data_dir),
                                   work_dir(spark, "stream_extreme_alerts"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.stream_fetch_health(spark, J.raw_response_stream(spark, data_dir),
                                 work_dir(spark, "stream_fetch_health"))


def hourly_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.hourly_ingest_counts(spark, J.batch_stream(spark, data_dir),
                                  work_dir(spark, "hourly_ingest_counts"))


def stream_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.stream_null_audit(spark, J.batch_stream(spark, data_dir),
                               work_dir(spark, "stream_null_audit"))

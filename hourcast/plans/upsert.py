"""Merging flattened forecast batches into the stored table, and what the merge reveals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions import difference, exact_groups, less, mean_of
from hourcast.operators.batches import dedupe_batches, measures_nan_to_null
from hourcast.operators.merge import MergeResult, merge_groups
from hourcast.operators.reports import location_summary
from hourcast.plans.store import ForecastStore
from hourcast.schema import BATCH_COLUMNS, KEY, MEASURES
from hourcast.session import settled
from hourcast.sources.backup import checked_restore, read_dump


log = logging.getLogger(__name__)

#: The columns of the stored table that a location summary reads.
LOCATION_FIGURES_SQL = "SELECT location_name, temperature_2m, relative_humidity_2m, precipitation FROM {table}"


def batch_rows(batches: DataFrame) -> DataFrame:
    """The rows a merge considers: first per key within each batch, NaN as NULL.

    One shuffle on the key serves this and the merge.
    """
    return measures_nan_to_null(dedupe_batches(batches.select(*BATCH_COLUMNS).repartition(*KEY)))


def upsert_forecasts(table: DataFrame, batches: DataFrame, rewrite: bool = True,
                     measures: list[str] = MEASURES) -> MergeResult:
    """Merge all batches, in ascending batch_id, into ``table`` (pure; nothing is written)."""
    return merge_groups(table, batch_rows(batches), "batch_id", ("seq", "pos"), rewrite=rewrite, measures=measures)


def upsert_into_store(spark: SparkSession, root: str, table: DataFrame, batches: DataFrame,
                      batches_per_commit: int | None = None,
                      table_path: str | None = None, store: ForecastStore | None = None) -> DataFrame:
    """Merge batches into the snapshot store at ``root`` and return the committed table.

    The store starts from ``table`` the first time; later calls apply only batches that it has not
    applied, so repeating a call changes nothing and a stopped run resumes. A batch that comes after
    higher ones changes only the rows that none of those has set.
    """
    store = store or ForecastStore(spark, root)
    if table is not None:
        store.initialise(table, table_path)

    def merge(current, rows, max_id):
        result = merge_groups(current, rows, "batch_id", ("seq", "pos"), max_id=max_id)
        return result.table, result.summary

    store.apply(batch_rows(batches), "batch_id", merge, batches_per_commit)
    return store.read()


def merge_late_batches(spark: SparkSession, root: str, table: DataFrame, batches: DataFrame,
                       table_path: str | None = None) -> DataFrame:
    """Merge batches in whatever order they come: a value is only replaced by one fetched later.

    Of values fetched at the same time the larger batch counts, and any batch counts more than ``table``.
    The store remembers which batch set each row, so that a call with batches that were missing before
    gives the same measures as one call with all. Skipped batches are logged.
    """
    store = ForecastStore(spark, root)
    store.initialise(table, table_path)

    def merge(current, rows, max_id):
        result = merge_groups(current, rows, "batch_id", ("seq", "pos"), max_id=max_id, newest=True)
        return result.table, result.summary

    for summary in store.apply(batch_rows(batches), "batch_id", merge):
        for r in summary.filter("status = 'skipped'").toLocalIterator():
            log.warning("batch %s skipped: it breaks the table's rules", r["batch_id"])
    return store.read()


def recover_store(spark: SparkSession, root: str, dump: str, batches: DataFrame) -> DataFrame:
    """Rebuild a lost table under ``root`` from the text files of its last dump and the batches at hand.

    Of a dumped and a batch row for one hour, the one fetched later counts. The dumped rows are checked
    against the table's rules first.
    """
    return merge_late_batches(spark, root, checked_restore(read_dump(spark, dump)), batches)


def changes_by_load(spark: SparkSession, store: ForecastStore, batches: DataFrame) -> DataFrame:
    """Merge ``batches`` into a store with a view, and list each location's summary figures that this changed.

    The same SQL text, which names the view, gives the figures before and after.
    """
    figures = LOCATION_FIGURES_SQL.format(table=store.view)
    before = settled(location_summary(spark.sql(figures)))
    upsert_into_store(spark, store.root, None, batches, store=store)
    return changed_figures(before, location_summary(spark.sql(figures)))


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """``location_name``, ``figure``, ``before`` and ``after`` where two location summaries differ."""
    def long(summary, name):
        figures = [c for c in summary.columns if c != "location_name"]
        return summary.select("location_name", F.explode(F.array(*[
            F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias(name)) for c in figures])).alias("_f")
        ).select("location_name", "_f.*")
    both = long(before, "before").join(long(after, "after"), ["location_name", "figure"], "full_outer")
    return both.filter(~F.col("before").eqNullSafe(F.col("after")))


def upsert_summary(table: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: applied or skipped, rows kept, keys inserted and keys updated."""
    return upsert_forecasts(table, batches, rewrite=False, measures=[]).summary


def stale_overwrites(table: DataFrame, batches: DataFrame) -> DataFrame:
    """Final rows whose fetch time is older than another version of the key applied before."""
    return upsert_forecasts(table, batches, rewrite=False, measures=[]).stale.select(
        *KEY, "batch_id", "final_fetched_at", "newest_fetched_at")


def _revision_pairs(table: DataFrame, batches: DataFrame) -> DataFrame:
    """Applied batch temperatures paired with the final one of their key, as ``_high`` and ``_low``."""
    result = upsert_forecasts(table, batches, rewrite=False, measures=["temperature_2m"])
    applied = result.summary.filter(F.col("status") == "applied").select("batch_id")
    rows = (batch_rows(batches).join(applied, "batch_id", "left_semi")
            .filter(F.col("time").isNotNull())
            .withColumn("lead_day", F.floor(
                (F.unix_micros("time") - F.unix_micros("fetched_at")) / F.lit(86400 * 10**6))
                .cast("int"))
            .filter(F.col("lead_day") >= 0)
            .select(*KEY, "lead_day", F.col("temperature_2m").alias("_t")))
    final = result.touched.select(*KEY, F.col("temperature_2m").alias("_f"))
    return (rows.join(final, KEY).filter(F.col("_t").isNotNull() & F.col("_f").isNotNull())
            .select(*KEY, "lead_day", F.greatest("_t", "_f").alias("_high"), F.least("_t", "_f").alias("_low")))


def _with_mean_difference(groups: DataFrame) -> DataFrame:
    return groups.withColumn("_d", less("_h", "_l")).withColumn("mean_abs_diff", mean_of("_d", 2))


def forecast_skill_by_location(table: DataFrame, batches: DataFrame) -> DataFrame:
    """Per location and lead day: how far applied batch temperatures were from the final value.

    Shows which places, and how many days ahead, forecasts are least stable.
    """
    groups = exact_groups(_revision_pairs(table, batches), ["location_name", "lead_day"],
                          {"_h": "_high", "_l": "_low"}, pairs=(F.count, F.lit(1)),
                          max_abs_diff=(F.max, difference("_high", "_low")))
    return _with_mean_difference(groups).select(
        "location_name", "lead_day", "pairs", "mean_abs_diff", "max_abs_diff")


def revision_by_lead_day(table: DataFrame, batches: DataFrame) -> DataFrame:
    """Mean absolute difference between batch and final temperatures, by days of lead time."""
    groups = exact_groups(_revision_pairs(table, batches), ["lead_day"], {"_h": "_high", "_l": "_low"},
                          pairs=(F.count, F.lit(1)))
    return _with_mean_difference(groups).select("lead_day", "pairs", "mean_abs_diff")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The merge stated directly over views ``hourly_forecasts`` and ``forecast_batches``: the stored
# row, then the first applied version (insert values, id order) and the last applied version
# (measures) of every key.
def _merge_ctes() -> str:
    from hourcast.functions.sqltext import nn
    from hourcast.operators.batches import KEPT_BATCH_ROWS_SQL
    measures = ", ".join(f"{nn(m)} AS {m}" if m != "weather_code" else m for m in
                         ("temperature_2m", "relative_humidity_2m", "precipitation",
                          "wind_speed_10m", "wind_direction_10m", "weather_code",
                          "surface_pressure"))
    return f"""
k AS ({KEPT_BATCH_ROWS_SQL}),
kn AS (SELECT batch_id, seq, pos, location_name, latitude, longitude, elevation_m, "time",
              {measures}, fetched_at FROM k),
g AS (SELECT batch_id, count(*) AS kept,
             count(*) FILTER (WHERE location_name IS NULL OR "time" IS NULL
                              OR length(location_name) > 100) AS bad
      FROM kn GROUP BY batch_id),
a AS (SELECT kn.* FROM kn JOIN g USING (batch_id) WHERE g.bad = 0),
t AS (SELECT location_name, "time", min(batch_id) AS fb, max(batch_id) AS lb,
             max(fetched_at) AS newest FROM a GROUP BY location_name, "time"),
fr AS (SELECT t.location_name, t."time", t.fb, f.seq, f.pos, f.latitude, f.longitude,
              f.elevation_m
       FROM t JOIN a f ON f.location_name = t.location_name AND f."time" = t."time"
                      AND f.batch_id = t.fb),
lr AS (SELECT t.location_name, t."time", t.lb, t.newest, l.temperature_2m,
              l.relative_humidity_2m, l.precipitation, l.wind_speed_10m, l.wind_direction_10m,
              l.weather_code, l.surface_pressure, l.fetched_at
       FROM t JOIN a l ON l.location_name = t.location_name AND l."time" = t."time"
                      AND l.batch_id = t.lb),
nw AS (SELECT fr.* FROM fr WHERE NOT EXISTS (
         SELECT 1 FROM hourly_forecasts h
         WHERE h.location_name = fr.location_name AND h."time" = fr."time")),
cnt AS (SELECT fb, count(*) AS n FROM nw GROUP BY fb),
off AS (SELECT fb, coalesce(sum(n) OVER (ORDER BY fb ROWS BETWEEN UNBOUNDED PRECEDING
                                         AND 1 PRECEDING), 0) AS o FROM cnt),
ids AS (SELECT nw.location_name, nw."time", nw.latitude, nw.longitude, nw.elevation_m,
               (SELECT max(id) FROM hourly_forecasts) + off.o
                 + row_number() OVER (PARTITION BY nw.fb ORDER BY nw.seq, nw.pos) AS id
        FROM nw JOIN off USING (fb)),
final AS (
  SELECT h.id, h.location_name, h.latitude, h.longitude, h.elevation_m, h."time",
         CASE WHEN lr.lb IS NULL THEN h.temperature_2m ELSE lr.temperature_2m END
           AS temperature_2m,
         CASE WHEN lr.lb IS NULL THEN h.relative_humidity_2m ELSE lr.relative_humidity_2m END
           AS relative_humidity_2m,
         CASE WHEN lr.lb IS NULL THEN h.precipitation ELSE lr.precipitation END AS precipitation,
         CASE WHEN lr.lb IS NULL THEN h.wind_speed_10m ELSE lr.wind_speed_10m END
           AS wind_speed_10m,
         CASE WHEN lr.lb IS NULL THEN h.wind_direction_10m ELSE lr.wind_direction_10m END
           AS wind_direction_10m,
         CASE WHEN lr.lb IS NULL THEN h.weather_code ELSE lr.weather_code END AS weather_code,
         CASE WHEN lr.lb IS NULL THEN h.surface_pressure ELSE lr.surface_pressure END
           AS surface_pressure,
         CASE WHEN lr.lb IS NULL THEN h.fetched_at ELSE lr.fetched_at END AS fetched_at
  FROM hourly_forecasts h
  LEFT JOIN lr ON lr.location_name = h.location_name AND lr."time" = h."time"
  UNION ALL
  SELECT ids.id, ids.location_name, ids.latitude, ids.longitude, ids.elevation_m, ids."time",
         lr.temperature_2m, lr.relative_humidity_2m, lr.precipitation, lr.wind_speed_10m,
         lr.wind_direction_10m, lr.weather_code, lr.surface_pressure, lr.fetched_at
  FROM ids JOIN lr USING (location_name, "time"))
"""


def _merge_sql(select: str) -> str:
    return "WITH " + _merge_ctes() + select


UPSERT_FORECASTS_SQL = _merge_sql("SELECT * FROM final")

_LATEST = ", ".join(f"CASE WHEN won THEN w.{m} ELSE h.{m} END AS {m}" for m in [*MEASURES, "fetched_at"])
MERGE_LATE_BATCHES_SQL = _merge_sql(f""",
latest AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY location_name, "time"
                                                      ORDER BY fetched_at DESC, batch_id DESC) = 1),
w AS (SELECT latest.*, ids.id AS new_id, ids.latitude AS lat, ids.longitude AS lon, ids.elevation_m AS elevation
      FROM latest LEFT JOIN ids USING (location_name, "time")),
j AS (SELECT coalesce(h.id, new_id) AS id, coalesce(h.location_name, w.location_name) AS location_name,
             CASE WHEN h.id IS NULL THEN lat ELSE h.latitude END AS latitude,
             CASE WHEN h.id IS NULL THEN lon ELSE h.longitude END AS longitude,
             CASE WHEN h.id IS NULL THEN elevation ELSE h.elevation_m END AS elevation_m,
             coalesce(h."time", w."time") AS "time",
             w.fetched_at IS NOT NULL AND (h.fetched_at IS NULL OR w.fetched_at >= h.fetched_at) AS won, {_LATEST}
      FROM hourly_forecasts h FULL JOIN w ON h.location_name = w.location_name AND h."time" = w."time")
SELECT * EXCLUDE (won) FROM j
""")

UPSERT_SUMMARY_SQL = _merge_sql("""
SELECT g.batch_id, CASE WHEN g.bad = 0 THEN 'applied' ELSE 'skipped' END AS status, g.kept,
       CASE WHEN g.bad = 0 THEN coalesce(cnt.n, 0) ELSE 0 END AS inserted,
       CASE WHEN g.bad = 0 THEN g.kept - coalesce(cnt.n, 0) ELSE 0 END AS updated
FROM g LEFT JOIN cnt ON cnt.fb = g.batch_id
""")

STALE_OVERWRITES_SQL = _merge_sql("""
SELECT lr.location_name, lr."time", lr.lb AS batch_id, lr.fetched_at AS final_fetched_at,
       CASE WHEN h.fetched_at IS NULL OR lr.newest >= h.fetched_at THEN lr.newest
            ELSE h.fetched_at END AS newest_fetched_at
FROM lr LEFT JOIN hourly_forecasts h
  ON h.location_name = lr.location_name AND h."time" = lr."time"
WHERE lr.fetched_at IS NOT NULL
  AND lr.fetched_at < (CASE WHEN h.fetched_at IS NULL OR lr.newest >= h.fetched_at
                            THEN lr.newest ELSE h.fetched_at END)
""")


def _revision_sql() -> str:
    from hourcast.functions.sqltext import dec, mean_of
    diff = f"abs({dec('a.temperature_2m')} - {dec('lr.temperature_2m')})"
    return _merge_sql(f"""
SELECT CAST(floor((epoch_us(a."time") - epoch_us(a.fetched_at)) / 86400000000) AS INTEGER)
         AS lead_day,
       count(*) AS pairs, {mean_of('sum(' + diff + ')', 'count(*)', 2)} AS mean_abs_diff
FROM a JOIN lr USING (location_name, "time")
WHERE a.temperature_2m IS NOT NULL AND lr.temperature_2m IS NOT NULL
  AND epoch_us(a."time") - epoch_us(a.fetched_at) >= 0
GROUP BY 1
""")


REVISION_BY_LEAD_DAY_SQL = _revision_sql()


def _skill_sql() -> str:
    from hourcast.functions.sqltext import dec, mean_of
    diff = f"abs({dec('a.temperature_2m')} - {dec('lr.temperature_2m')})"
    return _merge_sql(f"""
SELECT location_name,
       CAST(floor((epoch_us(a."time") - epoch_us(a.fetched_at)) / 86400000000) AS INTEGER)
         AS lead_day,
       count(*) AS pairs, {mean_of('sum(' + diff + ')', 'count(*)', 2)} AS mean_abs_diff,
       CAST(max({diff}) AS DOUBLE) AS max_abs_diff
FROM a JOIN lr USING (location_name, "time")
WHERE a.temperature_2m IS NOT NULL AND lr.temperature_2m IS NOT NULL
  AND epoch_us(a."time") - epoch_us(a.fetched_at) >= 0
GROUP BY 1, 2
""")


FORECAST_SKILL_BY_LOCATION_SQL = _skill_sql()

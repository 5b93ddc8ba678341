"""Operators on flattened merge batches: keep-first de-duplication and batch audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import difference, nan_to_null
from hourcast.functions.sqltext import dec as dec_sql
from hourcast.functions.sqltext import nn as nn_sql
from hourcast.functions.sqltext import rnd as rnd_sql
from hourcast.operators.validation import batch_violations
from hourcast.schema import BATCH_COLUMNS, DOUBLE_COLUMNS, DOUBLE_MEASURES, KEY, MEASURES


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Bag union of batches aligned by column name; a column a batch lacks becomes NULL."""
    if not frames:
        raise ValueError("no batches to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename columns as variables are named (lower-case, trimmed, spaces to ``_``).

    Two columns that normalise to the same name are rejected rather than silently merged.
    """
    import re
    names = [re.sub(r"^\s+|\s+$", "", c.lower()).replace(" ", "_") for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"columns collide after normalising: {clashes}")
    return df.toDF(*names)


def keep_first(rows: DataFrame, group: str = "batch_id", order=("seq", "pos")) -> DataFrame:
    """Keep, per (group, location_name, time), the row earliest by ``order``.

    NULL keys compare equal, so one NULL-time row per name and group remains. Catalyst turns the
    ``row_number() = 1`` filter into a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*KEY, group).orderBy(*order)
    return (rows.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def dedupe_batches(batches: DataFrame) -> DataFrame:
    """Rows of each batch that the merge considers: the first per location and hour."""
    return keep_first(batches.select(*BATCH_COLUMNS))


def measures_nan_to_null(rows: DataFrame) -> DataFrame:
    """NaN in any double column, coordinates included, becomes NULL."""
    return rows.select(*[nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c)
                         for c in rows.columns])


def duplicate_report(batches: DataFrame) -> DataFrame:
    """Per batch: rows, distinct keys kept, duplicates dropped and keys seen more than once."""
    per_key = batches.groupBy("batch_id", *KEY).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.groupBy("batch_id")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("kept"),
                 F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"))
            .select("batch_id", "rows", "kept", (F.col("rows") - F.col("kept")).alias("dropped"),
                    "repeated_keys"))


def null_audit(batches: DataFrame, group: str = "batch_id") -> DataFrame:
    """Per batch and column, missing (NULL or NaN) values among the kept rows; zeros omitted."""
    kept = dedupe_batches(batches) if group == "batch_id" else batches
    cols = list(kept.columns)
    types = dict(kept.dtypes)

    def missing(c):
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        return F.count_if(cond).alias("_n_" + c)

    counts = kept.groupBy(group).agg(*[missing(c) for c in cols])
    stack = ", ".join(f"'{c}', `_n_{c}`" for c in cols)
    return (counts.select(group, F.expr(f"stack({len(cols)}, {stack}) AS (column_name, null_count)"))
            .withColumn("null_count", F.col("null_count").cast("bigint"))
            .filter(F.col("null_count") > 0))


def constraint_violations(batches: DataFrame) -> DataFrame:
    """Per batch, kept rows breaking each table rule; any row here rejects its batch."""
    return batch_violations(dedupe_batches(batches), "batch_id")


def _kept_timed(batches: DataFrame) -> DataFrame:
    return measures_nan_to_null(dedupe_batches(batches)).filter(F.col("time").isNotNull())


def latest_forecast_as_of(batches: DataFrame, as_of) -> DataFrame:
    """The forecast as known at ``as_of``: per key, the latest kept row fetched by then."""
    rows = _kept_timed(batches).filter(F.col("fetched_at") <= F.lit(as_of))
    w = Window.partitionBy(*KEY).orderBy(F.col("fetched_at").desc(), F.col("batch_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(*KEY, "batch_id", "fetched_at", "temperature_2m", "relative_humidity_2m",
                    "precipitation", "wind_speed_10m", "wind_direction_10m", "weather_code",
                    "surface_pressure"))


def forecast_history(batches: DataFrame) -> DataFrame:
    """Successive forecasts of every location and hour, with the period in which each was current.

    Fetches are taken in the order of ``fetched_at``; of several at one moment the largest batch
    counts. A fetch that repeats all measures of the one before starts no new version.
    """
    # One shuffle on the key serves every window below.
    timed = batches.select(*BATCH_COLUMNS).filter(F.col("time").isNotNull()).repartition(*KEY)
    rows = measures_nan_to_null(keep_first(timed))
    same_moment = Window.partitionBy(*KEY, "fetched_at").orderBy(F.col("batch_id").desc())
    series = Window.partitionBy(*KEY).orderBy("fetched_at")
    measures = F.struct(*MEASURES)
    versions = (rows.withColumn("_rn", F.row_number().over(same_moment)).filter("_rn = 1")
                .withColumn("_before", F.lag(measures).over(series))
                .filter(~measures.eqNullSafe(F.col("_before"))))
    return versions.select(
        *KEY, F.row_number().over(series).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(series).alias("valid_to"), "batch_id", *MEASURES)


def forecast_revisions(batches: DataFrame) -> DataFrame:
    """Per key: how many batches forecast it, when, and how far their temperatures spread."""
    rows = _kept_timed(batches)
    return (rows.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.min("temperature_2m").alias("min_temp"),
                 F.max("temperature_2m").alias("max_temp"))
            .withColumn("temp_spread", difference("max_temp", "min_temp", 1)))


def approx_distinct_locations_per_day(batches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC fetch day: exact rows and approximate distinct locations (HyperLogLog++)."""
    return (batches.groupBy(F.to_date("fetched_at").alias("fetch_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("location_name", rsd).alias("distinct_locations")))


def approx_distinct_keys(batches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (location, hour) keys per location, plus a whole-table row (NULL name)."""
    rows = batches.filter(F.col("time").isNotNull()).select(
        "location_name", F.xxhash64("location_name", "time").alias("_k"))
    return (rows.rollup("location_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("_k", rsd).alias("distinct_keys"),
                 F.grouping("location_name").alias("_g"))
            .select("location_name", "rows", "distinct_keys"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Over a view named ``forecast_batches``; tests compare them with the functions above.
KEPT_BATCH_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, location_name, "time"
                               ORDER BY seq, pos) AS rn
  FROM forecast_batches) WHERE rn = 1
"""

DEDUPE_BATCHES_SQL = KEPT_BATCH_ROWS_SQL

DUPLICATE_REPORT_SQL = """
SELECT batch_id, sum(n) AS "rows", count(*) AS kept, sum(n) - count(*) AS dropped,
       count(*) FILTER (WHERE n > 1) AS repeated_keys
FROM (SELECT batch_id, location_name, "time", count(*) AS n FROM forecast_batches GROUP BY ALL)
GROUP BY batch_id
"""


def _null_audit_sql() -> str:
    checks = []
    for c in BATCH_COLUMNS:
        cond = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if c in DOUBLE_MEASURES
                                   or c in ("latitude", "longitude", "elevation_m") else "")
        checks.append(f"SELECT batch_id, '{c}' AS column_name, count(*) FILTER (WHERE {cond}) "
                      f"AS null_count FROM k GROUP BY batch_id")
    return (f"WITH k AS ({KEPT_BATCH_ROWS_SQL}) SELECT * FROM ("
            + " UNION ALL ".join(checks) + ") WHERE null_count > 0")


NULL_AUDIT_SQL = _null_audit_sql()

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH k AS ({KEPT_BATCH_ROWS_SQL})
SELECT * FROM (
  SELECT batch_id, 'null_location_name' AS rule,
         count(*) FILTER (WHERE location_name IS NULL) AS violations FROM k GROUP BY batch_id
  UNION ALL SELECT batch_id, 'null_time', count(*) FILTER (WHERE "time" IS NULL)
  FROM k GROUP BY batch_id
  UNION ALL SELECT batch_id, 'name_too_long', count(*) FILTER (WHERE length(location_name) > 100)
  FROM k GROUP BY batch_id)
WHERE violations > 0
"""

FORECAST_REVISIONS_SQL = f"""
WITH k AS ({KEPT_BATCH_ROWS_SQL})
SELECT location_name, "time", count(*) AS versions, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, min({nn_sql('temperature_2m')}) AS min_temp,
       max({nn_sql('temperature_2m')}) AS max_temp,
       {rnd_sql(dec_sql('max(' + nn_sql('temperature_2m') + ')') + ' - '
                + dec_sql('min(' + nn_sql('temperature_2m') + ')'), 1)} AS temp_spread
FROM k WHERE "time" IS NOT NULL GROUP BY location_name, "time"
"""

LATEST_FORECAST_AS_OF_SQL = f"""
WITH k AS ({KEPT_BATCH_ROWS_SQL}),
m AS (SELECT make_timestamptz(min(epoch_us(fetched_at))
                              + (max(epoch_us(fetched_at)) - min(epoch_us(fetched_at))) // 2)
        AS as_of FROM forecast_batches)
SELECT location_name, "time", batch_id, fetched_at, {nn_sql('temperature_2m')} AS temperature_2m,
       {nn_sql('relative_humidity_2m')} AS relative_humidity_2m,
       {nn_sql('precipitation')} AS precipitation, {nn_sql('wind_speed_10m')} AS wind_speed_10m,
       {nn_sql('wind_direction_10m')} AS wind_direction_10m, weather_code,
       {nn_sql('surface_pressure')} AS surface_pressure
FROM (SELECT *, row_number() OVER (PARTITION BY location_name, "time"
                                   ORDER BY fetched_at DESC, batch_id DESC) AS r
      FROM k WHERE "time" IS NOT NULL AND fetched_at <= (SELECT as_of FROM m))
WHERE r = 1
"""

_HISTORY_MEASURES = ", ".join(f"{nn_sql(m)} AS {m}" if m in DOUBLE_MEASURES else m for m in MEASURES)
_HISTORY_CHANGED = " OR ".join(f"{m} IS DISTINCT FROM lag({m}) OVER o" for m in MEASURES)
FORECAST_HISTORY_SQL = f"""
WITH k AS ({KEPT_BATCH_ROWS_SQL}),
u AS (SELECT location_name, "time", batch_id, fetched_at, {_HISTORY_MEASURES} FROM k WHERE "time" IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY location_name, "time", fetched_at ORDER BY batch_id DESC) = 1),
c AS (SELECT *, lag(batch_id) OVER o IS NULL OR {_HISTORY_CHANGED} AS fresh
      FROM u WINDOW o AS (PARTITION BY location_name, "time" ORDER BY fetched_at))
SELECT location_name, "time", row_number() OVER o AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER o AS valid_to, batch_id, {", ".join(MEASURES)}
FROM c WHERE fresh WINDOW o AS (PARTITION BY location_name, "time" ORDER BY fetched_at)
"""

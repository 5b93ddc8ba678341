"""Analytical reports over the stored forecast table.

Every report takes the table as a DataFrame and returns a DataFrame; literals of the original
SQL reports (k, location names, date ranges, zones) are parameters with the same defaults.
Conventions shared by all reports:

* NaN counts as missing (NULL) in every aggregate, sort and output column.
* Sums, means and differences are exact on the shortest decimal text of each value and are
  rounded half away from zero (see ``hourcast.functions.numeric``).
* In "largest first" orderings a NULL ranks above every number, as a descending sort does in
  the relational database the reports were written for; every top-k sort has a full tie-breaker
  so results are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.functions import (
    difference, exact_groups, exact_over, mean_of, mean_order, nan_to_null, rounded, sqltext, sum_of,
    sum_order, weather_condition,
)
from hourcast.functions.sqltext import dec, mean, nn, rnd, utc, zoned
from hourcast.operators.ranking import rank_within
from hourcast.operators.series import (
    BUCKET, HOUR_US, OWN, with_previous, with_row_halo, with_time_halo,
)
from hourcast.session import spread


def _day(zone: str = "UTC"):
    t = F.col("time")
    return F.to_date(t if zone == "UTC" else F.from_utc_timestamp(t, zone))


def location_summary(table: DataFrame) -> DataFrame:
    """Per location: hours stored, mean/min/max temperature, mean humidity, total rain."""
    t = nan_to_null("temperature_2m")
    groups = exact_groups(table, ["location_name"], {
        "_temp": "temperature_2m", "_humidity": "relative_humidity_2m", "_rain": "precipitation"},
        total_hours=(F.count, F.lit(1)), _low=(F.min, t), _high=(F.max, t))
    return groups.select(
        "location_name", "total_hours", mean_of("_temp", 1).alias("avg_temp_c"),
        rounded("_low", 1).alias("min_temp_c"), rounded("_high", 1).alias("max_temp_c"),
        mean_of("_humidity", 1).alias("avg_humidity_pct"),
        sum_of("_rain", 2).alias("total_precip_mm")).orderBy("location_name")


def daily_summary(table: DataFrame, zone: str = "UTC") -> DataFrame:
    """High, low and mean temperature, mean wind and rain per location and calendar day."""
    t = nan_to_null("temperature_2m")
    groups = exact_groups(table, ["location_name", _day(zone).alias("forecast_day")], {
        "_temp": "temperature_2m", "_wind": "wind_speed_10m", "_rain": "precipitation"},
        daily_min_temp=(F.min, t), daily_max_temp=(F.max, t))
    return groups.select(
        "location_name", "forecast_day", mean_of("_temp", 1).alias("daily_avg_temp"),
        "daily_min_temp", "daily_max_temp", mean_of("_wind", 1).alias("daily_avg_wind_kmh"),
        sum_of("_rain").alias("daily_precip_mm")).orderBy("location_name", "forecast_day")


def _known(rows: DataFrame, column: str, skip_nulls: bool) -> DataFrame:
    return rows.filter(F.col(column).isNotNull()) if skip_nulls else rows


def windiest_hours(table: DataFrame, k: int = 5, skip_nulls: bool = False) -> DataFrame:
    """The k windiest hours over all locations; missing wind sorts first, or is left out."""
    wind = nan_to_null("wind_speed_10m")
    rows = table.select("location_name", "time", wind.alias("wind_speed_kmh"),
                        nan_to_null("wind_direction_10m").alias("wind_direction_10m"),
                        nan_to_null("temperature_2m").alias("temperature_2m"))
    return (_known(rows, "wind_speed_kmh", skip_nulls)
            .orderBy(F.col("wind_speed_kmh").desc_nulls_first(), "location_name", "time")
            .limit(k))


def daily_temperature_rank(table: DataFrame, zone: str = "UTC") -> DataFrame:
    """Rank locations within each calendar day of ``zone`` by exact mean temperature, warmest first."""
    groups = exact_groups(table, [_day(zone).alias("forecast_day"), "location_name"], {"_temp": "temperature_2m"})
    daily = groups.select("forecast_day", "location_name", mean_order("_temp").alias("_mean"),
                          mean_of("_temp", 1).alias("avg_temp"))
    return (rank_within(daily, "forecast_day", F.col("_mean").desc_nulls_first(), "temp_rank")
            .select("forecast_day", "location_name", "avg_temp", "temp_rank")
            .orderBy("forecast_day", "temp_rank", "location_name"))


def weather_conditions(table: DataFrame, k: int = 20) -> DataFrame:
    """Latest k hours with a weather code, labelled with their condition."""
    return (table.filter(F.col("weather_code").isNotNull())
            .select("location_name", "time", "weather_code",
                    weather_condition("weather_code").alias("weather_condition"),
                    nan_to_null("temperature_2m").alias("temperature_2m"),
                    nan_to_null("precipitation").alias("precipitation"))
            .orderBy(F.col("time").desc(), "location_name")
            .limit(k))


def hourly_temperature_change(table: DataFrame, k: int = 10, skip_nulls: bool = False) -> DataFrame:
    """Largest changes from each location's previous stored hour (whatever the gap).

    A missing temperature after a known one is a missing change, which sorts first or is left out.
    """
    rows = table.select("id", "location_name", "time",
                        nan_to_null("temperature_2m").alias("temperature_2m"))
    paired = with_previous(rows, "location_name", ["time", "id"], ["temperature_2m"])
    changes = (paired.withColumnRenamed("prev_temperature_2m", "prev_temp")
               .filter(F.col("_has_prev") & F.col("prev_temp").isNotNull())
               .withColumn("_diff", difference("temperature_2m", "prev_temp")))
    return (_known(changes, "_diff", skip_nulls)
            .orderBy(F.abs("_diff").desc_nulls_first(), "location_name", "time")
            .limit(k)
            .select("location_name", "time", "temperature_2m", "prev_temp",
                    difference("temperature_2m", "prev_temp", 1).alias("temp_change_1h")))


def monthly_precipitation(table: DataFrame, start="2026-06-01", end="2026-07-01",
                          zone: str = "UTC") -> DataFrame:
    """Total, mean hourly rain and wet hours per location and month in [start, end).

    Months, and both bounds, are those of ``zone``; a month is given as the instant it begins.
    """
    lo, hi = (F.lit(_instant(bound)) for bound in (start, end))
    month = F.date_trunc("month", "time")
    if zone != "UTC":
        lo, hi = F.to_utc_timestamp(lo, zone), F.to_utc_timestamp(hi, zone)
        month = F.to_utc_timestamp(F.date_trunc("month", F.from_utc_timestamp("time", zone)), zone)
    p = nan_to_null("precipitation")
    rows = table.filter((F.col("time") >= lo) & (F.col("time") < hi))
    groups = exact_groups(rows, ["location_name", month.alias("month")], {"_rain": "precipitation"}, wet_hours=(F.count_if, p > 0))
    return groups.select("location_name", "month", sum_of("_rain", 1).alias("total_precip_mm"),
                         mean_of("_rain", 2).alias("avg_hourly_precip_mm"),
                         F.col("wet_hours").cast("bigint").alias("wet_hours")).orderBy("location_name", "month")


def compare_locations(table: DataFrame, a: str = "Harrowmere Quay", b: str | None = None,
                      k: int = 10, skip_nulls: bool = False) -> DataFrame:
    """Temperature of ``a`` minus ``b`` at hours both have; the k largest differences.

    A difference with a missing temperature sorts first, or is left out.
    """
    if b is None:
        raise ValueError("compare_locations needs a second location name b")
    left = table.filter(F.col("location_name") == a).select(
        "time", nan_to_null("temperature_2m").alias("a_temp"))
    right = table.filter(F.col("location_name") == b).select(
        "time", nan_to_null("temperature_2m").alias("b_temp"))
    paired = left.join(right, "time", "inner").withColumn("_diff", difference("a_temp", "b_temp"))
    return (_known(paired, "_diff", skip_nulls)
            .orderBy(F.abs("_diff").desc_nulls_first(), "time", "a_temp", "b_temp")
            .limit(k)
            .select("time", "a_temp", "b_temp", difference("a_temp", "b_temp", 1).alias("temp_diff_c")))


def avg_city_temp(table: DataFrame) -> DataFrame:
    """Unrounded mean temperature per location (NaN as missing)."""
    return table.groupBy("location_name").agg(
        F.avg(nan_to_null("temperature_2m")).alias("avg_temp"))


AVG_CITY_TEMP_SQL = """
SELECT location_name, avg(CASE WHEN NOT isnan(temperature_2m) THEN temperature_2m END) AS avg_temp
FROM {table}
GROUP BY location_name
"""


def register_avg_city_temp(spark: SparkSession, table_view: str = "hourly_forecasts",
                           view: str = "avg_city_temp") -> DataFrame:
    """Register ``avg_city_temp`` as a view over the named table view, re-evaluated per query."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS " + AVG_CITY_TEMP_SQL.format(table=table_view))
    return spark.table(view)


def prevailing_wind(table: DataFrame) -> DataFrame:
    """Per location and UTC month: mean wind speed, and strength and direction of the mean wind vector.

    Directions are averaged as vectors, so equal winds from 350 and 10 degrees give 0, not 180.
    Winds that cancel out (below 0.001 km/h) have no direction.
    """
    speed, degrees = nan_to_null("wind_speed_10m"), nan_to_null("wind_direction_10m")
    rows = table.select("location_name", F.date_trunc("month", "time").alias("month"), speed.alias("_v"),
                        F.radians(degrees).alias("_a")).filter("_v is not null and _a is not null")
    means = rows.groupBy("location_name", "month").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("_v").alias("mean_speed_kmh"),
        F.avg(F.col("_v") * F.cos("_a")).alias("_x"), F.avg(F.col("_v") * F.sin("_a")).alias("_y"))
    length = F.hypot("_x", "_y")
    angle = F.round(F.pmod(F.degrees(F.atan2("_y", "_x")), F.lit(360.0)), 1)
    return means.select("location_name", "month", "hours", "mean_speed_kmh",
                        F.when(length < 0.001, 0.0).otherwise(length).alias("resultant_speed_kmh"),
                        F.when(length >= 0.001, F.when(angle >= 360, 0.0).otherwise(angle))
                        .alias("prevailing_direction"))


def extreme_conditions(table: DataFrame, hot: float = 30, cold: float = 0, gale: float = 50,
                       downpour: float = 3) -> DataFrame:
    """Hours that break any threshold, with one flag per rule; missing values break none."""
    t, w, p = (nan_to_null(c) for c in ("temperature_2m", "wind_speed_10m", "precipitation"))
    flags = {
        "is_hot": F.coalesce(t >= hot, F.lit(False)),
        "is_cold": F.coalesce(t <= cold, F.lit(False)),
        "is_windy": F.coalesce(w >= gale, F.lit(False)),
        "is_wet": F.coalesce(p >= downpour, F.lit(False)),
    }
    out = table.select("location_name", "time", t.alias("temperature_2m"),
                       w.alias("wind_speed_10m"), p.alias("precipitation"),
                       *[v.alias(k) for k, v in flags.items()])
    return out.filter(F.col("is_hot") | F.col("is_cold") | F.col("is_windy") | F.col("is_wet"))


def moving_average(table: DataFrame, centred: bool = False) -> DataFrame:
    """Seven-row moving mean temperature per location: trailing, or centred (3 + 1 + 3)."""
    before, after = (3, 3) if centred else (6, 0)
    rows = table.select("id", "location_name", "time",
                        nan_to_null("temperature_2m").alias("temperature_2m"))
    halo = with_row_halo(rows, "location_name", ["time", "id"], before, after)
    w = (Window.partitionBy("location_name", BUCKET).orderBy("time", "id")
         .rowsBetween(-before, after))
    return (halo.withColumn("_m", exact_over("temperature_2m", w))
            .filter(F.col(OWN))
            .select("location_name", "time", "temperature_2m",
                    mean_of("_m", 1).alias("moving_avg_temp")))


def moving_average_time_frame(table: DataFrame, hours: int = 6) -> DataFrame:
    """Mean temperature over the rows in [time - 6 h, time] of the same location."""
    rows = table.select("location_name", "time",
                        nan_to_null("temperature_2m").alias("temperature_2m"))
    halo = spread(with_time_halo(rows, "time", hours * HOUR_US), "location_name", BUCKET)
    w = (Window.partitionBy("location_name", BUCKET).orderBy(F.unix_micros("time"))
         .rangeBetween(-hours * HOUR_US, 0))
    return (halo.withColumn("_m", exact_over("temperature_2m", w))
            .withColumn("rows_in_window", F.count(F.lit(1)).over(w).cast("bigint"))
            .filter(F.col(OWN))
            .select("location_name", "time", "temperature_2m",
                    mean_of("_m", 1).alias("moving_avg_temp"), "rows_in_window"))


def rolling_24h_precip(table: DataFrame, hours: int = 24) -> DataFrame:
    """Rain summed over (time - 24 h, time] at every stored hour of each location."""
    rows = table.select("location_name", "time",
                        nan_to_null("precipitation").alias("precipitation"))
    span = hours * HOUR_US
    halo = spread(with_time_halo(rows, "time", span), "location_name", BUCKET)
    w = (Window.partitionBy("location_name", BUCKET).orderBy(F.unix_micros("time"))
         .rangeBetween(-span + 1, 0))
    return (halo.withColumn("_s", exact_over("precipitation", w))
            .withColumn("rows_in_window", F.count(F.lit(1)).over(w).cast("bigint"))
            .filter(F.col(OWN))
            .select("location_name", "time", "precipitation",
                    sum_of("_s", 2).alias("precip_24h"), "rows_in_window"))


def series_gaps(table: DataFrame) -> DataFrame:
    """One row per pair of consecutive stored hours of a location more than an hour apart."""
    rows = table.select("location_name", "time")
    paired = with_previous(rows, "location_name", ["time"], ["time"])
    gap_us = F.unix_micros("time") - F.unix_micros("prev_time")
    return (paired.filter(F.col("_has_prev") & (gap_us > HOUR_US))
            .select("location_name", F.col("prev_time").alias("gap_after"),
                    F.col("time").alias("gap_before"),
                    (F.floor(gap_us / F.lit(HOUR_US)) - 1).cast("bigint").alias("missing_hours")))


def daily_completeness(table: DataFrame) -> DataFrame:
    """Hours stored and hours with a temperature per location and UTC day."""
    return (table.groupBy("location_name", _day().alias("day"))
            .agg(F.count(F.lit(1)).alias("hours_present"),
                 F.count(nan_to_null("temperature_2m")).alias("hours_with_temperature"))
            .withColumn("is_complete", F.col("hours_present") == 24))


def wet_spells(table: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet hours (rain above 0) per location."""
    p = nan_to_null("precipitation")
    rows = table.select("id", "location_name", "time", p.alias("precipitation"),
                        F.coalesce(p > 0, F.lit(False)).alias("_wet"))
    paired = with_previous(rows, "location_name", ["time", "id"], ["time", "_wet"])
    follows = (F.col("prev__wet") & (F.unix_micros("time") - F.unix_micros("prev_time") == HOUR_US))
    wet = paired.filter("_wet").withColumn(
        "_start", F.when(~F.coalesce(follows, F.lit(False)), F.col("time")))
    # A spell's start is the latest start at or before a wet row; carry it across day buckets.
    wet = wet.withColumn(BUCKET, F.to_date("time"))
    w_in = (Window.partitionBy("location_name", BUCKET).orderBy("time", "id")
            .rowsBetween(Window.unboundedPreceding, 0))
    starts = wet.groupBy("location_name", BUCKET).agg(F.max("_start").alias("_day_start"))
    w_days = (Window.partitionBy("location_name").orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = starts.withColumn("_carry", F.max("_day_start").over(w_days)).drop("_day_start")
    spells = (wet.withColumn("_in_day", F.max("_start").over(w_in))
              .join(carry, ["location_name", BUCKET], "left")
              .withColumn("spell_start", F.coalesce("_in_day", "_carry")))
    groups = exact_groups(spells, ["location_name", "spell_start"], {"_rain": "precipitation"},
                          spell_end=(F.max, F.col("time")), hours=(F.count, F.lit(1)))
    return groups.select("location_name", "spell_start", "spell_end", "hours",
                         sum_of("_rain", 2).alias("total_precip_mm"))


def condition_hours(table: DataFrame) -> DataFrame:
    """Hours per location and condition label, and their share of the location's coded hours."""
    coded = table.filter(F.col("weather_code").isNotNull()).select(
        "location_name", weather_condition("weather_code").alias("weather_condition"))
    counts = coded.groupBy("location_name", "weather_condition").agg(
        F.count(F.lit(1)).alias("hours"))
    totals = coded.groupBy("location_name").agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(totals, "location_name")
            .select("location_name", "weather_condition", "hours",
                    (F.col("hours") / F.col("_total")).alias("share")))


def condition_transitions(table: DataFrame) -> DataFrame:
    """How often each condition is followed by each condition in a location's next stored hour."""
    rows = table.select("id", "location_name", "time",
                        weather_condition("weather_code").alias("to_condition"))
    paired = with_previous(rows, "location_name", ["time", "id"], ["to_condition"])
    return (paired.filter(F.col("_has_prev") & F.col("prev_to_condition").isNotNull()
                          & F.col("to_condition").isNotNull())
            .groupBy("location_name", F.col("prev_to_condition").alias("from_condition"),
                     "to_condition")
            .agg(F.count(F.lit(1)).alias("transitions")))


def hottest_hour_per_day(table: DataFrame) -> DataFrame:
    """Warmest hour of each location and UTC day; ties go to the earliest time."""
    t = nan_to_null("temperature_2m")
    rows = table.select("location_name", _day().alias("day"), "time", t.alias("temperature_2m")) \
        .filter(F.col("temperature_2m").isNotNull())
    # Pre-aggregated per group: the max of (temperature, -time) needs no window or full sort.
    best = rows.groupBy("location_name", "day").agg(
        F.max(F.struct("temperature_2m", (-F.unix_micros("time")).alias("_neg"))).alias("_b"))
    return best.select("location_name", "day",
                       F.timestamp_micros(-F.col("_b._neg")).alias("time"),
                       F.col("_b.temperature_2m").alias("temperature_2m"))


def top_windiest_per_location(table: DataFrame, k: int = 3) -> DataFrame:
    """The k windiest hours of every location; ties go to the earlier time."""
    w = Window.partitionBy("location_name").orderBy(F.col("wind_speed_10m").desc(), "time")
    return (table.select("location_name", "time", nan_to_null("wind_speed_10m").alias("wind_speed_10m"))
            .filter(F.col("wind_speed_10m").isNotNull())
            .withColumn("wind_rank", F.row_number().over(w))
            .filter(F.col("wind_rank") <= k)
            .select("location_name", "wind_rank", "time", "wind_speed_10m"))


def monthly_precipitation_rank(table: DataFrame) -> DataFrame:
    """Rank locations within each UTC month by exact total rain, wettest first, NULLs last."""
    groups = exact_groups(table, [F.date_trunc("month", "time").alias("month"), "location_name"],
                          {"_rain": "precipitation"})
    monthly = groups.select("month", "location_name", sum_order("_rain").alias("_sum"),
                            sum_of("_rain", 1).alias("total_precip_mm"))
    ranked = rank_within(monthly, "month", F.col("_sum").desc_nulls_last(), "precip_rank")
    return ranked.select("month", "location_name", "total_precip_mm", "precip_rank")


def approx_temperature_quantiles(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per location (rank error n/accuracy)."""
    t = nan_to_null("temperature_2m")
    q = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    return (table.groupBy("location_name")
            .agg(F.count(t).alias("n"), q.alias("_q"))
            .filter(F.col("n") > 0)
            .select("location_name", "n", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def location_coverage(table: DataFrame) -> DataFrame:
    """Per location: first and last stored hour, hours present, hours spanned and coverage.

    A share well below 1 flags a location whose fetches stopped or failed for a while.
    """
    return (table.groupBy("location_name")
            .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 F.count(F.lit(1)).alias("hours_present"))
            .withColumn("hours_spanned", (F.floor(
                (F.unix_micros("last_time") - F.unix_micros("first_time")) / F.lit(HOUR_US))
                + 1).cast("bigint"))
            .withColumn("coverage", F.col("hours_present") / F.col("hours_spanned")))


def table_integrity_check(table: DataFrame, double_columns: list[str] | None = None) -> DataFrame:
    """Violations per declared rule of the stored table; always one row per rule."""
    from hourcast.operators.validation import table_rule_counts
    return table_rule_counts(table, double_columns)


def _instant(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each text states one report over a view named ``hourly_forecasts``; tests compare them with
# the DataFrame implementations above.

_LABELS_SQL = ("CASE weather_code WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear' "
               "WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast' WHEN 45 THEN 'Fog' "
               "WHEN 48 THEN 'Depositing rime fog' WHEN 51 THEN 'Light drizzle' "
               "WHEN 53 THEN 'Moderate drizzle' WHEN 55 THEN 'Dense drizzle' "
               "WHEN 61 THEN 'Slight rain' WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain' "
               "WHEN 71 THEN 'Slight snow fall' WHEN 73 THEN 'Moderate snow fall' "
               "WHEN 75 THEN 'Heavy snow fall' ELSE 'Other' END")

LOCATION_SUMMARY_SQL = f"""
SELECT location_name, count(*) AS total_hours, {mean('t', 1)} AS avg_temp_c,
       {rnd('min(t)', 1)} AS min_temp_c, {rnd('max(t)', 1)} AS max_temp_c,
       {mean('h', 1)} AS avg_humidity_pct, {rnd('sum(p)', 2)} AS total_precip_mm
FROM (SELECT location_name, {dec('temperature_2m')} AS t, {dec('relative_humidity_2m')} AS h,
             {dec('precipitation')} AS p FROM hourly_forecasts)
GROUP BY location_name ORDER BY location_name
"""


def _daily_summary_sql(day_expr: str) -> str:
    return f"""
SELECT location_name, forecast_day, {mean('t', 1)} AS daily_avg_temp,
       CAST(min(t) AS DOUBLE) AS daily_min_temp, CAST(max(t) AS DOUBLE) AS daily_max_temp,
       {mean('w', 1)} AS daily_avg_wind_kmh, CAST(sum(p) AS DOUBLE) AS daily_precip_mm
FROM (SELECT location_name, {day_expr} AS forecast_day, {dec('temperature_2m')} AS t,
             {dec('wind_speed_10m')} AS w, {dec('precipitation')} AS p FROM hourly_forecasts)
GROUP BY location_name, forecast_day ORDER BY location_name, forecast_day
"""


DAILY_SUMMARY_SQL = _daily_summary_sql(f"CAST({utc()} AS DATE)")
DAILY_SUMMARY_LONDON_SQL = _daily_summary_sql("""CAST(("time" AT TIME ZONE 'Europe/London') AS DATE)""")

WINDIEST_HOURS_SQL = f"""
SELECT location_name, "time", {nn('wind_speed_10m')} AS wind_speed_kmh,
       {nn('wind_direction_10m')} AS wind_direction_10m, {nn('temperature_2m')} AS temperature_2m
FROM hourly_forecasts
ORDER BY wind_speed_kmh DESC NULLS FIRST, location_name, "time" LIMIT 5
"""

DAILY_TEMPERATURE_RANK_SQL = f"""
WITH d AS (
  SELECT CAST({utc()} AS DATE) AS forecast_day, location_name,
         sum({dec('temperature_2m')}) AS s, count({dec('temperature_2m')}) AS n
  FROM hourly_forecasts GROUP BY 1, 2)
SELECT forecast_day, location_name, {sqltext.mean_of('s', 'n', 1)} AS avg_temp,
       CAST(rank() OVER (PARTITION BY forecast_day
                         ORDER BY CASE WHEN n > 0 THEN s / n END DESC NULLS FIRST) AS BIGINT)
         AS temp_rank
FROM d ORDER BY forecast_day, temp_rank, location_name
"""

WEATHER_CONDITIONS_SQL = f"""
SELECT location_name, "time", weather_code, {_LABELS_SQL} AS weather_condition,
       {nn('temperature_2m')} AS temperature_2m, {nn('precipitation')} AS precipitation
FROM hourly_forecasts WHERE weather_code IS NOT NULL
ORDER BY "time" DESC, location_name LIMIT 20
"""

HOURLY_TEMPERATURE_CHANGE_SQL = f"""
WITH s AS (
  SELECT location_name, "time", {nn('temperature_2m')} AS temperature_2m,
         lag({nn('temperature_2m')}) OVER (PARTITION BY location_name ORDER BY "time", id)
           AS prev_temp,
         row_number() OVER (PARTITION BY location_name ORDER BY "time", id) AS rn
  FROM hourly_forecasts)
SELECT location_name, "time", temperature_2m, prev_temp,
       {rnd(dec('temperature_2m') + ' - ' + dec('prev_temp'), 1)} AS temp_change_1h
FROM s WHERE rn > 1 AND prev_temp IS NOT NULL
ORDER BY abs({dec('temperature_2m')} - {dec('prev_temp')}) DESC NULLS FIRST, location_name, "time"
LIMIT 10
"""

MONTHLY_PRECIPITATION_SQL = f"""
SELECT location_name, {zoned("date_trunc('month', " + utc() + ")")} AS month,
       {rnd('sum(p)', 1)} AS total_precip_mm, {mean('p', 2)} AS avg_hourly_precip_mm,
       count(*) FILTER (WHERE p > 0) AS wet_hours
FROM (SELECT location_name, "time", {dec('precipitation')} AS p FROM hourly_forecasts
      WHERE "time" >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
        AND "time" < TIMESTAMPTZ '2026-07-01 00:00:00+00')
GROUP BY 1, 2 ORDER BY 1, 2
"""

COMPARE_LOCATIONS_SQL = f"""
WITH b AS (
  SELECT location_name FROM hourly_forecasts WHERE location_name <> 'Harrowmere Quay'
  GROUP BY location_name ORDER BY count(*) DESC, location_name LIMIT 1),
x AS (SELECT "time", {nn('temperature_2m')} AS a_temp FROM hourly_forecasts
      WHERE location_name = 'Harrowmere Quay'),
y AS (SELECT "time", {nn('temperature_2m')} AS b_temp FROM hourly_forecasts
      WHERE location_name = (SELECT location_name FROM b))
SELECT x."time", a_temp, b_temp, {rnd(dec('a_temp') + ' - ' + dec('b_temp'), 1)} AS temp_diff_c
FROM x JOIN y ON x."time" = y."time"
ORDER BY abs({dec('a_temp')} - {dec('b_temp')}) DESC NULLS FIRST, x."time", a_temp, b_temp
LIMIT 10
"""

AVG_CITY_TEMP_ORACLE_SQL = f"""
SELECT location_name, avg({nn('temperature_2m')}) AS avg_temp
FROM hourly_forecasts GROUP BY location_name
"""

EXTREME_CONDITIONS_SQL = f"""
SELECT * FROM (
  SELECT location_name, "time", {nn('temperature_2m')} AS temperature_2m,
         {nn('wind_speed_10m')} AS wind_speed_10m, {nn('precipitation')} AS precipitation,
         coalesce({nn('temperature_2m')} >= 30, false) AS is_hot,
         coalesce({nn('temperature_2m')} <= 0, false) AS is_cold,
         coalesce({nn('wind_speed_10m')} >= 50, false) AS is_windy,
         coalesce({nn('precipitation')} >= 3, false) AS is_wet
  FROM hourly_forecasts)
WHERE is_hot OR is_cold OR is_windy OR is_wet
"""

_ROWS_7 = '(PARTITION BY location_name ORDER BY "time", id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)'
_RANGE_6H = ('(PARTITION BY location_name ORDER BY "time" '
             'RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND CURRENT ROW)')

MOVING_AVERAGE_SQL = f"""
SELECT location_name, "time", {nn('temperature_2m')} AS temperature_2m,
       {mean(dec('temperature_2m'), 1, _ROWS_7)}
         AS moving_avg_temp
FROM hourly_forecasts
"""

MOVING_AVERAGE_TIME_FRAME_SQL = f"""
SELECT location_name, "time", {nn('temperature_2m')} AS temperature_2m,
       {mean(dec('temperature_2m'), 1, _RANGE_6H)}
         AS moving_avg_temp,
       count(*) OVER (PARTITION BY location_name ORDER BY "time"
                      RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND CURRENT ROW) AS rows_in_window
FROM hourly_forecasts
"""

ROLLING_24H_PRECIP_SQL = f"""
SELECT location_name, "time", {nn('precipitation')} AS precipitation,
       {rnd('sum(' + dec('precipitation') + ') OVER w', 2)} AS precip_24h,
       count(*) OVER w AS rows_in_window
FROM hourly_forecasts
WINDOW w AS (PARTITION BY location_name ORDER BY "time"
             RANGE BETWEEN INTERVAL '23 hours 59 minutes 59.999999 seconds' PRECEDING
             AND CURRENT ROW)
"""

SERIES_GAPS_SQL = """
SELECT location_name, prev AS gap_after, "time" AS gap_before,
       CAST((epoch_us("time") - epoch_us(prev)) // 3600000000 - 1 AS BIGINT) AS missing_hours
FROM (SELECT location_name, "time",
             lag("time") OVER (PARTITION BY location_name ORDER BY "time") AS prev
      FROM hourly_forecasts)
WHERE prev IS NOT NULL AND epoch_us("time") - epoch_us(prev) > 3600000000
"""

DAILY_COMPLETENESS_SQL = f"""
SELECT location_name, CAST({utc()} AS DATE) AS day, count(*) AS hours_present,
       count({nn('temperature_2m')}) AS hours_with_temperature, count(*) = 24 AS is_complete
FROM hourly_forecasts GROUP BY 1, 2
"""

WET_SPELLS_SQL = f"""
WITH s AS (
  SELECT location_name, "time", id, {dec('precipitation')} AS p,
         coalesce({nn('precipitation')} > 0, false) AS wet,
         lag(coalesce({nn('precipitation')} > 0, false))
           OVER (PARTITION BY location_name ORDER BY "time", id) AS prev_wet,
         lag("time") OVER (PARTITION BY location_name ORDER BY "time", id) AS prev_time
  FROM hourly_forecasts),
m AS (
  SELECT *, CASE WHEN NOT coalesce(prev_wet AND epoch_us("time") - epoch_us(prev_time)
                                   = 3600000000, false) THEN "time" END AS start
  FROM s WHERE wet),
g AS (
  SELECT *, max(start) OVER (PARTITION BY location_name ORDER BY "time", id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell_start
  FROM m)
SELECT location_name, spell_start, max("time") AS spell_end, count(*) AS hours,
       {rnd('sum(p)', 2)} AS total_precip_mm
FROM g GROUP BY location_name, spell_start
"""

CONDITION_HOURS_SQL = f"""
SELECT location_name, weather_condition, count(*) AS hours,
       count(*) / sum(count(*)) OVER (PARTITION BY location_name) AS share
FROM (SELECT location_name, {_LABELS_SQL} AS weather_condition FROM hourly_forecasts
      WHERE weather_code IS NOT NULL)
GROUP BY 1, 2
"""

CONDITION_TRANSITIONS_SQL = f"""
SELECT location_name, from_condition, to_condition, count(*) AS transitions
FROM (SELECT location_name,
             lag(CASE WHEN weather_code IS NOT NULL THEN {_LABELS_SQL} END)
               OVER (PARTITION BY location_name ORDER BY "time", id) AS from_condition,
             CASE WHEN weather_code IS NOT NULL THEN {_LABELS_SQL} END AS to_condition
      FROM hourly_forecasts)
WHERE from_condition IS NOT NULL AND to_condition IS NOT NULL
GROUP BY 1, 2, 3
"""

HOTTEST_HOUR_PER_DAY_SQL = f"""
SELECT location_name, day, "time", temperature_2m FROM (
  SELECT location_name, CAST({utc()} AS DATE) AS day, "time",
         {nn('temperature_2m')} AS temperature_2m,
         row_number() OVER (PARTITION BY location_name, CAST({utc()} AS DATE)
                            ORDER BY {nn('temperature_2m')} DESC, "time") AS rn
  FROM hourly_forecasts WHERE {nn('temperature_2m')} IS NOT NULL)
WHERE rn = 1
"""

TOP_WINDIEST_PER_LOCATION_SQL = f"""
SELECT location_name, CAST(wind_rank AS INTEGER) AS wind_rank, "time", wind_speed_10m FROM (
  SELECT location_name, "time", {nn('wind_speed_10m')} AS wind_speed_10m,
         row_number() OVER (PARTITION BY location_name
                            ORDER BY {nn('wind_speed_10m')} DESC, "time") AS wind_rank
  FROM hourly_forecasts WHERE {nn('wind_speed_10m')} IS NOT NULL)
WHERE wind_rank <= 3
"""

MONTHLY_PRECIPITATION_RANK_SQL = f"""
SELECT month, location_name, {rnd('s', 1)} AS total_precip_mm,
       CAST(rank() OVER (PARTITION BY month ORDER BY s DESC NULLS LAST) AS BIGINT) AS precip_rank
FROM (SELECT {zoned("date_trunc('month', " + utc() + ")")} AS month, location_name,
             sum({dec('precipitation')}) AS s
      FROM hourly_forecasts GROUP BY 1, 2)
"""

TABLE_INTEGRITY_CHECK_SQL = """
WITH t AS (SELECT *, count(*) OVER (PARTITION BY id) AS id_n,
                  count(*) OVER (PARTITION BY location_name, "time") AS key_n
           FROM hourly_forecasts)
SELECT rule, violations FROM (
  SELECT 'null_id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM t
  UNION ALL SELECT 'null_location_name', count(*) FILTER (WHERE location_name IS NULL) FROM t
  UNION ALL SELECT 'null_time', count(*) FILTER (WHERE "time" IS NULL) FROM t
  UNION ALL SELECT 'name_too_long', count(*) FILTER (WHERE length(location_name) > 100) FROM t
  UNION ALL SELECT 'duplicate_id', count(*) FILTER (WHERE id IS NOT NULL AND id_n > 1) FROM t
  UNION ALL SELECT 'duplicate_key', count(*) FILTER (WHERE key_n > 1) FROM t
  UNION ALL SELECT 'nan_value', count(*) FILTER (WHERE isnan(latitude) OR isnan(longitude)
      OR isnan(elevation_m) OR isnan(temperature_2m) OR isnan(relative_humidity_2m)
      OR isnan(precipitation) OR isnan(wind_speed_10m) OR isnan(wind_direction_10m)
      OR isnan(surface_pressure)) FROM t)
"""

LOCATION_COVERAGE_SQL = """
SELECT location_name, min("time") AS first_time, max("time") AS last_time,
       count(*) AS hours_present,
       CAST((epoch_us(max("time")) - epoch_us(min("time"))) // 3600000000 + 1 AS BIGINT)
         AS hours_spanned,
       count(*) / ((epoch_us(max("time")) - epoch_us(min("time"))) // 3600000000 + 1)
         AS coverage
FROM hourly_forecasts GROUP BY location_name
"""

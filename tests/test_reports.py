"""Edge cases of the reports on small hand-written tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hourcast.operators import reports as R
from tests.builders import table_rows, ts

NAN = float("nan")


def test_rounding_is_exact_and_half_away_from_zero(spark):
    t = table_rows(spark, [
        {"location_name": "A", "time": ts(2026, 6, 1, 0), "temperature_2m": 0.25,
         "precipitation": 1.005},
        {"location_name": "A", "time": ts(2026, 6, 1, 1), "temperature_2m": 0.35,
         "precipitation": NAN},
        {"location_name": "B", "time": ts(2026, 6, 1, 0), "temperature_2m": -0.25},
    ])
    rows = {r["location_name"]: r for r in R.location_summary(t).collect()}
    assert rows["A"]["avg_temp_c"] == 0.3          # exact mean 0.30, not 0.29999...
    assert rows["A"]["total_precip_mm"] == 1.01    # 1.005 as written, half away from zero
    assert rows["A"]["total_hours"] == 2           # NaN rows still count as hours
    assert rows["B"]["min_temp_c"] == -0.3
    assert rows["B"]["total_precip_mm"] is None    # no value at all gives NULL


def test_rank_uses_unrounded_mean_and_leaves_gaps(spark):
    day = ts(2026, 6, 1, 0)
    t = table_rows(spark, [
        {"location_name": "A", "time": day, "temperature_2m": 1.04},
        {"location_name": "B", "time": day, "temperature_2m": 1.01},
        {"location_name": "C", "time": ts(2026, 6, 2, 0), "temperature_2m": 5.0},
        {"location_name": "D", "time": ts(2026, 6, 2, 0), "temperature_2m": 5.0},
        {"location_name": "E", "time": ts(2026, 6, 2, 0), "temperature_2m": 4.0},
    ])
    got = [(r["location_name"], r["avg_temp"], r["temp_rank"])
           for r in R.daily_temperature_rank(t).collect()]
    assert got == [("A", 1.0, 1), ("B", 1.0, 2), ("C", 5.0, 1), ("D", 5.0, 1), ("E", 4.0, 3)]


def test_missing_wind_sorts_first_and_ties_break_by_name_then_time(spark):
    t = table_rows(spark, [
        {"location_name": "A", "time": ts(2026, 6, 1, 0), "wind_speed_10m": 10.0},
        {"location_name": "B", "time": ts(2026, 6, 1, 0), "wind_speed_10m": NAN},
        {"location_name": "C", "time": ts(2026, 6, 1, 0), "wind_speed_10m": 20.0},
    ])
    assert [r["wind_speed_kmh"] for r in R.windiest_hours(t).collect()] == [None, 20.0, 10.0]
    six = table_rows(spark, [{"location_name": n, "time": ts(2026, 6, 1, h), "wind_speed_10m": 9.0}
                             for n, h in [("B", 1), ("A", 2), ("B", 0), ("A", 1), ("C", 0),
                                          ("A", 0)]])
    got = [(r["location_name"], r["time"].hour) for r in R.windiest_hours(six).collect()]
    assert got == [("A", 0), ("A", 1), ("A", 2), ("B", 0), ("B", 1)]


def test_month_bounds_and_all_null_group(spark):
    t = table_rows(spark, [
        {"location_name": "A", "time": ts(2026, 6, 1, 0), "precipitation": 0.5},
        {"location_name": "A", "time": ts(2026, 7, 1, 0), "precipitation": 0.7},
        {"location_name": "B", "time": ts(2026, 6, 3, 0), "precipitation": None},
    ])
    rows = {r["location_name"]: r for r in R.monthly_precipitation(t).collect()}
    assert rows["A"]["total_precip_mm"] == 0.5 and rows["A"]["wet_hours"] == 1
    assert rows["B"]["total_precip_mm"] is None and rows["B"]["wet_hours"] == 0


def test_change_spans_gaps_and_labels(spark):
    t = table_rows(spark, [
        {"location_name": "A", "time": ts(2026, 6, 1, h), "temperature_2m": v, "weather_code": c}
        for h, v, c in [(0, 1.0, 45), (1, 2.0, 80), (5, 7.5, None)]])
    change = R.hourly_temperature_change(t).collect()
    assert [(r["time"].hour, r["prev_temp"], r["temp_change_1h"]) for r in change] == [
        (5, 2.0, 5.5), (1, 1.0, 1.0)]
    labels = {r["weather_code"]: r["weather_condition"] for r in R.weather_conditions(t).collect()}
    assert labels == {45: "Fog", 80: "Other"}
    gaps = R.series_gaps(t).collect()
    assert [(g["gap_after"].hour, g["gap_before"].hour, g["missing_hours"]) for g in gaps] == [
        (1, 5, 3)]


def test_london_days_split_a_june_week_into_eight(spark):
    start = ts(2026, 6, 14, 0)
    t = table_rows(spark, [{"location_name": "A", "time": start + dt.timedelta(hours=h),
                            "temperature_2m": 10.0} for h in range(168)])
    utc_days = R.daily_summary(t).count()
    london = R.daily_summary(t, "Europe/London")
    assert utc_days == 7 and london.count() == 8
    counts = [r["n"] for r in t.groupBy(F.to_date(F.from_utc_timestamp("time", "Europe/London"))
                                        .alias("d")).agg(F.count("*").alias("n"))
              .orderBy("d").collect()]
    assert counts == [23, 24, 24, 24, 24, 24, 24, 1]


def test_compare_leaves_out_unmatched_hours(spark):
    t = table_rows(spark, [
        {"location_name": "A", "time": ts(2026, 6, 1, 0), "temperature_2m": 10.0},
        {"location_name": "A", "time": ts(2026, 6, 1, 1), "temperature_2m": 11.0},
        {"location_name": "B", "time": ts(2026, 6, 1, 0), "temperature_2m": 8.25},
    ])
    got = R.compare_locations(t, "A", "B").collect()
    assert [(r["time"].hour, r["temp_diff_c"]) for r in got] == [(0, 1.8)]


def _random_series(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for name in ["Hot", "Cold"]:
        h = 0
        for _ in range(400 if name == "Hot" else 60):
            h += rnd.choice([1, 1, 1, 2, 5, 30])
            rows.append({"location_name": name, "time": ts(2026, 1, 1) + dt.timedelta(hours=h),
                         "temperature_2m": rnd.choice([None, NAN, round(rnd.uniform(-5, 25), 1)]),
                         "precipitation": rnd.choice([0.0, 0.0, 0.1, 0.25, None, NAN])})
    return table_rows(spark, rows)


def test_wet_spells_cross_midnight(spark):
    t = table_rows(spark, [
        {"location_name": "A", "time": ts(2026, 6, 1, 22), "precipitation": 0.5},
        {"location_name": "A", "time": ts(2026, 6, 1, 23), "precipitation": 0.25},
        {"location_name": "A", "time": ts(2026, 6, 2, 0), "precipitation": 0.25},
        {"location_name": "A", "time": ts(2026, 6, 2, 2), "precipitation": 1.0},
        {"location_name": "A", "time": ts(2026, 6, 2, 3), "precipitation": 0.0},
    ])
    got = sorted((r["spell_start"].hour, r["spell_end"].hour, r["hours"], r["total_precip_mm"])
                 for r in R.wet_spells(t).collect())
    assert got == [(2, 2, 1, 1.0), (22, 0, 3, 1.0)]


def test_time_frame_window_shrinks_over_gaps(spark):
    t = table_rows(spark, [{"location_name": "A", "time": ts(2026, 6, 1, 0) + dt.timedelta(hours=h),
                            "temperature_2m": float(h), "precipitation": 1.0}
                           for h in [0, 1, 2, 20, 22, 23, 24, 25, 44]])
    base = F.lit(int(ts(2026, 6, 1, 0).timestamp()))
    hour = ((F.unix_seconds("time") - base) / 3600).cast("int").alias("h")
    got = {r["h"]: (r["moving_avg_temp"], r["rows_in_window"])
           for r in R.moving_average_time_frame(t).select(hour, "*").collect()}
    assert got[25] == (22.8, 5)     # [19, 25] holds hours 20, 22, 23, 24 and 25
    assert got[24] == (22.3, 4)     # 22.25 rounds half away from zero
    assert got[44] == (44.0, 1)
    roll = {r["h"]: r["rows_in_window"]
            for r in R.rolling_24h_precip(t).select(hour, "*").collect()}
    assert roll[24] == 6            # (0, 24] leaves out hour 0
    assert roll[44] == 5            # (20, 44] holds 22, 23, 24, 25 and 44


def test_quantiles_are_within_rank_error(spark):
    vals = [float(v) for v in range(1, 1001)]
    t = table_rows(spark, [{"location_name": "A", "time": ts(2026, 1, 1) + dt.timedelta(hours=i),
                            "temperature_2m": v} for i, v in enumerate(vals)])
    r = R.approx_temperature_quantiles(t).collect()[0]
    assert r["n"] == 1000
    for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
        assert abs(r[col] - q * 1000) <= 10


def test_distributed_rank_equals_window_rank(spark):
    from hourcast.operators.ranking import rank_within
    rnd = random.Random(3)
    rows = [(g, rnd.choice([None, 1.0, 2.0, 2.0, 3.5, rnd.uniform(0, 9)]), i)
            for i in range(600) for g in [i % 3]]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE, i INT")
    for order in [F.col("v").desc_nulls_first(), F.col("v").desc_nulls_last()]:
        mine = rank_within(df, "g", order, "r", partitions=7).select("i", "r")
        plain = df.select("i", F.rank().over(Window.partitionBy("g").orderBy(order))
                          .cast("bigint").alias("r"))
        assert mine.exceptAll(plain).count() == 0 and plain.exceptAll(mine).count() == 0

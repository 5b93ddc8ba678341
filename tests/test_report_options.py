"""Options of the reports: leaving out missing values, other zones, windows longer than a day."""

from __future__ import annotations
from pyspark.sql import functions as F

from hourcast.operators import reports as R
from hourcast.sources.responses import fetch_health
from tests.builders import table_rows, ts


def test_missing_values_can_be_left_out(spark):
    table = table_rows(spark, [
        {"location_name": "a", "time": ts(2026, 6, 1, 0), "wind_speed_10m": 5.0, "temperature_2m": 10.0},
        {"location_name": "a", "time": ts(2026, 6, 1, 1), "wind_speed_10m": float("nan")},
        {"location_name": "a", "time": ts(2026, 6, 1, 2), "wind_speed_10m": 7.0, "temperature_2m": 11.0},
        {"location_name": "a", "time": ts(2026, 6, 1, 3), "temperature_2m": 14.0},
        {"location_name": "b", "time": ts(2026, 6, 1, 0), "wind_speed_10m": 6.0, "temperature_2m": 12.5},
        {"location_name": "b", "time": ts(2026, 6, 1, 1), "temperature_2m": 1.0}])
    assert [r["wind_speed_kmh"] for r in R.windiest_hours(table, 3).collect()] == [None, None, None]
    assert [r["wind_speed_kmh"] for r in R.windiest_hours(table, 3, skip_nulls=True).collect()] == [7.0, 6.0, 5.0]
    changes = [r["temp_change_1h"] for r in R.hourly_temperature_change(table).collect()]
    assert changes == [None, -11.5, 3.0]
    assert [r["temp_change_1h"] for r in R.hourly_temperature_change(table, skip_nulls=True).collect()] == [-11.5, 3.0]
    assert [r["temp_diff_c"] for r in R.compare_locations(table, "a", "b").collect()] == [None, -2.5]
    assert [r["temp_diff_c"] for r in R.compare_locations(table, "a", "b", skip_nulls=True).collect()] == [-2.5]


def test_days_and_months_of_another_zone(spark):
    """In summer London is an hour ahead, so 23:00 UTC belongs to the next day and month."""
    table = table_rows(spark, [
        {"location_name": "a", "time": ts(2026, 5, 31, 23), "temperature_2m": 1.0, "precipitation": 2.0},
        {"location_name": "b", "time": ts(2026, 6, 1, 12), "temperature_2m": 3.0, "precipitation": 0.5},
        {"location_name": "b", "time": ts(2026, 6, 30, 23), "temperature_2m": 3.0, "precipitation": 9.0}])
    ranked = [(str(r["forecast_day"]), r["location_name"], r["temp_rank"])
              for r in R.daily_temperature_rank(table, "Europe/London").collect()]
    assert ranked == [("2026-06-01", "b", 1), ("2026-06-01", "a", 2), ("2026-07-01", "b", 1)]
    rain = R.monthly_precipitation(table, zone="Europe/London")
    assert [(r["location_name"], r["total_precip_mm"]) for r in rain.collect()] == [("a", 2.0), ("b", 0.5)]
    assert {r[0] for r in rain.select(F.unix_timestamp("month")).collect()} == {int(ts(2026, 5, 31, 23).timestamp())}
    assert [(r["location_name"], r["total_precip_mm"]) for r in R.monthly_precipitation(table).collect()] == [("b", 9.5)]


def test_health_of_a_location_that_never_answered(spark):
    rows = [("up", 1, ts(2026, 6, 1, 0), None, "timeout", None), ("up", 2, ts(2026, 6, 1, 1), ts(2026, 6, 1, 1), None, "{}"),
            ("up", 3, ts(2026, 6, 1, 2), None, "timeout", None), ("down", 4, ts(2026, 6, 1, 0), None, "timeout", None),
            ("down", 5, ts(2026, 6, 1, 1), None, None, None)]
    raw = spark.createDataFrame(rows, "location_name string, response_id bigint, requested_at timestamp, "
                                      "received_at timestamp, error string, body string")
    found = {r["location_name"]: (r["attempts"], r["failures"], r["consecutive_failures"])
             for r in fetch_health(raw).collect()}
    assert found == {"up": (3, 2, 1), "down": (2, 2, 2)}

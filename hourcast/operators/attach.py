"""Weather for records of one's own: the latest forecast at or before each record's time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions import nan_to_null

ATTACHED = ["temperature_2m", "precipitation", "wind_speed_10m", "weather_code"]


def attach_weather(records: DataFrame, table: DataFrame, max_age: dt.timedelta = dt.timedelta(hours=3),
                   place: str = "location_name", time: str = "event_time") -> DataFrame:
    """``records`` with ``forecast_time`` and measures of their location's latest stored hour.

    The hour lies at or before the record's ``time``, at most ``max_age`` earlier; without one these columns
    are NULL. Every record stays, once, also without a place or time, and so do repeated ones.

    Stored hours are first gathered by location and a span of time as long as ``max_age``, so each record
    needs one equal key and a busy location is spread over many of them. A span holds few hours, as a stored
    table has one row per location and hour.
    """
    width = max(int(max_age.total_seconds() * 10**6), 3600 * 10**6)
    at = F.unix_micros("time")
    found = F.struct("time", *[nan_to_null(m).alias(m) if m != "weather_code" else F.col(m) for m in ATTACHED])
    own = F.floor(at / F.lit(width)).cast("bigint")
    # A record may lie in its forecast's span or in the next one.
    spans = (table.select(F.col("location_name").alias("_place"), F.explode(F.array(own, own + 1)).alias("_span"),
                          found.alias("_hour")).groupBy("_place", "_span").agg(F.collect_list("_hour").alias("_hours")))
    moment = F.col(time)
    oldest = F.timestamp_micros(F.unix_micros(moment) - int(max_age.total_seconds() * 10**6))
    keyed = records.withColumn("_span_of", F.floor(F.unix_micros(moment) / F.lit(width)).cast("bigint"))
    near = keyed.join(spans, (F.col(place) == F.col("_place")) & (F.col("_span_of") == F.col("_span")), "left")
    latest = F.array_max(F.filter("_hours", lambda h: (h["time"] <= moment) & (h["time"] >= oldest)))
    return near.withColumn("_latest", latest).select(
        *records.columns, F.col("_latest.time").alias("forecast_time"), *[F.col(f"_latest.{m}").alias(m) for m in ATTACHED])

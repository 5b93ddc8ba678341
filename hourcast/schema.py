"""Table schemas, column groups and lookup values of the forecast data model."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["location_name", "time"]

# The seven hourly variables requested by default, in request order.
MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "weather_code",
    "surface_pressure",
]
DOUBLE_MEASURES = [m for m in MEASURES if m != "weather_code"]
INT_MEASURES = ["weather_code"]

# Columns of the stored forecast table, in table order.
PLACE_COLUMNS = ["id", "location_name", "latitude", "longitude", "elevation_m", "time"]
TABLE_COLUMNS = [*PLACE_COLUMNS, *MEASURES, "fetched_at"]
# Values that a merge overwrites on a known key; the others keep their first value.
OVERWRITTEN = [*MEASURES, "fetched_at"]
DOUBLE_COLUMNS = ["latitude", "longitude", "elevation_m", *DOUBLE_MEASURES]

#: Further column of stores: the group (batch or fetch run) that last set a row's measures.
SET_BY = "set_by"

MAX_NAME_LENGTH = 100

# WMO weather code labels; any other non-null code is "Other".
WMO_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
}
OTHER_LABEL = "Other"


def _fields(spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


def _measure_fields(variables):
    return [(v, T.IntegerType() if v in INT_MEASURES else T.DoubleType()) for v in variables]


_MEASURE_FIELDS = _measure_fields(MEASURES)


def table_schema(variables: list[str]) -> T.StructType:
    """Schema of a stored forecast table with one column per hourly variable."""
    return _fields([
        ("id", T.LongType()),
        ("location_name", T.StringType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
        ("elevation_m", T.DoubleType()),
        ("time", T.TimestampType()),
        *_measure_fields(variables),
        ("fetched_at", T.TimestampType()),
    ])


TABLE_SCHEMA = table_schema(MEASURES)

BATCH_SCHEMA = _fields([
    ("batch_id", T.LongType()),
    ("seq", T.LongType()),
    ("pos", T.IntegerType()),
    ("location_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("elevation_m", T.DoubleType()),
    ("time", T.TimestampType()),
    *_MEASURE_FIELDS,
    ("fetched_at", T.TimestampType()),
])
BATCH_COLUMNS = BATCH_SCHEMA.fieldNames()

RAW_RESPONSE_SCHEMA = _fields([
    ("response_id", T.LongType()),
    ("run_id", T.LongType()),
    ("location_name", T.StringType()),
    ("requested_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("http_status", T.IntegerType()),
    ("error", T.StringType()),
    ("body", T.StringType()),
])

LOCATION_SCHEMA = _fields([
    ("location_id", T.LongType()),
    ("name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timezone", T.StringType()),
    ("forecast_days", T.IntegerType()),
    ("active", T.BooleanType()),
    ("added_at", T.TimestampType()),
])

VARIABLE_SCHEMA = _fields([
    ("position", T.IntegerType()),
    ("variable", T.StringType()),
    ("unit", T.StringType()),
    ("value_type", T.StringType()),
    ("enabled", T.BooleanType()),
])

BACKUP_LINE_SCHEMA = _fields([
    ("line_no", T.LongType()),
    ("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "hourly_forecasts": TABLE_SCHEMA,
    "forecast_batches": BATCH_SCHEMA,
    "raw_responses": RAW_RESPONSE_SCHEMA,
    "locations": LOCATION_SCHEMA,
    "forecast_variables": VARIABLE_SCHEMA,
    "backup_lines": BACKUP_LINE_SCHEMA,
}

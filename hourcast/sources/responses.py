"""Landed API responses: failures, decoding, quarantine, flattening and fetch health.

A landed row is one fetch: its run, location tag, timestamps, HTTP status, error text and JSON
body. Bodies are decoded once into Spark's ``VARIANT`` type, which keeps the JSON type of every
value, so "a JSON number" and "a string holding a number" stay distinguishable without any
Python on the executors.
"""

from __future__ import annotations

import zoneinfo
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import normalise_name
from hourcast.operators.batches import keep_first
from hourcast.schema import INT_MEASURES, MEASURES
from hourcast.session import spread

QUARANTINE_REASONS = ["unparsable_json", "no_hourly", "no_coordinates", "unequal_lengths",
                      "name_collision", "non_integral_code"]
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


# ---------------------------------------------------------------- failures
def failed() -> Column:
    """A fetch failed when it has an error or no body."""
    return F.col("error").isNotNull() | F.col("body").isNull()


@dataclass
class FetchSplit:
    usable: DataFrame       # landed rows with a body and no error, in response_id order
    failures: DataFrame     # one row per failed fetch
    failed_runs: DataFrame  # runs in which every fetch failed


def split_fetch_failures(raw: DataFrame) -> FetchSplit:
    """Separate failed fetches from usable ones; no retry is attempted."""
    usable = raw.filter(~failed()).orderBy("response_id")
    failures = raw.filter(failed()).select("response_id", "run_id", "location_name",
                                           "http_status", "error")
    runs = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("responses"),
                                     F.count_if(~failed()).alias("usable"))
    failed_runs = runs.filter(F.col("usable") == 0).select("run_id", "responses")
    return FetchSplit(usable, failures, failed_runs)


# ---------------------------------------------------------------- decoding
def _number(v: Column) -> Column:
    """A variant that is a JSON number, as a double; anything else is NULL."""
    return F.when(F.schema_of_variant(v).rlike(NUMERIC_VARIANT),
                  F.try_variant_get(v, "$", "double"))


def _lenient_number(v: Column) -> Column:
    """A JSON number, or a string holding a plain signed decimal number; else NULL."""
    text = F.try_variant_get(v, "$", "string")
    kind = F.schema_of_variant(v)
    return (F.when(kind.rlike(NUMERIC_VARIANT), F.try_variant_get(v, "$", "double"))
            .when((kind == "STRING") & text.rlike(PLAIN_DECIMAL), text.cast("double")))


def decode(usable: DataFrame) -> DataFrame:
    """Decode bodies and derive per-response facts used by parsing, quarantine and cleaning.

    Adds ``_obj`` (the body as a map, NULL unless a JSON object), ``_hourly`` (raw keys to
    values), ``_hnorm`` (normalised keys, NULL on a name collision), ``_time`` (the time array),
    ``latitude``/``longitude``/``elevation_m`` and ``reason`` (first quarantine reason or NULL).
    """
    obj = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    d = spread(usable).withColumn("_obj", obj)
    hourly = F.try_variant_get(F.col("_obj")["hourly"], "$", "map<string,variant>")
    d = d.withColumn("_hourly", hourly)
    raw_keys = F.map_keys("_hourly")
    norm_keys = F.transform(raw_keys, lambda k: normalise_name(k))
    collision = F.size(F.array_distinct(norm_keys)) < F.size(norm_keys)
    d = d.withColumn("_collision", F.coalesce(collision, F.lit(False)))
    d = d.withColumn("_hnorm", F.when(~F.col("_collision"),
                                      F.transform_keys("_hourly", lambda k, v: normalise_name(k))))
    time_entry = F.filter(F.map_entries("_hourly"), lambda e: normalise_name(e["key"]) == "time")
    d = d.withColumn("_time", F.try_variant_get(time_entry[0]["value"], "$", "array<variant>"))
    d = (d.withColumn("latitude", _number(F.col("_obj")["latitude"]))
         .withColumn("longitude", _number(F.col("_obj")["longitude"]))
         .withColumn("elevation_m", _number(F.col("_obj")["elevation"])))
    n = F.size("_time")
    unequal = F.exists(F.map_values("_hourly"), lambda v: F.coalesce(
        F.size(F.try_variant_get(v, "$", "array<variant>")) != n, F.lit(True)))
    code_values = F.try_variant_get(F.col("_hnorm")["weather_code"], "$", "array<variant>")
    non_integral = F.exists(code_values, lambda e: F.coalesce(
        _lenient_number(e) != F.floor(_lenient_number(e)), F.lit(False)))
    reason = (F.when(F.col("_obj").isNull(), "unparsable_json")
              .when(F.col("_hourly").isNull() | F.col("_time").isNull(), "no_hourly")
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_coordinates")
              .when(unequal, "unequal_lengths")
              .when(F.col("_collision"), "name_collision")
              .when(F.coalesce(non_integral, F.lit(False)), "non_integral_code"))
    return d.withColumn("reason", reason)


def _where(d: DataFrame, cond: Column) -> DataFrame:
    """Keep the rows of a decoded frame where ``cond`` holds.

    A plain ``filter`` would be pushed below the projections that decode the body, with every
    reference to the decoded value rewritten into the predicate, so each body would be parsed
    once per reference. Keeping rows through a generator stops that rewrite; bodies are then
    decoded once, in one projection with common subexpressions shared.
    """
    return d.select(F.inline(F.when(cond, F.array(F.struct(*d.columns)))))


def quarantine_responses(raw: DataFrame) -> DataFrame:
    """Usable responses whose body cannot be flattened, with the first reason that applies."""
    d = decode(raw.filter(~failed())).select("response_id", "run_id", "location_name", "reason")
    return _where(d, F.col("reason").isNotNull())


def quarantined_bodies(raw: DataFrame) -> DataFrame:
    """Quarantined responses with their body, for the side table."""
    d = decode(raw.filter(~failed())).select("response_id", "run_id", "location_name",
                                              "received_at", "reason", "body")
    return _where(d, F.col("reason").isNotNull())


def parse_responses(raw: DataFrame) -> DataFrame:
    """Metadata of each usable response whose body is a JSON object."""
    d = decode(raw.filter(~failed()))
    names = F.filter(F.transform(F.map_keys("_hourly"), lambda k: normalise_name(k)),
                     lambda k: k != "time")
    out = d.select("response_id", "run_id", "location_name", "latitude", "longitude",
                   "elevation_m",
                   F.when(F.col("_time").isNotNull(), F.size("_time")).cast("int").alias("n_hours"),
                   F.array_sort(names).alias("variables"),
                   F.col("reason").isNull().alias("is_valid"),
                   F.col("_obj").isNotNull().alias("_is_object"))
    return _where(out, F.col("_is_object")).drop("_is_object")


def variable_name_audit(raw: DataFrame, variables: DataFrame) -> DataFrame:
    """How the source spells hourly variable names, and whether each was requested."""
    hourly = F.try_variant_get(
        F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")["hourly"],
        "$", "map<string,variant>")
    keys = (raw.filter(F.col("error").isNull())
            .select(F.explode(F.map_keys(hourly)).alias("raw_name")))
    counts = keys.groupBy("raw_name").agg(F.count(F.lit(1)).alias("responses"))
    requested = (variables.filter(F.col("enabled"))
                 .select(F.col("variable").alias("normalised_name"))
                 .union(variables.sparkSession.range(1).select(F.lit("time")))
                 .distinct().withColumn("_req", F.lit(True)))
    return (counts.withColumn("normalised_name", normalise_name("raw_name"))
            .join(requested, "normalised_name", "left")
            .select("raw_name", "normalised_name", "responses",
                    F.coalesce("_req", F.lit(False)).alias("is_requested")))


# ---------------------------------------------------------------- flattening
#: As a source zone: the one that each body names as its ``timezone``.
RESPONSE_ZONE = "response"
DEFAULT_ZONE = "Europe/London"
#: Zone names that a body may give; anything else is read in the default zone.
ZONES = sorted(zoneinfo.available_timezones() - {"Factory", "ROC", "localtime"})


def _instants(texts: Column, zone: Column) -> Column:
    """Instants of an array of wall-clock readings in ``zone``.

    When clocks go back a reading occurs twice: its first place in the array is the earlier instant, any
    further one the later. A reading that clocks skip is taken with the offset before the change.
    """
    def offset(at):
        return F.unix_micros(F.from_utc_timestamp(at, zone)) - F.unix_micros(at)

    def instant(text, i):
        local = F.try_to_timestamp(text, F.lit(TIME_FORMAT))

        def chosen(e):
            # Of a repeated reading, the later instant lies at the offset that holds a day on.
            later = F.timestamp_micros(F.unix_micros(e["local"]) - offset(e["first"] + F.expr("INTERVAL 1 DAY")))
            twice = (later > e["first"]) & (F.from_utc_timestamp(later, zone) == e["local"])
            return F.when(twice & (F.array_position(texts, text) <= i), later).otherwise(e["first"])
        return F.transform(F.array(F.struct(local.alias("local"), F.to_utc_timestamp(local, zone).alias("first"))), chosen)[0]
    return F.transform(texts, instant)


def flatten_responses(raw: DataFrame, source_zone: str = "UTC", variables: list[str] = MEASURES,
                      keep_malformed: bool = False) -> DataFrame:
    """One typed row per hour of every valid usable response (before de-duplication).

    Time text is wall-clock time in ``source_zone``: ``UTC`` reads it as UTC, a region such as
    ``Europe/London`` converts it to the instant (the earlier one for a repeated hour), and
    ``RESPONSE_ZONE`` reads each body in its own zone, with unbroken hours across clock changes.
    ``variables`` names the hourly variables that become columns. With ``keep_malformed`` a body
    that cannot be flattened is kept as one row without ``pos``, with its ``reason`` and ``body``,
    so that writing the result once serves both loading and quarantine.
    """
    d = decode(raw.filter(~failed()))
    # Zip the time array with every measure array once, then explode the zipped structs: each
    # output row then reads only its own elements. An absent variable becomes NULL elements.
    n = F.size("_time")
    texts = F.transform("_time", lambda t: F.try_variant_get(t, "$", "string"))
    if source_zone == RESPONSE_ZONE:
        named = F.try_variant_get(F.col("_obj")["timezone"], "$", "string")
        d = d.withColumn("_zone", F.when(named.isin(ZONES), named).otherwise(DEFAULT_ZONE)).withColumn("_texts", texts)
        arrays = [_instants(F.col("_texts"), F.col("_zone")).alias("t")]
    else:
        arrays = [texts.alias("t")]
    for i, m in enumerate(variables):
        arr = F.try_variant_get(F.col("_hnorm")[m], "$", "array<variant>")
        nulls = F.array_repeat(F.lit(None).cast("variant"), n)
        arrays.append(F.coalesce(arr, nulls).alias(f"m{i}"))
    # Malformed bodies explode to no rows (a generator, not a filter: see ``_where``).
    hours = F.when(F.col("reason").isNull(), F.arrays_zip(*arrays))
    explode = F.posexplode_outer if keep_malformed else F.posexplode
    malformed = ["reason", F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")] if keep_malformed else []
    d = d.select("run_id", "response_id", "location_name", "latitude", "longitude",
                 "elevation_m", "received_at", *malformed, explode(hours).alias("pos", "_e"))
    if source_zone == RESPONSE_ZONE:
        when = F.col("_e.t")
    else:
        local = F.try_to_timestamp("_e.t", F.lit(TIME_FORMAT))
        when = local if source_zone == "UTC" else F.to_utc_timestamp(local, source_zone)
    cols = [F.col("run_id"), F.col("response_id"), F.col("pos").cast("int").alias("pos"),
            F.col("location_name"), F.col("latitude"), F.col("longitude"),
            F.col("elevation_m"), when.alias("time")]
    for i, m in enumerate(variables):
        value = _lenient_number(F.col(f"_e.m{i}"))
        cols.append((value.try_cast("int") if m in INT_MEASURES else value).alias(m))
    cols.append(F.col("received_at").alias("fetched_at"))
    return d.select(*cols, *(["reason", "body"] if keep_malformed else []))


def clean_responses(raw: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Flattened, typed hourly rows, keeping the first row per key within each fetch run."""
    return keep_first(flatten_responses(raw, source_zone), "run_id", ("response_id", "pos"))


# ---------------------------------------------------------------- fetch health
def health_parts(raw: DataFrame) -> DataFrame:
    """Per location: attempts, failures, last attempt and success, and the last good fetch."""
    ok = ~failed()
    return raw.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~ok).cast("bigint").alias("failures"),
        F.max("requested_at").alias("last_attempt_at"),
        F.max(F.when(ok, F.col("received_at"))).alias("last_success_at"),
        F.max(F.when(ok, F.struct("requested_at", "response_id"))).alias("last_ok"))


def open_failures(failures: DataFrame, parts: DataFrame) -> DataFrame:
    """The failed fetches that come after their location's last good one in ``parts``."""
    after = F.col("last_ok").isNull() | (F.struct("requested_at", "response_id") > F.col("last_ok"))
    return (failures.select("location_name", "requested_at", "response_id")
            .join(parts.select("location_name", "last_ok"), "location_name").filter(after).drop("last_ok"))


def health_figures(parts: DataFrame, streak: DataFrame) -> DataFrame:
    """Health of every named location from its ``parts`` and the failures of its current streak."""
    counted = streak.groupBy("location_name").agg(F.count(F.lit(1)).alias("_streak"))
    return (parts.filter(F.col("location_name").isNotNull()).join(counted, "location_name", "left")
            .select("location_name", "attempts", "failures",
                    (F.col("failures") / F.col("attempts")).alias("failure_rate"),
                    "last_attempt_at", "last_success_at",
                    F.coalesce("_streak", F.lit(0)).cast("bigint").alias("consecutive_failures")))


def fetch_health(raw: DataFrame) -> DataFrame:
    """Per location: attempts, failures, rate, last attempt and success, current failure streak."""
    parts = health_parts(raw)
    return health_figures(parts, open_failures(raw.filter(failed()), parts))


def fetch_latency(raw: DataFrame) -> DataFrame:
    """Per location and UTC day of the request: response times of successful fetches in milliseconds.

    The median and the 95th percentile are latencies that occurred (nearest rank).
    """
    ms = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1000.0)
    rows = raw.filter(~failed() & F.col("received_at").isNotNull()).select(
        "location_name", F.to_date("requested_at").alias("fetch_day"), ms.alias("ms"))
    day = Window.partitionBy("location_name", "fetch_day")
    placed = (rows.withColumn("_n", F.count(F.lit(1)).over(day))
              .withColumn("_place", F.row_number().over(day.orderBy("ms"))))

    def at(percent: int) -> Column:
        place = F.floor((F.col("_n") * percent + 99) / 100)
        return F.max(F.when(F.col("_place") == place, F.col("ms")))
    return placed.groupBy("location_name", "fetch_day").agg(
        F.count(F.lit(1)).alias("fetches"), F.min("ms").alias("min_ms"), at(50).alias("median_ms"),
        at(95).alias("p95_ms"), F.max("ms").alias("max_ms"))


def stale_locations(locations: DataFrame, raw: DataFrame, cutoff="2026-12-01 00:00:00") -> DataFrame:
    """Active locations with no successful fetch received since ``cutoff``."""
    from hourcast.operators.reports import _instant
    cut = _instant(cutoff)
    ok = raw.filter(~failed()).groupBy("location_name").agg(
        F.max("received_at").alias("last_success_at"),
        F.max(F.col("received_at") >= F.lit(cut)).alias("_recent"))
    return (locations.filter(F.col("active"))
            .join(ok, locations["name"] == ok["location_name"], "left")
            .filter(~F.coalesce(F.col("_recent"), F.lit(False)))
            .select("location_id", "name", "last_success_at"))


def coordinate_drift(locations: DataFrame, raw: DataFrame, radius_km: float = 6371.0) -> DataFrame:
    """Configured coordinates against the grid points the responses report, with distances."""
    obj = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    pts = (raw.filter(F.col("error").isNull() & F.col("body").isNotNull())
           .select("location_name", obj.alias("_obj"))
           .select("location_name",
                   _number(F.col("_obj")["latitude"]).alias("response_latitude"),
                   _number(F.col("_obj")["longitude"]).alias("response_longitude")))
    pts = (_where(pts, F.col("response_latitude").isNotNull()
                  & F.col("response_longitude").isNotNull())
           .groupBy("location_name", "response_latitude", "response_longitude")
           .agg(F.count(F.lit(1)).alias("responses")))
    locs = locations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    j = locs.join(pts, locs["name"] == pts["location_name"])
    lat1, lat2 = F.radians("latitude"), F.radians("response_latitude")
    dlat = lat2 - lat1
    dlon = F.radians("response_longitude") - F.radians("longitude")
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    dist = 2 * F.lit(radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    return j.select("location_id", "name", "latitude", "longitude", "response_latitude",
                    "response_longitude", "responses", dist.alias("distance_km"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Over views ``raw_responses`` and ``locations``; tests compare them with the functions above.
SPLIT_FETCH_FAILURES_SQL = """
SELECT response_id, run_id, location_name, http_status, error FROM raw_responses
WHERE error IS NOT NULL OR body IS NULL
"""

FETCH_HEALTH_SQL = """
WITH r AS (SELECT *, (error IS NOT NULL OR body IS NULL) AS failed FROM raw_responses),
lo AS (SELECT location_name, requested_at AS lr, response_id AS lid FROM (
         SELECT *, row_number() OVER (PARTITION BY location_name
                                      ORDER BY requested_at DESC, response_id DESC) AS rn
         FROM r WHERE NOT failed) WHERE rn = 1)
SELECT r.location_name, count(*) AS attempts, count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE failed) / count(*) AS failure_rate,
       max(requested_at) AS last_attempt_at,
       max(received_at) FILTER (WHERE NOT failed) AS last_success_at,
       count(*) FILTER (WHERE failed AND (lo.lr IS NULL OR r.requested_at > lo.lr
                                          OR (r.requested_at = lo.lr AND r.response_id > lo.lid)))
         AS consecutive_failures
FROM r LEFT JOIN lo USING (location_name)
GROUP BY r.location_name
"""

STALE_LOCATIONS_SQL = """
WITH ok AS (SELECT location_name, max(received_at) AS last_success_at,
                   bool_or(received_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00') AS recent
            FROM raw_responses WHERE error IS NULL AND body IS NOT NULL GROUP BY location_name)
SELECT l.location_id, l.name, ok.last_success_at
FROM locations l LEFT JOIN ok ON ok.location_name = l.name
WHERE l.active AND NOT coalesce(ok.recent, false)
"""

COORDINATE_DRIFT_SQL = """
WITH j AS (SELECT location_name, body FROM raw_responses
           WHERE error IS NULL AND body IS NOT NULL AND json_valid(body)),
p AS (SELECT location_name,
             CASE WHEN json_type(body, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS response_latitude,
             CASE WHEN json_type(body, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS response_longitude
      FROM j WHERE json_type(body) = 'OBJECT'),
c AS (SELECT location_name, response_latitude, response_longitude, count(*) AS responses
      FROM p WHERE response_latitude IS NOT NULL AND response_longitude IS NOT NULL
      GROUP BY ALL)
SELECT l.location_id, l.name, l.latitude, l.longitude, c.response_latitude,
       c.response_longitude, c.responses,
       2 * 6371.0 * asin(sqrt(least(1.0,
         pow(sin((radians(c.response_latitude) - radians(l.latitude)) / 2), 2)
         + cos(radians(l.latitude)) * cos(radians(c.response_latitude))
           * pow(sin((radians(c.response_longitude) - radians(l.longitude)) / 2), 2))))
         AS distance_km
FROM locations l JOIN c ON c.location_name = l.name
WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
"""

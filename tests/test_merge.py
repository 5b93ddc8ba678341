"""The batch merge: keep-first, partial overwrite, skipped batches, ids, snapshots, resume."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hourcast.operators import batches as B
from hourcast.operators.validation import batch_violations
from hourcast.plans import upsert as U
from hourcast.sources.tables import read_table
from tests.builders import batch_rows, table_rows, ts

NAN = float("nan")


def _stored(spark):
    return table_rows(spark, [
        {"id": 10, "location_name": "A", "time": ts(2026, 6, 1, 0), "elevation_m": 5.0,
         "temperature_2m": 1.0, "fetched_at": ts(2026, 5, 31, 12)},
        {"id": 11, "location_name": "A", "time": ts(2026, 6, 1, 1), "temperature_2m": NAN,
         "fetched_at": ts(2026, 5, 31, 12)},
    ])


def _batches(spark):
    return batch_rows(spark, [
        # batch 1: known key updated (new elevation ignored, NULL temperature, older stamp)
        {"batch_id": 1, "seq": 1, "pos": 0, "location_name": "A", "time": ts(2026, 6, 1, 0),
         "elevation_m": 99.0, "temperature_2m": None, "fetched_at": ts(2026, 5, 30, 0)},
        # a repeat of a new key inside the batch: the first by (seq, pos) wins
        {"batch_id": 1, "seq": 1, "pos": 2, "location_name": "B", "time": ts(2026, 6, 1, 0),
         "temperature_2m": 1.0, "fetched_at": ts(2026, 5, 30, 0)},
        {"batch_id": 1, "seq": 2, "pos": 0, "location_name": "B", "time": ts(2026, 6, 1, 0),
         "temperature_2m": 2.0, "fetched_at": ts(2026, 5, 30, 0)},
        {"batch_id": 1, "seq": 1, "pos": 1, "location_name": "C", "time": ts(2026, 6, 1, 0),
         "temperature_2m": NAN, "fetched_at": ts(2026, 5, 30, 0)},
        # batch 2 is skipped whole: one row has no time
        {"batch_id": 2, "seq": 3, "pos": 0, "location_name": "D", "time": ts(2026, 6, 1, 0),
         "temperature_2m": 4.0, "fetched_at": ts(2026, 6, 1, 0)},
        {"batch_id": 2, "seq": 3, "pos": 1, "location_name": "D", "time": None,
         "fetched_at": ts(2026, 6, 1, 0)},
        # batch 3 overwrites B across batches and inserts E
        {"batch_id": 3, "seq": 4, "pos": 0, "location_name": "B", "time": ts(2026, 6, 1, 0),
         "temperature_2m": 3.0, "fetched_at": ts(2026, 6, 2, 0)},
        {"batch_id": 3, "seq": 4, "pos": 1, "location_name": "E", "time": ts(2026, 6, 1, 0),
         "temperature_2m": 5.0, "fetched_at": ts(2026, 6, 2, 0)},
    ])


def _by_name(df):
    return {(r["location_name"], r["time"].hour): r for r in df.collect()}


def test_merge_rules(spark):
    result = U.upsert_forecasts(_stored(spark), _batches(spark))
    rows = _by_name(result.table)
    a0 = rows[("A", 0)]
    assert (a0["id"], a0["elevation_m"], a0["temperature_2m"]) == (10, 5.0, None)
    assert a0["fetched_at"].day == 30                       # an older fetch still overwrites
    assert str(rows[("A", 1)]["temperature_2m"]) == "nan"   # untouched rows keep NaN
    assert rows[("B", 0)]["temperature_2m"] == 3.0          # last applied batch wins
    assert rows[("C", 0)]["temperature_2m"] is None         # incoming NaN becomes NULL
    assert ("D", 0) not in rows                             # skipped batch leaves no trace
    # new ids: above the stored maximum, dense, in (batch, seq, pos) order
    assert [rows[(n, 0)]["id"] for n in "BCE"] == [13, 12, 14]
    summary = {r["batch_id"]: (r["status"], r["kept"], r["inserted"], r["updated"])
               for r in result.summary.collect()}
    assert summary == {1: ("applied", 3, 2, 1), 2: ("skipped", 2, 0, 0),
                       3: ("applied", 2, 1, 1)}
    stale = [(r["location_name"], r["batch_id"]) for r in result.stale.collect()]
    assert stale == [("A", 1)]


def test_dedupe_keeps_one_null_time_row_per_name(spark):
    b = batch_rows(spark, [
        {"batch_id": 1, "seq": 1, "pos": p, "location_name": "A", "time": None,
         "fetched_at": ts(2026, 1, 1)} for p in range(3)])
    assert B.dedupe_batches(b).count() == 1
    report = B.duplicate_report(b).collect()[0]
    assert (report["rows"], report["kept"], report["dropped"], report["repeated_keys"]) == (3, 1, 2, 1)
    rules = {r["rule"]: r["violations"] for r in B.constraint_violations(b).collect()}
    assert rules == {"null_time": 1}


def test_null_audit_counts_nan_and_null(spark):
    b = batch_rows(spark, [
        {"batch_id": 1, "seq": 1, "pos": 0, "location_name": "A", "time": ts(2026, 1, 1),
         "temperature_2m": NAN, "fetched_at": ts(2026, 1, 1)},
        {"batch_id": 1, "seq": 1, "pos": 1, "location_name": "A", "time": ts(2026, 1, 1, 1),
         "temperature_2m": 1.0, "fetched_at": ts(2026, 1, 1)}])
    got = {r["column_name"]: r["null_count"] for r in B.null_audit(b).collect()}
    assert got["temperature_2m"] == 1 and got["latitude"] == 2 and "seq" not in got


def test_merge_on_tables_keeps_keys_and_ids_unique(spark, data_dir):
    table = read_table(spark, data_dir, "hourly_forecasts")
    batches = read_table(spark, data_dir, "forecast_batches")
    result = U.upsert_forecasts(table, batches)
    final = result.table
    n = final.count()
    assert final.select("id").distinct().count() == n
    assert final.select("location_name", "time").distinct().count() == n
    max_before = table.agg(F.max("id")).first()[0]
    new = final.join(table.select("id"), "id", "left_anti")
    assert new.agg(F.min("id")).first()[0] > max_before
    applied = result.summary.filter("status = 'applied'").agg(
        F.sum("inserted").alias("i")).first()["i"]
    assert n == table.count() + applied


def test_partition_count_does_not_change_results(spark, data_dir):
    table = read_table(spark, data_dir, "hourly_forecasts")
    batches = read_table(spark, data_dir, "forecast_batches")
    a = U.upsert_forecasts(table, batches).table
    b = U.upsert_forecasts(table.repartition(3), batches.repartition(5)).table
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_union_normalise_and_conform(spark):
    import pytest
    from hourcast.operators.validation import conform_to_schema
    a = spark.createDataFrame([("A", 1.0)], "location_name STRING, ` Temperature_2m` DOUBLE")
    b = spark.createDataFrame([("B", "x")], "location_name STRING, extra STRING")
    u = B.union_batches([B.normalise_columns(a), b])
    assert u.columns == ["location_name", "temperature_2m", "extra"]
    assert conform_to_schema(u).columns[:2] == ["location_name", "latitude"]
    clash = spark.createDataFrame([(1, 2)], "`Wind Speed` INT, `wind_speed ` INT")
    with pytest.raises(ValueError, match="collide"):
        B.normalise_columns(clash)


def test_long_name_rejects_the_batch_and_leaves_the_table(spark):
    stored = _stored(spark)
    b = batch_rows(spark, [
        {"batch_id": 1, "seq": 1, "pos": 0, "location_name": "A", "time": ts(2026, 6, 1, 0),
         "temperature_2m": 7.0, "fetched_at": ts(2026, 6, 1)},
        {"batch_id": 1, "seq": 1, "pos": 1, "location_name": "N" * 101,
         "time": ts(2026, 6, 1, 0), "fetched_at": ts(2026, 6, 1)}])
    result = U.upsert_forecasts(stored, b)
    assert [(r["status"], r["inserted"]) for r in result.summary.collect()] == [("skipped", 0)]
    a = result.table.collect()
    assert sorted((r["id"], str(r["temperature_2m"])) for r in a) == [(10, "1.0"), (11, "nan")]
    rules = {r["rule"] for r in B.constraint_violations(b).collect()}
    assert rules == {"name_too_long"}


@pytest.mark.parametrize("report", [
    lambda table, batches: U.upsert_forecasts(table, batches).table,
    U.forecast_skill_by_location, U.revision_by_lead_day, U.stale_overwrites, U.upsert_summary,
], ids=["table", "skill", "revision", "stale", "summary"])
def test_merging_keeps_no_copy_of_the_measures(spark, tmp_path, report):
    _stored(spark).write.parquet(f"{tmp_path}/table")
    _batches(spark).write.parquet(f"{tmp_path}/batches")
    result = report(spark.read.parquet(f"{tmp_path}/table"), spark.read.parquet(f"{tmp_path}/batches"))
    kept = re.findall(r"Scan ExistingRDD\[([^\]]*)\]", result._jdf.queryExecution().toString())
    assert kept and not any("temperature_2m" in columns for columns in kept)


def test_violations_are_found_before_rows_are_shuffled(spark):
    found = batch_violations(U.batch_rows(_batches(spark)))
    before_shuffle = found._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert re.search(r"Filter .*isnull\(time", before_shuffle)
    assert [tuple(r) for r in found.collect()] == [(2, "null_time", 1)]

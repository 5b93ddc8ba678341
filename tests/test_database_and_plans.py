"""The JDBC merge against embedded Derby, and the shape of the physical plans."""

from __future__ import annotations


from hourcast import jobs
from hourcast.operators import reports as R
from hourcast.plans.upsert import upsert_forecasts
from hourcast.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_parquet_scan(spark, data_dir):
    plan = _plan(jobs.monthly_precipitation(spark, data_dir))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan


def test_top_k_does_not_sort_everything(spark, data_dir):
    plan = _plan(jobs.windiest_hours(spark, data_dir))
    assert "TakeOrderedAndProject" in plan


def test_reports_run_without_python(spark, data_dir):
    for name in ["location_summary", "moving_average", "wet_spells", "clean_responses",
                 "parse_responses", "upsert_summary", "export_backup"]:
        plan = _plan(getattr(jobs, name)(spark, data_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(R.windiest_hours(read_table(spark, data_dir, "hourly_forecasts")))
    assert "relative_humidity_2m" not in plan.split("ReadSchema")[1].split("\n")[0]

"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from hourcast.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "location_summary" in names and "stream_upsert_batches" in names
    assert len(names) >= 59


def test_writes_a_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "summary")
    main(["location_summary", small_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0

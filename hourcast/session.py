"""Session helpers: a UTC-pinned session and the shared folder for written state."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "hourcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Day and month buckets, date literals and text times are all read in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; every executor must reach it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster "
            "(for example an object-store prefix) before running jobs that write state")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint root; a local session that has none gets a new scratch folder.

    On a cluster executors do not share the driver's disk, so there a missing
    ``spark.checkpoint.dir`` is an error.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise
        local = tempfile.mkdtemp(prefix="hourcast-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
        spark.conf.set("spark.checkpoint.dir", local)
        spark.sparkContext.setCheckpointDir(local)
        return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name`` under the checkpoint root."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def settled(df):
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spread(df, *columns: str):
    """Deal ``df`` out over ``spark.sql.shuffle.partitions`` tasks, by ``columns`` if any are given.

    Landed responses are few, large rows that are costly to decode, so a scan's own partitions
    would leave much of a cluster idle. Hourly rows shrink so far in a shuffle that Spark, which merges
    partitions by their size there, would give a task more of them than fit its memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)

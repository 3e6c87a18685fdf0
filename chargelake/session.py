"""Spark session settings and the shared folders the jobs write to.

All times in the lake are UTC, so every job pins the session time zone. Jobs
that write (bronze, silver, state of incremental runs) need a folder that
every executor sees. It is taken, in order, from the ``chargelake.lake.root``
setting, the cluster's checkpoint folder (``spark.checkpoint.dir``) or the
SQL warehouse folder. The checkpoint folder is only set here when the
session has none, as in local runs and tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_SETTING = "chargelake.lake.root"


def build_session(
    master: str | None = None,
    app_name: str = "chargelake",
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """A session with UTC time, adaptive execution and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (times in the lake are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse folder if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    chosen = spark.conf.get("spark.checkpoint.dir", None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    )
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir() or chosen


def lake_root(spark: SparkSession) -> str:
    """Base folder for the lake's written tables and job state."""
    configured = spark.conf.get(LAKE_ROOT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lake"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the lake root for one run of a job."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and return it with its lineage cut.

    Used before iterative algorithms so that each iteration reads the stored
    rows instead of re-running the plan; the copy survives executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

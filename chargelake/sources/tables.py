"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``.

The landed inputs of the lake (meter log, file listing, API session records,
station exports, sites, solar and price feeds) are read by name from the
folder the caller passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The input tables the jobs read.
INPUT_TABLES = (
    "meter_log",
    "landed_files",
    "session_meta",
    "station_snapshots",
    "charging_sites",
    "pv_systems",
    "pv_readings",
    "grid_prices",
    "session_exports",
    "site_solar_systems",
    "site_solar_readings",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


# Rows of a table that one task orders or groups.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int | None:
    """How many tasks a stored table's rows should be shared by; None if so few that Spark may choose.

    Adaptive execution sizes tasks by compressed bytes. Meter readings take only
    a few bytes each in a shuffle, so it would give a task many millions of them
    to hold in memory. The rows are counted from the Parquet footers.
    """
    spark = table.sparkSession
    tasks = -(-table.count() // ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    # With fewer tasks than other shuffles have, a join would shuffle the rows again.
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def shared_by(rows: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """Cluster rows by ``columns`` over that many tasks; without a number, leave the rows where they are."""
    return rows if tasks is None else rows.repartition(tasks, *columns)


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).meter_log``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

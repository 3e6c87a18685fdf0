"""Where the lake's tables live and how they are written.

A ``Lake`` names the folders of one lake root. Writes are idempotent:
partitioned tables are replaced partition by partition (dynamic overwrite),
so re-running a job rewrites what it wrote before and leaves other
partitions alone; unpartitioned tables are replaced whole.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargelake.operators.bronze import BRONZE_COLUMNS, BRONZE_PARTITIONS, MEASURE_COLUMNS

# Bronze as stored: every landed field stays text; the session date is a date.
BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in MEASURE_COLUMNS + ("reading_ts_raw", "session_id", "session_start_ts", "site")]
    + [T.StructField("session_dt", T.DateType())]
)

# Options for writes of very many files. On a local disk Hadoop may start a process for each permission it sets, and
# it sets several for a file and its checksum file. The plain file system writes no checksum file: Parquet pages
# hold checksums themselves. Other file systems ignore this.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


@dataclass(frozen=True)
class Lake:
    """Folders of one lake root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/charging_meter_readings"

    @property
    def state(self) -> str:
        return f"{self.root}/_state"

    def staging(self, label: str) -> str:
        """A new folder for intermediate output of one step."""
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def dynamic_overwrite(df: DataFrame, path: str, partitions: tuple[str, ...] | list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .options(**MANY_FILES)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def spread_by_partition(df: DataFrame, partitions, spread_over, files_per_partition: int) -> DataFrame:
    """Cluster rows by partition, each partition split over up to ``files_per_partition`` tasks.

    Rows sharing ``spread_over`` values stay together; a hot partition is cut
    into several files rather than landing in one task.
    """
    bucket = F.pmod(F.xxhash64(*spread_over), F.lit(files_per_partition))
    return df.repartition(*partitions, bucket)


def balanced_by(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows by ``columns`` for a partitioned write, letting adaptive execution size the tasks.

    The rebalance hint merges small shuffle partitions and splits skewed
    ones, so a busy partition is written by several tasks and quiet ones do
    not each cost a task.
    """
    return df.hint("rebalance", *columns)


def write_bronze(bronze: DataFrame, path: str) -> None:
    """Write bronze rows partitioned by site and session date, replacing only those partitions.

    A site's day is small and there are very many, so each is written by one task
    into one file: the number of files does not grow with the readings of a day.
    """
    dynamic_overwrite(bronze.select(*BRONZE_COLUMNS).repartition(*BRONZE_PARTITIONS), path, BRONZE_PARTITIONS)


def swap_folders(spark: SparkSession, path: str, new: str, old: str) -> None:
    """Put the folder ``new`` at ``path``, and what was there at ``old``, by two renames."""
    folder = spark._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder(old).getParent())
    if not files.rename(folder(path), folder(old)):
        raise OSError(f"could not rename {path} to {old}")
    if not files.rename(folder(new), folder(path)):
        files.rename(folder(old), folder(path))
        raise OSError(f"could not rename {new} to {path}")


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Stored bronze with its declared types (partition values are not inferred)."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise

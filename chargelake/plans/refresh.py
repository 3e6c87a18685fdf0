"""Bronze, silver and gold brought up to date by the files that landed since the last run.

All layers form one snapshot table with a folder per layer, run and session
date. A run adds the new files' rows to bronze, rebuilds the session dates they
touch from all their bronze rows, and commits every layer at once. A run that
stops before its commit changes nothing, and the next one starts over; a first
run on an empty lake is the full build. Dates without new rows keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargelake.operators import bronze, gold, quality, silver
from chargelake.plans.jobs import FILE_SCHEMA, silver_readings_schema, test_sessions_source
from chargelake.plans.snapshots import SnapshotTable
from chargelake.plans.storage import BRONZE_SCHEMA, Lake, balanced_by

FILE_KEY = ["file_path", "file_modified_at"]

#: Layers rebuilt by date; ``files`` and ``bronze`` only grow.
REBUILT = ("readings", "sessions", "summary", "daily")


class RefreshedLayers:
    """The layers ``files``, ``bronze``, ``readings``, ``sessions``, ``summary`` and ``daily`` of a lake."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.table = SnapshotTable(spark, lake.table("refreshed_layers"))
        readings = spark.createDataFrame([], silver_readings_schema())
        sessions = silver.sessions(readings)
        summary = gold.session_summary(sessions)
        self.schemas: dict[str, T.StructType] = {
            "files": FILE_SCHEMA,
            "bronze": BRONZE_SCHEMA,
            "readings": readings.schema,
            "sessions": sessions.schema,
            "summary": summary.schema,
            "daily": gold.daily_site_energy(summary).schema,
        }

    def read(self, layer: str, folders: list[str] | None = None) -> DataFrame:
        """Rows of a layer as last committed, or of the given folders."""
        names = self.table.folders() if folders is None else folders
        return self.table.read(self.schemas[layer], [f for f in names if f.startswith(f"{layer}-")])

    def write(self, layer: str, rows: DataFrame) -> list[str]:
        """Write rows under one new folder per session date; return the folders' names."""
        rows = rows.select(*self.schemas[layer].fieldNames())
        name = self.table.write(balanced_by(rows, "session_dt"), layer, by="session_dt")
        # One entry per calendar day, however many rows there are.
        days = self.read(layer, [name]).select("session_dt").distinct().collect()
        return [self.table.part(name, day["session_dt"]) for day in days]


def refresh_new_files(spark: SparkSession, meter_log: DataFrame, lake: Lake) -> DataFrame:
    """Carry files that no earlier run took in through all layers; return the site-days they touch.

    Bad file names and timestamps, and repeated or missing session keys, stop
    the run before its commit. Without new files nothing is written but an
    empty listing.
    """
    layers = RefreshedLayers(spark, lake)
    done = layers.table.folders()
    lines = bronze.meter_files(meter_log)
    unseen = lines.select(*FILE_KEY).distinct().join(layers.read("files", done), FILE_KEY, "left_anti")
    # Written first: files that land meanwhile wait for the next run.
    listed = layers.table.write(unseen, "files")
    files = layers.read("files", [listed])
    oldest = files.agg(F.min("file_modified_at")).first()[0]
    if oldest is None:
        return spark.createDataFrame([], BRONZE_SCHEMA).select("site", "session_dt")
    # The bound on the landing time reaches the scan, so older lines are mostly not read.
    new_lines = lines.where(F.col("file_modified_at") >= F.lit(oldest)).join(files, FILE_KEY, "left_semi")
    landed = layers.write("bronze", bronze.to_bronze(new_lines))
    days = {f.rsplit("/", 1)[-1] for f in landed}

    def touched(folder: str) -> bool:
        return folder.rsplit("/", 1)[-1] in days

    readings = layers.write("readings", silver.readings(layers.read("bronze", [f for f in [*done, *landed] if touched(f)])))
    quality.timestamp_gate(layers.read("readings", readings))
    sessions = layers.write("sessions", silver.sessions(layers.read("readings", readings)))
    test_sessions_source(layers.read("sessions", sessions))
    summary = layers.write("summary", gold.session_summary(layers.read("sessions", sessions)))
    daily = layers.write("daily", gold.daily_site_energy(layers.read("summary", summary)))
    kept = [f for f in done if not (f.startswith(REBUILT) and touched(f))]
    layers.table.commit([*kept, listed, *landed, *readings, *sessions, *summary, *daily])
    return layers.read("bronze", landed).select("site", "session_dt").distinct()

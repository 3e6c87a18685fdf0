"""The dashboard's data sets as static files with a manifest, published together or not at all.

A site built from the manifest never lacks data or mixes data of two runs: all
files of a run are written first, and one commit then makes them current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelake.plans.snapshots import SnapshotTable
from chargelake.plans.storage import Lake

#: Energy column summed into the manifest, for the data sets that have one.
CONTROL_COLUMNS = {
    "session_extract": "energy_kwh",
    "daily_extract": "total_energy_kwh",
    "solar_monthly_performance": "kwh",
    "solar_offset_hourly": "ev_kwh",
    "solar_peak_savings": "ev_kwh",
}

MANIFEST_SCHEMA = "dataset string, rows long, columns int, control_kwh double, files array<string>"


class Dashboard:
    """The data sets of a lake's dashboard, as last published."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.table = spark, SnapshotTable(spark, lake.table("dashboard"))

    def path(self, folder: str) -> str:
        return f"{self.table.path}/data/{folder}"

    def _folder(self, name: str) -> str:
        for folder in self.table.folders():
            if folder.split("-")[0] == name:
                return self.path(folder)
        raise FileNotFoundError(f"{name} has not been published")

    def manifest(self) -> DataFrame:
        """Per data set its rows, columns, energy and files; file names are relative to the ``data`` folder."""
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self._folder("manifest"))

    def read(self, name: str) -> DataFrame:
        """Rows of a published data set."""
        return self.spark.read.parquet(self._folder(name))


def publish(spark: SparkSession, datasets: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Write and publish ``datasets`` by name; return one row per data set.

    ``control_kwh`` is the energy in the stored files without NULL and NaN, to
    compare with the source, or NULL for data sets without energy. An empty data
    set is published with its columns. If any data set fails, the error stops the
    run, and what was published before stays current.
    """
    board = Dashboard(spark, lake)
    folders, entries = [], []
    for name, rows in datasets.items():
        folder = board.table.write(rows, name)
        stored = spark.read.parquet(board.path(folder))
        kwh = F.lit(None).cast("double")
        if name in CONTROL_COLUMNS:
            column = CONTROL_COLUMNS[name]
            kwh = F.coalesce(F.sum(F.when(~F.isnan(column), F.col(column))), F.lit(0.0))
        count, control = stored.agg(F.count("*"), kwh).first()
        files = sorted(f"{folder}/{file.rsplit('/', 1)[-1]}" for file in stored.inputFiles())
        folders.append(folder)
        entries.append((name, count, len(stored.columns), control, files))
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1)
    listing = board.table.new_folder("manifest")
    manifest.write.option("ignoreNullFields", False).json(board.path(listing))
    board.table.commit([*folders, listing])
    return board.manifest().drop("files")

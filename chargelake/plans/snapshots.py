"""Tables that grow by runs, with one safe commit.

A table is a folder of data folders, none of which ever changes. A run writes
new data folders and then, last, one commit: the list of data folders that make
up the table from now on. Readers follow the newest commit, so a run that stops
midway leaves the table as it was, and nothing is deleted. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargelake.plans.storage import MANY_FILES, read_if_present

COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("folders", T.ArrayType(T.StringType()))]
)


class SnapshotTable:
    """The table at ``path``; folder names are relative to it, so a lake can be moved."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _newest(self):
        commits = read_if_present(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)
        return commits.orderBy(F.desc("version")).first()

    def folders(self) -> list[str]:
        """Names of the data folders that make up the table; none before the first commit."""
        newest = self._newest()
        return list(newest["folders"]) if newest else []

    @staticmethod
    def new_folder(label: str) -> str:
        """An unused name for a data folder."""
        return f"{label}-{uuid.uuid4().hex}"

    def write(self, rows: DataFrame, label: str = "rows", by: str | list[str] | None = None) -> str:
        """Write ``rows`` to a new data folder, not yet part of the table, and return its name.

        With ``by``, the folder has one part for each value of that column, or
        combination of columns. A part of one column can be committed by itself,
        under the name that ``part`` gives.
        """
        name, writer = self.new_folder(label), rows.write
        if by is not None:
            parts = {"part": by} if isinstance(by, str) else {f"part_{c}": c for c in by}
            writer = rows.withColumns({part: F.col(c) for part, c in parts.items()}).write.partitionBy(*parts)
        writer.options(**MANY_FILES).parquet(f"{self.path}/data/{name}")
        return name

    @staticmethod
    def part(folder: str, value: object) -> str:
        """Name of the part of ``folder`` that holds ``value``, a date or a plain word."""
        return f"{folder}/part={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def dated_parts(self, folder: str) -> list[str]:
        """The parts of a folder that was written by a date, or a single part itself."""
        if "/" in folder:
            return [folder]
        dates = self.spark.read.schema("part date").parquet(f"{self.path}/data/{folder}").distinct().collect()
        return [self.part(folder, row["part"]) for row in dates]

    def with_dates_of(self, written: list[str]) -> list[str]:
        """The table's folders, with those dates replaced that ``written`` has parts for.

        Folders of one layer share a label; each layer is replaced on its own.
        """

        def layer_and_date(part: str) -> tuple[str, str]:
            return part.split("-")[0], part.split("/")[1]

        new = [part for folder in written for part in self.dated_parts(folder)]
        replaced = {layer_and_date(part) for part in new}
        kept = [part for folder in self.folders() for part in self.dated_parts(folder) if layer_and_date(part) not in replaced]
        return [*kept, *new]

    def commit(self, folders: list[str]) -> None:
        """Make ``folders`` the table."""
        newest = self._newest()
        row = [((newest["version"] + 1) if newest else 0, list(folders))]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def read(self, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
        """Rows of the named data folders, by default of the whole table."""
        names = self.folders() if folders is None else folders
        if not names:
            return self.spark.createDataFrame([], schema)
        # Rows hold their part's value too, so parts are found as plain subfolders.
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/data/{name}" for name in names)).select(*schema.fieldNames())

"""Streaming merge of charging-API session records into the current-session table.

Records may arrive in any order and be delivered more than once. Each batch
adds its newest version per session to the table and rewrites nothing stored;
reading takes the newest version over all batches, so a replayed batch changes
nothing. Once in a while the batches are merged into one, which bounds what a
reader has to combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chargelake.operators import session_meta
from chargelake.plans.snapshots import SnapshotTable
from chargelake.streaming.meter_streams import _run


def stream_record_merge(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    merge_every: int = 24,
):
    """Add every streamed session record to the table at ``table_path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = SnapshotTable(batch.sparkSession, table_path)
        newest = session_meta.latest_versions(batch)
        folders = [*table.folders(), table.write(newest)]
        if len(folders) > merge_every:
            folders = [table.write(session_meta.latest_versions(table.read(newest.schema, folders)))]
        table.commit(folders)

    builder = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _run(builder, available_now)


def read_merged_records(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The newest version of every session record; ``schema`` is that of the records."""
    stored = SnapshotTable(spark, table_path).read(schema)
    return session_meta.latest_versions(stored).select(*session_meta.META_COLUMNS)

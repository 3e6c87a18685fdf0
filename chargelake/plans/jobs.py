"""Jobs that materialise the lake: bronze landing, silver, catalog tables, gold marts.

Each job is a short sequence of Spark writes with its checks placed so that a
failure leaves the previous state readable:

* bronze writes replace only the (site, session_date) partitions they touch;
* the silver tables are committed together, after every timestamp was checked;
* gold is rebuilt only after the source tests on the published sessions pass.

Row counts are read back from what was stored (Parquet footers), not from
the plans that produced it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargelake.operators import bronze as bronze_ops
from chargelake.operators import charging_plan, driver_counts, gold, quality, silver
from chargelake.operators import session_exports as session_exports_ops
from chargelake.operators import session_meta as session_meta_ops
from chargelake.operators import stations as stations_ops
from chargelake.operators.quality import QualityError
from chargelake.plans.snapshots import SnapshotTable
from chargelake.plans.storage import (
    BRONZE_SCHEMA,
    MANY_FILES,
    Lake,
    balanced_by,
    read_bronze,
    spread_by_partition,
    swap_folders,
    write_bronze,
)
from chargelake.session import materialize

RAW_NAMESPACE = "raw"
GOLD_NAMESPACE = "gold"
CI_NAMESPACE = "ci"

READINGS_TABLE = "charging_meter_readings"
SESSIONS_TABLE = "charging_sessions"
SUMMARY_MART = "mart_session_summary"
DAILY_MART = "mart_daily_site_energy"


# --- bronze -----------------------------------------------------------------------


def site_has_files(meter_log: DataFrame, site: str) -> bool:
    """Whether any meter file landed under the site's folder (one pruned lookup)."""
    return bool(
        bronze_ops.meter_files(meter_log).where(bronze_ops.site_prefix_filter(site)).select("file_path").limit(1).take(1)
    )


def stored_site_rows(spark: SparkSession, bronze_path: str, site: str) -> int:
    """Bronze rows stored for one site, read with partition pruning."""
    return read_bronze(spark, bronze_path).where(F.col("site") == site).count()


def ingest_site(spark: SparkSession, meter_log: DataFrame, bronze_path: str, site: str, sample: int | None = None) -> int:
    """Land one site's meter lines in bronze and return the rows now stored for it.

    With ``sample`` only that many lines are landed (sessions may be cut
    short), still into the real bronze path. Partitions of other sites, and
    of this site's dates that the run does not touch, stay as they were.
    """
    if not site_has_files(meter_log, site):
        raise FileNotFoundError(f"no meter files landed for site {site!r}")
    rows = bronze_ops.to_bronze(meter_log, site)
    if sample is not None:
        if sample < 0:
            raise ValueError("sample must be non-negative")
        rows = rows.limit(sample)
    write_bronze(rows, bronze_path)
    return stored_site_rows(spark, bronze_path, site)


def ingest_all_sites(spark: SparkSession, meter_log: DataFrame, bronze_path: str) -> DataFrame:
    """Land every site's meter lines in one job; return rows stored per site."""
    write_bronze(bronze_ops.to_bronze(meter_log), bronze_path)
    return site_row_counts(spark, bronze_path)


def site_row_counts(spark: SparkSession, bronze_path: str, sites: list[str] | None = None) -> DataFrame:
    """Rows stored per site; listed sites only when given (partition-pruned)."""
    df = read_bronze(spark, bronze_path)
    if sites:
        df = df.where(F.col("site").isin(list(sites)))
    return df.groupBy("site").agg(F.count("*").alias("rows"))


def compact_bronze(spark: SparkSession, lake: Lake, max_files_per_partition: int = 1) -> DataFrame:
    """Rewrite bronze partitions into at most ``max_files_per_partition`` files each.

    The compacted copy is written to a staging folder and its per-partition
    row counts are checked against the original. Then the copy takes the
    original's place by a rename, so no partition is ever half rewritten; the
    original stays in the staging area.
    Returns one row per partition with its rows and data files afterwards.
    """
    if max_files_per_partition < 1:
        raise ValueError("max_files_per_partition must be at least 1")
    keys = ["site", "session_dt"]
    before = read_bronze(spark, lake.bronze).groupBy(*keys).agg(F.count("*").alias("rows_before"))
    staging = lake.staging("compaction")

    rows = read_bronze(spark, lake.bronze)
    if max_files_per_partition == 1:
        clustered = rows.repartition(*keys)
    else:
        clustered = spread_by_partition(rows, keys, ["session_id", "session_start_ts"], max_files_per_partition)
    clustered.write.options(**MANY_FILES).partitionBy(*keys).parquet(staging)
    after = materialize(partition_files(spark, staging))
    mismatched = before.join(after, keys, "full_outer").where(~F.col("rows_before").eqNullSafe(F.col("rows")))
    quality.assert_no_rows(mismatched, "compaction row-count check")
    swap_folders(spark, lake.bronze, staging, lake.staging("before-compaction"))
    return after


def partition_files(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Rows and data files per bronze partition."""
    stored = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    return stored.groupBy("site", "session_dt").agg(
        F.count("*").alias("rows"), F.count_distinct(F.col("_metadata.file_path")).alias("files")
    )


# --- incremental bronze ---------------------------------------------------------------

# One row per landed file that a committed run took in.
FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
    ]
)


@dataclass
class IncrementalResult:
    run_id: str | None
    high_mark: dt.datetime | None
    files: int
    rows: DataFrame


def ingest_increment(
    spark: SparkSession, meter_log: DataFrame, lake: Lake, since: dt.datetime | None = None
) -> IncrementalResult:
    """Append bronze rows of files landed after ``since`` that no earlier run committed.

    Each run adds one folder with its files and one with their rows, and
    commits both at once. A run that stops before its commit leaves the table
    as it was, so running again neither loses nor repeats a file. Stored rows
    are never rewritten, however late a file lands.
    """
    table = incremental_bronze(spark, lake)
    done = table.folders()
    taken = table.read(FILE_SCHEMA, [f for f in done if f.startswith("files")])
    files = bronze_ops.meter_files(meter_log)
    if since is not None:
        files = files.where(F.col("file_modified_at") > F.lit(since).cast("timestamp"))
    key = FILE_SCHEMA.fieldNames()  # a file landed again at the same path counts as new
    # Written first: files that land meanwhile wait for the next run.
    listed = table.write(files.select(*key).distinct().join(taken, key, "left_anti"), "files")
    run_files = table.read(FILE_SCHEMA, [listed])
    summary = run_files.agg(F.count("*").alias("n"), F.max("file_modified_at").alias("hi")).first()
    if summary["n"] == 0:
        return IncrementalResult(None, None, 0, spark.createDataFrame([], BRONZE_SCHEMA))
    rows = bronze_ops.to_bronze(
        bronze_ops.meter_files(meter_log).join(run_files, key, "left_semi")
    )
    parts = list(bronze_ops.BRONZE_PARTITIONS)
    stored = table.write(balanced_by(rows.select(*bronze_ops.BRONZE_COLUMNS), *parts), "rows", by=parts)
    table.commit([*done, listed, stored])
    return IncrementalResult(stored, summary["hi"], summary["n"], table.read(BRONZE_SCHEMA, [stored]).select(*bronze_ops.BRONZE_COLUMNS))


def incremental_bronze(spark: SparkSession, lake: Lake) -> SnapshotTable:
    return SnapshotTable(spark, f"{lake.root}/bronze/incremental_meter_readings")


def read_incremental_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bronze rows of all committed increments."""
    table = incremental_bronze(spark, lake)
    rows = [f for f in table.folders() if f.startswith("rows")]
    return table.read(BRONZE_SCHEMA, rows).select(*bronze_ops.BRONZE_COLUMNS)


# --- silver -----------------------------------------------------------------------------


def silver_table(spark: SparkSession, lake: Lake) -> SnapshotTable:
    """The silver layers: folders ``readings`` and ``sessions``, with a part for each session date."""
    return SnapshotTable(spark, lake.table("silver"))


def silver_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    readings = spark.createDataFrame([], silver_readings_schema())
    return {"readings": readings.schema, "sessions": silver.sessions(readings).schema}


def read_silver(spark: SparkSession, lake: Lake, layer: str) -> DataFrame:
    """Rows of ``readings`` or ``sessions`` as last committed."""
    table = silver_table(spark, lake)
    folders = [f for f in table.folders() if f.startswith(f"{layer}-")]
    if not folders:
        table_name = READINGS_TABLE if layer == "readings" else SESSIONS_TABLE
        raise FileNotFoundError(f"silver table {table_name} has not been built in {lake.root}")
    return table.read(silver_schemas(spark)[layer], folders)


def write_silver(spark: SparkSession, lake: Lake, bronze_rows: DataFrame) -> tuple[str, str]:
    """Type bronze rows and write readings and sessions, not yet committed; return the two folders.

    Timestamps are counted while the readings are written, so bronze is parsed
    once. If any is missing or malformed the job raises with the count, and the
    committed tables stay as they are.
    """
    table, schemas = silver_table(spark, lake), silver_schemas(spark)
    counts = Observation()
    typed = silver.readings(bronze_rows).observe(counts, *quality.bad_timestamp_counts())
    readings = table.write(balanced_by(typed, "session_dt"), "readings", by="session_dt")
    stored = table.read(schemas["readings"], [readings])
    if not stored.isEmpty():  # without rows nothing is counted
        quality.require_timestamps(counts.get)
    sessions = silver.sessions(stored)
    return readings, table.write(balanced_by(sessions, "session_dt"), "sessions", by="session_dt")


def build_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Type bronze into readings and sessions, and commit both at once.

    Readers see the old tables until then, also if the job stops or a
    timestamp is bad. Returns the two tables' row and column counts.
    """
    silver_table(spark, lake).commit(list(write_silver(spark, lake, read_bronze(spark, lake.bronze))))
    return table_counts(
        spark, {READINGS_TABLE: read_silver(spark, lake, "readings"), SESSIONS_TABLE: read_silver(spark, lake, "sessions")}
    )


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row and column counts."""
    rows = [(name, df.count(), len(df.columns)) for name, df in tables.items()]
    schema = "table_name string, rows bigint, columns int"
    return spark.createDataFrame(rows, schema)


def backfill_silver(
    spark: SparkSession, lake: Lake, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Rebuild the silver tables for session dates in [first, last] only; return the range's readings.

    Bronze is read with the same date bounds (pruned) and checked. Dates in
    range that bronze has rows for are replaced, in readings and sessions
    together; all others keep their files.
    """

    def in_range(rows: DataFrame) -> DataFrame:
        if first is not None:
            rows = rows.where(F.col("session_dt") >= F.lit(first))
        return rows if last is None else rows.where(F.col("session_dt") <= F.lit(last))

    table = silver_table(spark, lake)
    written = write_silver(spark, lake, in_range(read_bronze(spark, lake.bronze)))
    table.commit(table.with_dates_of(list(written)))
    return in_range(table.read(silver_readings_schema(), [f for f in table.folders() if f.startswith("readings-")]))


def silver_readings_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("session_uid", T.StringType()),
            T.StructField("site", T.StringType()),
            T.StructField("station_id", T.StringType()),
            T.StructField("session_start_ts", T.TimestampNTZType()),
            T.StructField("reading_ts", T.TimestampType()),
            T.StructField("session_dt", T.DateType()),
            T.StructField("charging_current_a", T.DoubleType()),
            T.StructField("actual_pilot_a", T.DoubleType()),
            T.StructField("voltage_v", T.DoubleType()),
            T.StructField("charging_state", T.StringType()),
            T.StructField("energy_delivered_kwh", T.DoubleType()),
            T.StructField("power_kw", T.DoubleType()),
        ]
    )


# --- catalog ------------------------------------------------------------------------------


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the catalog namespace if missing (at ``location`` when given)."""
    if spark.catalog.databaseExists(namespace):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def publish_silver(spark: SparkSession, lake: Lake, namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Truncate-and-load both silver tables into ``namespace`` and report their counts.

    Both inputs are opened before either table is replaced, so a missing
    table fails the job (naming it) with the catalog unchanged.
    """
    sources = {READINGS_TABLE: read_silver(spark, lake, "readings"), SESSIONS_TABLE: read_silver(spark, lake, "sessions")}
    ensure_namespace(spark, namespace, f"{lake.root}/catalog/{namespace}.db")
    for name, df in sources.items():
        df.write.mode("overwrite").saveAsTable(f"{namespace}.{name}")
    return table_counts(spark, {f"{namespace}.{n}": spark.table(f"{namespace}.{n}") for n in sources})


class SourceTestFailed(QualityError):
    """Source tests on the published sessions found violations; gold was not rebuilt."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def test_sessions_source(sessions: DataFrame) -> None:
    """Raise ``SourceTestFailed`` when session keys repeat or are NULL."""
    dupes = quality.duplicated_keys(sessions)
    nulls = quality.null_keys(sessions)
    n_dupes, n_nulls = dupes.count(), nulls.count()
    if n_dupes or n_nulls:
        violations = dupes.select(
            F.lit("session_uid_unique").alias("test"), F.col("session_uid").alias("key"), "occurrences"
        ).unionByName(
            nulls.select(
                F.lit("session_uid_not_null").alias("test"),
                F.concat_ws(":", "site", "station_id", F.col("session_dt").cast("string")).alias("key"),
                F.lit(1).cast("bigint").alias("occurrences"),
            )
        )
        raise SourceTestFailed(f"source tests failed: {n_dupes} repeated and {n_nulls} NULL session keys", violations)


def build_gold(
    spark: SparkSession,
    lake: Lake,
    target: str = GOLD_NAMESPACE,
    source_namespace: str = RAW_NAMESPACE,
) -> DataFrame:
    """Test the published sessions, then rebuild both marts in ``target`` (``gold`` or ``ci``)."""
    if target not in (GOLD_NAMESPACE, CI_NAMESPACE):
        raise ValueError(f"target must be {GOLD_NAMESPACE!r} or {CI_NAMESPACE!r}")
    sessions = spark.table(f"{source_namespace}.{SESSIONS_TABLE}")
    test_sessions_source(sessions)
    ensure_namespace(spark, target, f"{lake.root}/catalog/{target}.db")
    summary = gold.session_summary(sessions)
    summary.write.mode("overwrite").saveAsTable(f"{target}.{SUMMARY_MART}")
    stored_summary = spark.table(f"{target}.{SUMMARY_MART}")
    gold.daily_site_energy(stored_summary).write.mode("overwrite").saveAsTable(f"{target}.{DAILY_MART}")
    counts = [(m, spark.table(f"{target}.{m}").count()) for m in (SUMMARY_MART, DAILY_MART)]
    return spark.createDataFrame(counts, "mart_name string, rows bigint")


def refresh_all(spark: SparkSession, meter_log: DataFrame, lake: Lake, target: str = GOLD_NAMESPACE) -> DataFrame:
    """Bronze, silver, published sessions and gold in order; the first failure stops the run."""
    ingest_all_sites(spark, meter_log, lake.bronze)
    build_silver(spark, lake)
    publish_silver(spark, lake)
    build_gold(spark, lake, target)
    return spark.table(f"{target}.{DAILY_MART}")


# --- API session records and station history ------------------------------------------------


def land_session_records(spark: SparkSession, session_meta: DataFrame, lake: Lake) -> DataFrame:
    """Add API records to the flat bronze table, one row per version and request; return the whole table.

    Versions landed by an earlier run are skipped, so records may arrive in any
    portions, also more than once. Repeats within a run stay.
    """
    table, schema = SnapshotTable(spark, lake.table("session_records")), session_meta_ops.flatten_requests(session_meta).schema
    done, version = table.folders(), ["session_uid", "updated_at"]
    new = session_meta.join(table.read(schema, done).select(*version).distinct(), version, "left_anti")
    flat = session_meta_ops.flatten_requests(new.select(*session_meta.columns))
    table.commit([*done, table.write(balanced_by(flat, "site"), by="site")])
    return table.read(schema)


#: One row per export file taken in, and whether it could be read.
EXPORT_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("readable", T.BooleanType()),
    ]
)


def land_session_exports(spark: SparkSession, exports: DataFrame, lake: Lake) -> DataFrame:
    """Add the items of newly landed JSON export files to their bronze table; return the whole table.

    A file is known by its path and time, so landing it again adds nothing, and
    one that was replaced is taken in too. Files that can't be read are listed
    apart (``unreadable_exports``).
    """
    table, key = exports_table(spark, lake), ["file_path", "modified_at"]
    done = table.folders()
    taken = table.read(EXPORT_FILES, [f for f in done if f.startswith("files")])
    read = session_exports_ops.read_exports(exports.join(taken.select(*key), key, "left_anti"))
    # Written first: files that land meanwhile wait for the next run.
    listed = table.write(read.select(*key, F.col("export").isNotNull().alias("readable")), "files")
    records = session_exports_ops.exported_records(read.join(table.read(EXPORT_FILES, [listed]).select(*key), key, "left_semi"))
    stored = table.write(balanced_by(records, "site"), "rows", by="site")
    table.commit([*done, listed, stored])
    return table.read(records.schema, [f for f in table.folders() if f.startswith("rows")])


def exports_table(spark: SparkSession, lake: Lake) -> SnapshotTable:
    return SnapshotTable(spark, lake.table("session_exports"))


def unreadable_exports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Path and time of each landed export file that is not one complete JSON object."""
    table = exports_table(spark, lake)
    files = table.read(EXPORT_FILES, [f for f in table.folders() if f.startswith("files")])
    return files.where("not readable").drop("readable")


def merge_session_records(
    spark: SparkSession,
    session_meta: DataFrame,
    lake: Lake,
    cutoff: dt.datetime | None = None,
    lookback_hours: float = 72.0,
) -> DataFrame:
    """Merge record versions newer than ``cutoff`` less the lookback into the stored session table.

    The first call stores the table as of ``cutoff`` before it merges; later
    calls merge into what is stored, so their input may hold new records alone.
    Each merge commits a new version whole; readers of an earlier one are not
    disturbed. Without ``cutoff`` the last ``lookback_hours`` of the data are merged.
    """
    if cutoff is None:
        latest = session_meta.agg(F.max("updated_at")).first()[0]
        cutoff = latest - dt.timedelta(hours=lookback_hours) if latest else dt.datetime(1970, 1, 1)
    cutoff_lit = F.lit(cutoff).cast("timestamp")
    table = SnapshotTable(spark, lake.table("session_records_current"))
    if not table.folders():
        table.commit([table.write(session_meta_ops.latest_versions(session_meta.where(F.col("updated_at") <= cutoff_lit)))])
    since = cutoff_lit - F.make_dt_interval(secs=F.lit(float(lookback_hours) * 3600.0))
    stored = table.read(session_meta_ops.latest_versions(session_meta).schema)
    merged = session_meta_ops.merge_versions(stored, session_meta.where(F.col("updated_at") > since))
    table.commit([table.write(merged)])
    return table.read(merged.schema).select(*session_meta_ops.META_COLUMNS)


def add_driver_months(spark: SparkSession, session_meta: DataFrame, lake: Lake) -> DataFrame:
    """Add API records to the stored monthly driver summaries; return all summaries.

    Only the months that the records fall into are read and replaced. Adding
    the same records again changes nothing.
    """
    table = SnapshotTable(spark, lake.table("monthly_drivers"))
    added = table.write(driver_counts.monthly_drivers(session_meta), "added", by="month")
    months = {part.split("/")[1] for part in table.dated_parts(added)}
    touched = [part for folder in table.folders() for part in table.dated_parts(folder) if part.split("/")[1] in months]
    schema = T.StructType.fromDDL(driver_counts.SUMMARY_SCHEMA)
    merged = driver_counts.merged_drivers(table.read(schema, [*touched, added]))
    table.commit(table.with_dates_of([table.write(merged, "months", by="month")]))
    return table.read(schema)


def plan_site_charging(spark: SparkSession, hours: DataFrame, lake: Lake) -> DataFrame:
    """Store the cheapest schedule of each site's sessions and return it; ``hours`` comes from ``contended_hours``."""
    table = SnapshotTable(spark, lake.table("charging_schedule"))
    table.commit([table.write(charging_plan.least_cost_schedule(materialize(hours)), "schedule")])
    return table.read(T.StructType.fromDDL(charging_plan.SCHEDULE_SCHEMA))


def store_station_history(spark: SparkSession, snapshots: DataFrame, lake: Lake) -> DataFrame:
    """Build or extend the type-2 station table without rewriting closed history.

    Each run adds a folder with the rows it closes, replaces the folder of open
    rows, and commits both at once. A station's open row is rebuilt together
    with its newer exports; exports older than its last stored change leave
    its history as it is.
    """
    table, schema = SnapshotTable(spark, lake.table("station_scd2")), station_history_schema()
    folders = table.folders()
    closed = [f for f in folders if f.startswith("closed")]
    open_rows = table.read(schema, [f for f in folders if f.startswith("open")]).select(
        *stations_ops.STATION_KEY, *stations_ops.ATTRIBUTES, F.col("valid_from").alias("updated_at")
    )
    known = open_rows.select(*stations_ops.STATION_KEY, F.col("updated_at").alias("__known"))
    fresh = (
        snapshots.join(known, list(stations_ops.STATION_KEY), "left")
        .where(F.col("__known").isNull() | (F.col("updated_at") > F.col("__known")))
        .select(*stations_ops.STATION_KEY, *stations_ops.ATTRIBUTES, "updated_at")
    )
    rebuilt = stations_ops.history(open_rows.unionByName(fresh)).select(*schema.fieldNames())
    ended = table.write(rebuilt.where(F.col("valid_to").isNotNull()), "closed")
    current = table.write(rebuilt.where(F.col("valid_to").isNull()), "open")
    table.commit([*closed, ended, current])
    return table.read(schema).select(*stations_ops.SCD2_COLUMNS)


def station_history_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("site", T.StringType()),
            T.StructField("station_id", T.StringType()),
            T.StructField("max_pilot_a", T.DoubleType()),
            T.StructField("evse_model", T.StringType()),
            T.StructField("firmware", T.StringType()),
            T.StructField("is_active", T.BooleanType()),
            T.StructField("valid_from", T.TimestampType()),
            T.StructField("valid_to", T.TimestampType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    )

"""Bronze: raw meter lines with the provenance their file names carry.

Input is the meter log in its landed shape, one row per CSV line with the
file's path below the landing root (see ``sources.meter_files`` for reading a
real landing folder into that shape). Bronze keeps every measure as the
unchanged text and adds the keys derived from the path. No row is dropped,
merged or de-duplicated: repeats and re-sent copies stay, because the session
layer counts them.

Every transformation here is narrow (no shuffle), so the scan, the key
derivation and the name check run in one pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions import (
    fail_on_bad_name,
    is_meter_file,
    name_date,
    name_start_text,
    name_station,
    path_site,
    session_uid,
)

# The measure and state columns as landed, in bronze order.
MEASURE_COLUMNS = (
    "charging_current_a",
    "actual_pilot_a",
    "voltage_v",
    "charging_state",
    "energy_delivered_kwh",
    "power_kw",
)

BRONZE_COLUMNS = MEASURE_COLUMNS + (
    "reading_ts_raw",
    "session_id",
    "session_start_ts",
    "site",
    "session_dt",
)

BRONZE_PARTITIONS = ("site", "session_dt")


def site_prefix_filter(site: str) -> Column:
    """Rows of one site's folder; a prefix test that the Parquet reader pushes down."""
    return F.col("file_path").startswith(site + "/")


def meter_files(meter_log: DataFrame) -> DataFrame:
    """Only the lines of meter CSV files (``*.csv.gz``)."""
    return meter_log.where(is_meter_file("file_path"))


def checked_station(path: Column | str) -> Column:
    """Station id from the name, failing the job (naming the file) on a bad name."""
    return F.coalesce(fail_on_bad_name(path), name_station(path))


def metered_sessions(meter_log: DataFrame) -> DataFrame:
    """``session_uid``, ``site`` and ``station_id`` of each meter file, which its path alone tells."""
    files = meter_files(meter_log).select("file_path").distinct()
    site, station = path_site("file_path"), checked_station("file_path")
    return files.select(
        session_uid(site, station, name_start_text("file_path")).alias("session_uid"), site.alias("site"), station.alias("station_id")
    )


def to_bronze(meter_log: DataFrame, site: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Meter lines to bronze rows, optionally for one site only, with the ``keep`` columns behind.

    A ``.csv.gz`` file whose name lacks the station-and-start shape fails the
    job with an error naming the file.
    """
    rows = meter_files(meter_log)
    if site is not None:
        rows = rows.where(site_prefix_filter(site))
    fp = F.col("file_path")
    return rows.select(
        *MEASURE_COLUMNS,
        "reading_ts_raw",
        checked_station(fp).alias("session_id"),
        name_start_text(fp).alias("session_start_ts"),
        path_site(fp).alias("site"),
        name_date(fp).alias("session_dt"),
        *keep,
    )


def filename_provenance(meter_log: DataFrame) -> DataFrame:
    """One row per meter file: the keys its path yields and its line count.

    Two files with the same name in different subfolders of a site (a re-sent
    copy, for instance) share one ``session_uid``.
    """
    per_file = meter_files(meter_log).groupBy("file_path").agg(F.count("*").alias("rows"))
    fp = F.col("file_path")
    station = checked_station(fp)
    start = name_start_text(fp)
    site = path_site(fp)
    return per_file.select(
        "file_path",
        site.alias("site"),
        station.alias("station_id"),
        start.alias("session_start_ts"),
        name_date(fp).alias("session_dt"),
        session_uid(site, station, start).alias("session_uid"),
        "rows",
    )

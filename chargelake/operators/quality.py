"""Data-quality checks. Each returns a DataFrame of violations or counts.

A check never drops or repairs data; it reports. Gates that must stop a job
(``timestamp_gate``, ``assert_no_rows``) run one aggregate and raise on the
driver with the count, before anything is replaced.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions import (
    is_finite_number,
    is_meter_file,
    name_start_text,
    parse_measure,
    parse_reading_ts,
    parse_start_ts,
    path_site,
)
from chargelake.sources.tables import shared_by

# Measures the loggers write as numbers, in meter-log order.
NUMERIC_MEASURES = (
    "charging_current_a",
    "actual_pilot_a",
    "voltage_v",
    "energy_delivered_kwh",
    "power_kw",
)


class QualityError(RuntimeError):
    """A quality gate failed; the message carries the count."""


# --- timestamps -----------------------------------------------------------------


def reading_timestamp_counts(meter_log: DataFrame) -> DataFrame:
    """One row: readings with a missing or unparseable reading time or start.

    The start is the file name's start text; a name without a valid start
    counts as bad here rather than failing, so the count is always available.
    """
    rows = meter_log.where(is_meter_file("file_path"))
    bad_reading = parse_reading_ts("reading_ts_raw").isNull()
    bad_start = parse_start_ts(name_start_text("file_path")).isNull()
    return rows.agg(
        F.count_if(bad_reading).alias("bad_reading_ts"),
        F.count_if(bad_start).alias("bad_session_start"),
        F.count_if(bad_reading | bad_start).alias("bad_rows"),
    ).withColumn("passed", F.col("bad_rows") == 0)


def bad_timestamp_counts() -> list[Column]:
    """The same counts as aggregates over typed readings (NULL means unparseable)."""
    bad_reading, bad_start = F.col("reading_ts").isNull(), F.col("session_start_ts").isNull()
    return [
        F.count_if(bad_reading).alias("bad_reading_ts"),
        F.count_if(bad_start).alias("bad_session_start"),
        F.count_if(bad_reading | bad_start).alias("bad_rows"),
    ]


def require_timestamps(counts: dict[str, int]) -> None:
    """Raise ``QualityError`` if ``bad_timestamp_counts`` found any."""
    if counts["bad_rows"]:
        raise QualityError(
            f"{counts['bad_rows']} readings have a missing or unparseable timestamp "
            f"({counts['bad_reading_ts']} reading times, {counts['bad_session_start']} session starts)"
        )


def timestamp_gate(typed_readings: DataFrame) -> None:
    """Raise ``QualityError`` with the count if any reading lacks a valid time."""
    require_timestamps(typed_readings.agg(*bad_timestamp_counts()).first().asDict())


# --- keys -------------------------------------------------------------------------


def duplicated_keys(df: DataFrame, key: str = "session_uid") -> DataFrame:
    """Non-NULL keys occurring more than once, with their count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_keys(df: DataFrame, key: str = "session_uid") -> DataFrame:
    """Rows whose key is NULL, identified by site, station and date."""
    return df.where(F.col(key).isNull()).select("site", "station_id", "session_dt")


def assert_no_rows(violations: DataFrame, what: str) -> None:
    """Raise when a check returned rows; the message names the check and a sample."""
    sample = violations.limit(5).collect()
    if sample:
        raise QualityError(f"{what} failed, e.g. {[r.asDict() for r in sample]}")


# --- plausibility ---------------------------------------------------------------


def implausible_sessions(
    summary: DataFrame, max_kwh: float = 200.0, min_hours: float = 4.0
) -> DataFrame:
    """Sessions reporting more than ``max_kwh`` while plugged in at most ``min_hours``."""
    return summary.where(
        is_finite_number("energy_kwh")
        & (F.col("energy_kwh") > F.lit(max_kwh))
        & (F.col("duration_hr") <= F.lit(min_hours))
    ).select("session_uid", "site", "station_id", "energy_kwh", "duration_hr")


def pilot_violations(typed_readings: DataFrame) -> DataFrame:
    """Readings whose charging current exceeds the pilot the station offered."""
    cur, pilot = F.col("charging_current_a"), F.col("actual_pilot_a")
    return typed_readings.where(
        is_finite_number(cur) & is_finite_number(pilot) & (cur > pilot)
    ).select(
        "session_uid",
        "reading_ts",
        "charging_current_a",
        "actual_pilot_a",
        (cur - pilot).alias("excess_a"),
    )


# --- raw text -------------------------------------------------------------------


def measure_parse_failures(meter_log: DataFrame) -> DataFrame:
    """Per site and measure: cells that are junk text, NaN, or NULL.

    One aggregate pass counts all fifteen figures per site; the small result
    is then unpivoted to one row per site and column.
    """
    rows = meter_log.where(is_meter_file("file_path")).withColumn("site", path_site("file_path"))
    aggs = []
    for c in NUMERIC_MEASURES:
        raw = F.col(c)
        num = parse_measure(raw)
        aggs += [
            F.count_if(raw.isNotNull() & num.isNull()).alias(f"{c}__bad"),
            F.count_if(F.isnan(num)).alias(f"{c}__nan"),
            F.count_if(raw.isNull()).alias(f"{c}__null"),
        ]
    per_site = rows.groupBy("site").agg(*aggs)
    stacked = per_site.select(
        "site",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__bad").alias("bad_values"),
                        F.col(f"{c}__nan").alias("nan_values"),
                        F.col(f"{c}__null").alias("null_values"),
                    )
                    for c in NUMERIC_MEASURES
                ]
            )
        ).alias("m"),
    ).select("site", "m.*")
    return stacked.where(
        (F.col("bad_values") > 0) | (F.col("nan_values") > 0) | (F.col("null_values") > 0)
    )


def duplicate_readings(meter_log: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per file, lines that repeat an earlier line of the same file verbatim.

    Lines are compared on every column, NULL equal to NULL. Grouping on the
    whole line is exact, but holds every distinct line of a task in memory;
    ``tasks`` bounds their number (see ``sources.tables.tasks_for``).
    """
    copies = shared_by(meter_log, tasks, *meter_log.columns).groupBy(*meter_log.columns).agg(F.count("*").alias("n"))
    return (
        copies.groupBy("file_path")
        .agg(F.sum("n").alias("rows"), F.count("*").alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("repeated_rows") > 0)
    )


# --- references between tables ----------------------------------------------------


def _keys(rows: DataFrame, children: dict[str, Column], parents: dict[str, Column]) -> DataFrame:
    """The keys that each row has in the named relations, as a child or as a parent."""
    sides = [
        F.struct(F.lit(relation).alias("relation"), key.cast("string").alias("key"), F.lit(is_parent).alias("is_parent"))
        for is_parent, side in ((False, children), (True, parents))
        for relation, key in side.items()
    ]
    return rows.select(F.inline(F.array(*sides))).where(F.col("key").isNotNull())


def referential_integrity(
    sessions: DataFrame,
    session_meta: DataFrame,
    charging_sites: DataFrame,
    station_snapshots: DataFrame,
    pv_readings: DataFrame,
    pv_systems: DataFrame,
) -> DataFrame:
    """Distinct child keys without a parent, one row per relation and key.

    Every table is read once. Its keys meet those of the other tables in one
    aggregation, which reduces repeated keys before they are shuffled.
    """
    site, uid, system = F.col("site"), F.col("session_uid"), F.col("system_id")
    station = F.concat_ws(":", "site", "station_id")
    whole_station = F.when(site.isNotNull() & F.col("station_id").isNotNull(), station)
    keys = [
        _keys(sessions, {"session_site": site, "session_station": whole_station}, {"meta_session": uid}),
        _keys(session_meta, {"meta_session": uid, "meta_site": site}, {}),
        _keys(charging_sites, {}, {"session_site": site, "meta_site": site, "pv_site": site}),
        _keys(station_snapshots, {}, {"session_station": station}),
        _keys(pv_readings, {"pv_system": system}, {}),
        _keys(pv_systems, {"pv_site": site}, {"pv_system": system}),
    ]
    met = reduce(DataFrame.unionByName, keys).groupBy("relation", "key").agg(F.bool_or("is_parent").alias("has_parent"))
    return met.where("not has_parent").select("relation", F.col("key").alias("orphan_key"))


# --- freshness --------------------------------------------------------------------


def source_freshness(
    sources: dict[str, tuple[DataFrame, str]],
    as_of: dt.datetime | Column | None = None,
    warn_hours: float = 24.0,
    error_hours: float = 48.0,
) -> DataFrame:
    """How stale each source is at ``as_of`` (now when omitted).

    ``sources`` maps a table name to the DataFrame and its time column. Each
    source is one global ``max``; an empty source is an error.
    """
    at = F.current_timestamp() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    rows = None
    for name, (df, column) in sources.items():
        one = df.agg(F.max(F.col(column).cast("timestamp")).alias("latest")).select(
            F.lit(name).alias("table_name"), "latest"
        )
        rows = one if rows is None else rows.unionByName(one)
    age = (F.unix_micros(at.cast("timestamp")) - F.unix_micros("latest")) / F.lit(3.6e9)
    return rows.select(
        "table_name",
        "latest",
        age.alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("latest").isNull(), "error")
        .when(F.col("age_hours") > F.lit(error_hours), "error")
        .when(F.col("age_hours") > F.lit(warn_hours), "warn")
        .otherwise("pass"),
    )

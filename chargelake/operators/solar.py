"""Solar production: scans, hourly and daily energy, system metadata, performance."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelake.functions import is_finite_number

# Quarter-hour readings per day, and hours per reading.
READINGS_PER_DAY = 96
HOURS_PER_READING = 0.25

# A plain decimal number, optionally signed, with an optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
PLAIN_INTEGER = r"^[+-]?\d+$"


def scan_readings(
    pv_readings: DataFrame,
    system_ids: Sequence[int] | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Readings of chosen systems whose (year, month, day) partition lies in [first, last].

    The bounds are stated on the partition columns themselves (year range,
    then the full date), so a lake partitioned by year, month and day prunes
    whole folders and a flat file gets the year bounds pushed to Parquet.
    """
    df = pv_readings
    if system_ids is not None:
        df = df.where(F.col("system_id").isin(list(system_ids)))
    part_date = F.make_date("year", "month", "day")
    if first is not None:
        df = df.where((F.col("year") >= first.year) & (part_date >= F.lit(first)))
    if last is not None:
        df = df.where((F.col("year") <= last.year) & (part_date <= F.lit(last)))
    return df


def distinct_readings(pv_readings: DataFrame) -> DataFrame:
    """One row per (system, interval): repeated deliveries are identical copies."""
    return pv_readings.dropDuplicates(["system_id", "ts"])


def hourly_production(pv_readings: DataFrame) -> DataFrame:
    """Hourly kWh per system from quarter-hour mean power (NULL and NaN skipped)."""
    kept = distinct_readings(pv_readings).where(is_finite_number("ac_power_kw"))
    return kept.groupBy("system_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.sum(F.col("ac_power_kw") * F.lit(HOURS_PER_READING)).alias("kwh"),
        F.count("*").alias("intervals"),
    )


def daily_production(hourly: DataFrame) -> DataFrame:
    """Daily kWh per system and the share of quarter hours that reported."""
    return (
        hourly.groupBy("system_id", F.to_date("hour").alias("day"))
        .agg(F.sum("kwh").alias("kwh"), F.sum("intervals").alias("intervals"))
        .withColumn("coverage", F.col("intervals") / F.lit(float(READINGS_PER_DAY)))
    )


def _plain_double(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t).try_cast("double")


def system_dimension(pv_systems: DataFrame) -> DataFrame:
    """Latest metadata revision per system, with numbers typed.

    Text that is not a plain number (empty, ``unknown``, ``n/a``, a unit)
    gives NULL. The latest row is picked with ``max_by``, an aggregate with
    a map-side step, so systems with many revisions need no sort.
    """
    latest = pv_systems.groupBy("system_id").agg(
        F.max_by(F.struct(*[c for c in pv_systems.columns if c != "system_id"]), "updated_at").alias("r")
    )
    return latest.select("system_id", "r.*").select(
        "system_id",
        "site",
        _plain_double("rated_kw").alias("rated_kw"),
        _plain_double("expected_kwh_per_day").alias("expected_kwh_per_day"),
        F.lower(F.trim("mount_type")).alias("mount_type"),
        F.when(F.trim("tilt_deg").rlike(PLAIN_INTEGER), F.trim("tilt_deg")).try_cast("int").alias("tilt_deg"),
        "updated_at",
    )


def monthly_performance(hourly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Monthly capacity factor and performance ratio per system.

    A missing, NULL or zero rating or expected yield gives a NULL ratio;
    systems without metadata keep their energy.
    """
    monthly = hourly.groupBy("system_id", F.trunc(F.to_date("hour"), "month").alias("month")).agg(
        F.sum("kwh").alias("kwh")
    )
    days = F.dayofmonth(F.last_day("month"))
    dim = dimension.select("system_id", "rated_kw", "expected_kwh_per_day")
    expected = F.col("expected_kwh_per_day") * days
    return monthly.join(dim, "system_id", "left").select(
        "system_id",
        "month",
        "kwh",
        days.alias("days"),
        F.try_divide(F.col("kwh"), F.nullif(F.col("rated_kw"), F.lit(0.0)) * days * F.lit(24.0)).alias(
            "capacity_factor"
        ),
        expected.alias("expected_kwh"),
        F.try_divide(F.col("kwh"), F.nullif(expected, F.lit(0.0))).alias("performance_ratio"),
    )


def underperforming(performance: DataFrame, dimension: DataFrame, threshold: float = 0.8) -> DataFrame:
    """System-months whose performance ratio is below ``threshold``."""
    return (
        performance.where(F.col("performance_ratio") < F.lit(threshold))
        .join(dimension.select("system_id", "site"), "system_id", "left")
        .select("system_id", "month", "performance_ratio", "site")
    )


def data_gaps(pv_readings: DataFrame) -> DataFrame:
    """Days within each system's reporting period with fewer than 96 counted readings."""
    reported = distinct_readings(pv_readings)
    counted = (
        reported.where(F.col("ac_power_kw").isNotNull())
        .groupBy("system_id", F.to_date("ts").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    period = reported.groupBy("system_id").agg(
        F.to_date(F.min("ts")).alias("first"), F.to_date(F.max("ts")).alias("last")
    )
    days = period.select("system_id", F.explode(F.sequence("first", "last")).alias("day"))
    return (
        days.join(counted, ["system_id", "day"], "left")
        .select(
            "system_id",
            "day",
            (F.lit(READINGS_PER_DAY) - F.coalesce("n", F.lit(0))).cast("int").alias("missing_intervals"),
        )
        .where(F.col("missing_intervals") > 0)
    )


def site_hourly_production(hourly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Solar kWh per charging site and hour (systems without a site are left out)."""
    return (
        hourly.join(dimension.where(F.col("site").isNotNull()).select("system_id", "site"), "system_id")
        .groupBy("site", "hour")
        .agg(F.sum("kwh").alias("solar_kwh"))
    )


def filled_readings(pv_readings: DataFrame) -> DataFrame:
    """Every quarter hour from a system's first reading to its last, with missing power filled in and marked.

    A gap takes its value from the same quarter hour of the nearest earlier and
    later days that have one, in proportion to their distance, so that a filled
    morning looks like a morning; with one such day only, from that day. Power is
    NULL where no day has a value. Measured values stay as they are; several
    readings of one quarter hour are averaged.
    """
    quarter = 900
    kept = distinct_readings(pv_readings).where(is_finite_number("ac_power_kw"))
    slot = F.floor(F.unix_seconds("ts") / F.lit(quarter)).cast("long")
    measured = kept.groupBy("system_id", slot.alias("at")).agg(F.avg("ac_power_kw").alias("kw"))
    span = measured.groupBy("system_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    grid = span.select("system_id", F.explode(F.sequence("first", "last")).alias("at"))
    day = F.floor(F.col("at") / F.lit(READINGS_PER_DAY))
    rows = grid.join(measured, ["system_id", "at"], "left").withColumn("day", day)
    # One window holds one quarter hour of the day of one system: a row per day.
    days = Window.partitionBy("system_id", F.col("at") % F.lit(READINGS_PER_DAY)).orderBy("day")
    known = F.when(F.col("kw").isNotNull(), F.struct("day", "kw"))
    rows = rows.select(
        "*",
        F.last(known, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first(known, ignorenulls=True).over(days.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    )
    before, after = F.col("before"), F.col("after")
    share = (F.col("day") - before["day"]) / (after["day"] - before["day"])
    between = before["kw"] + (after["kw"] - before["kw"]) * share
    return rows.select(
        "system_id",
        F.timestamp_seconds(F.col("at") * F.lit(quarter)).alias("interval_start"),
        F.coalesce("kw", between, before["kw"], after["kw"]).alias("ac_power_kw"),
        F.col("kw").isNull().alias("is_filled"),
    )

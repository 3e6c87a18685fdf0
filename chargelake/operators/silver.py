"""Silver: typed readings and one row per charging session.

``readings`` gives every bronze line a type and the composite session key.
``sessions`` collapses readings to session grain. The session key determines
site, station, start time and date, so they are grouping keys rather than
carried values: that keeps the aggregate a hash aggregate with a map-side
partial step, so a session with very many readings is pre-reduced in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions import (
    name_date,
    name_start_text,
    parse_measure,
    parse_reading_ts,
    parse_start_ts,
    path_site,
    session_uid,
)
from chargelake.operators.bronze import checked_station, meter_files

READING_COLUMNS = (
    "session_uid",
    "site",
    "station_id",
    "session_start_ts",
    "reading_ts",
    "session_dt",
    "charging_current_a",
    "actual_pilot_a",
    "voltage_v",
    "charging_state",
    "energy_delivered_kwh",
    "power_kw",
)

SESSION_KEYS = ("session_uid", "site", "station_id", "session_start_ts", "session_dt")

SESSION_COLUMNS = SESSION_KEYS + (
    "session_end_ts",
    "duration_min",
    "n_readings",
    "energy_delivered_kwh",
    "peak_power_kw",
    "avg_power_kw",
    "peak_current_a",
)


def readings(bronze: DataFrame) -> DataFrame:
    """Type bronze rows: session key, parsed times, numeric measures.

    The key is built from the start *text* before it is parsed. Measures that
    are not numbers become NULL and the reading stays; ``NaN`` stays NaN. A
    timestamp that cannot be parsed becomes NULL here; the silver jobs refuse
    to publish such rows (see ``operators.quality.timestamp_gate``).
    """
    return bronze.select(
        session_uid("site", "session_id", "session_start_ts").alias("session_uid"),
        "site",
        F.col("session_id").alias("station_id"),
        parse_start_ts("session_start_ts").alias("session_start_ts"),
        parse_reading_ts("reading_ts_raw").alias("reading_ts"),
        "session_dt",
        parse_measure("charging_current_a").alias("charging_current_a"),
        parse_measure("actual_pilot_a").alias("actual_pilot_a"),
        parse_measure("voltage_v").alias("voltage_v"),
        "charging_state",
        parse_measure("energy_delivered_kwh").alias("energy_delivered_kwh"),
        parse_measure("power_kw").alias("power_kw"),
    )


def session_aggregates() -> list:
    """The session measures as aggregate expressions over typed readings."""
    first = F.min("reading_ts")
    last = F.max("reading_ts")
    return [
        last.alias("session_end_ts"),
        ((F.unix_seconds(last) - F.unix_seconds(first)) / F.lit(60.0)).alias("duration_min"),
        F.count("*").alias("n_readings"),
        # The energy column is a cumulative counter, so its total is the maximum.
        F.max("energy_delivered_kwh").alias("energy_delivered_kwh"),
        F.max("power_kw").alias("peak_power_kw"),
        # Mean per sample, not weighted by time.
        F.avg("power_kw").alias("avg_power_kw"),
        F.max("charging_current_a").alias("peak_current_a"),
    ]


def sessions(typed_readings: DataFrame) -> DataFrame:
    """One row per session: end, duration, reading count, energy, power, current.

    Duration runs from the first to the last reading (0 for one reading), not
    from the start time in the file name. Repeated readings count.
    """
    return typed_readings.groupBy(*SESSION_KEYS).agg(*session_aggregates())


def _of_sessions(per_file: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of rows reduced per meter file, with the session keys that the file's path tells."""
    fp = F.col("file_path")
    site, station = path_site(fp), checked_station(fp)
    return per_file.select(
        session_uid(site, station, name_start_text(fp)).alias("session_uid"), site.alias("site"), station.alias("station_id"), *columns
    )


def hour_tops(meter_lines: DataFrame) -> DataFrame:
    """The readings that hourly energy depends on: one for each clock hour of a meter file, with its largest energy.

    Lines are reduced before the session keys are derived, so these are derived
    once per file and hour. NaN does not count as energy.
    """
    typed = meter_files(meter_lines).select(
        "file_path",
        parse_reading_ts("reading_ts_raw").alias("reading_ts"),
        parse_measure("energy_delivered_kwh").alias("energy"),
    )
    tops = typed.groupBy("file_path", F.date_trunc("hour", "reading_ts").alias("hour")).agg(
        F.max("reading_ts").alias("reading_ts"),
        F.max(F.when(~F.isnan("energy"), F.col("energy"))).alias("energy_delivered_kwh"),
    )
    return _of_sessions(tops, "reading_ts", "energy_delivered_kwh")


def outer_readings(meter_lines: DataFrame) -> DataFrame:
    """The readings that session spans depend on: the times of the first and the last one of each meter file."""
    typed = meter_files(meter_lines).select("file_path", parse_reading_ts("reading_ts_raw").alias("reading_ts"))
    ends = typed.groupBy("file_path").agg(F.min("reading_ts").alias("first"), F.max("reading_ts").alias("last"))
    return _of_sessions(ends.withColumn("reading_ts", F.explode(F.array("first", "last"))), "reading_ts")


def sessions_from_meter_lines(meter_lines: DataFrame) -> DataFrame:
    """Sessions straight from meter lines, equal to ``sessions(readings(to_bronze(lines)))``.

    Every session key is a function of the file path, so lines are first
    reduced per file (a map-side partial aggregate keyed by the path) and the
    keys are derived once per file instead of once per line. Files of one
    session (re-sent copies) are then combined; the mean power is carried as
    a sum and a count so the combination is exact.
    """
    typed = meter_files(meter_lines).select(
        "file_path",
        parse_reading_ts("reading_ts_raw").alias("reading_ts"),
        parse_measure("energy_delivered_kwh").alias("energy"),
        parse_measure("power_kw").alias("power"),
        parse_measure("charging_current_a").alias("current"),
    )
    per_file = typed.groupBy("file_path").agg(
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
        F.count("*").alias("n"),
        F.max("energy").alias("energy"),
        F.max("power").alias("peak_power"),
        F.sum("power").alias("power_sum"),
        F.count("power").alias("power_n"),
        F.max("current").alias("current"),
    )
    fp = F.col("file_path")
    site, station, start = path_site(fp), checked_station(fp), name_start_text(fp)
    keyed = per_file.select(
        session_uid(site, station, start).alias("session_uid"),
        site.alias("site"),
        station.alias("station_id"),
        parse_start_ts(start).alias("session_start_ts"),
        name_date(fp).alias("session_dt"),
        "first_ts",
        "last_ts",
        "n",
        "energy",
        "peak_power",
        "power_sum",
        "power_n",
        "current",
    )
    first, last = F.min("first_ts"), F.max("last_ts")
    return keyed.groupBy(*SESSION_KEYS).agg(
        last.alias("session_end_ts"),
        ((F.unix_seconds(last) - F.unix_seconds(first)) / F.lit(60.0)).alias("duration_min"),
        F.sum("n").alias("n_readings"),
        F.max("energy").alias("energy_delivered_kwh"),
        F.max("peak_power").alias("peak_power_kw"),
        F.try_divide(F.sum("power_sum"), F.sum("power_n")).alias("avg_power_kw"),
        F.max("current").alias("peak_current_a"),
    )

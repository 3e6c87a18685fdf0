"""Gold marts: the curated session table and the daily site table.

Rounding happens once, at session grain, in a single projection; the daily
figures aggregate the rounded values. Sums and means go through exact
decimal arithmetic so they do not depend on how the rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions import exact_mean, exact_sum, rnd

# A session delivering no more than this many kWh is an idle plug-in.
IDLE_KWH = 0.01

SUMMARY_COLUMNS = (
    "session_uid",
    "site",
    "station_id",
    "session_start_ts",
    "session_end_ts",
    "session_dt",
    "n_readings",
    "duration_min",
    "duration_hr",
    "energy_kwh",
    "peak_power_kw",
    "avg_power_kw",
    "peak_current_a",
    "is_idle_session",
)

DAILY_COLUMNS = (
    "site",
    "session_dt",
    "sessions",
    "charging_sessions",
    "active_stations",
    "total_energy_kwh",
    "avg_energy_kwh",
    "total_plugged_in_hr",
    "avg_session_min",
    "max_peak_power_kw",
)


def session_summary(silver_sessions: DataFrame, idle_kwh: float = IDLE_KWH) -> DataFrame:
    """One curated row per session with rounded measures and an idle flag.

    Hours come from the *unrounded* minutes (629 s gives 0.17 h, not 0.18),
    and the idle test uses the unrounded energy (0.0104 kWh is not idle).
    Idle sessions are flagged, never dropped.
    """
    energy = F.col("energy_delivered_kwh")
    return silver_sessions.select(
        "session_uid",
        "site",
        "station_id",
        "session_start_ts",
        "session_end_ts",
        "session_dt",
        "n_readings",
        rnd("duration_min", 1).alias("duration_min"),
        rnd(F.col("duration_min") / F.lit(60.0), 2).alias("duration_hr"),
        rnd(energy, 3).alias("energy_kwh"),
        rnd("peak_power_kw", 2).alias("peak_power_kw"),
        rnd("avg_power_kw", 2).alias("avg_power_kw"),
        rnd("peak_current_a", 1).alias("peak_current_a"),
        (F.coalesce(energy, F.lit(0.0)) <= F.lit(idle_kwh)).alias("is_idle_session"),
    )


def site_day_aggregates() -> list:
    """Daily measures over session summary rows (shared by the batch and streaming marts)."""
    return [
        F.count("*").alias("sessions"),
        F.count_if(~F.col("is_idle_session")).alias("charging_sessions"),
        F.count_distinct("station_id").alias("active_stations"),
        rnd(exact_sum("energy_kwh"), 2).alias("total_energy_kwh"),
        rnd(exact_mean("energy_kwh"), 3).alias("avg_energy_kwh"),
        rnd(exact_sum("duration_hr"), 2).alias("total_plugged_in_hr"),
        rnd(exact_mean("duration_min"), 1).alias("avg_session_min"),
        rnd(F.max("peak_power_kw"), 2).alias("max_peak_power_kw"),
    ]


def daily_site_energy(summary: DataFrame) -> DataFrame:
    """One row per site and session date with sessions.

    A session counts wholly on its start date. Idle sessions count in every
    measure except ``charging_sessions``; NULL energy stays NULL, so a day
    whose sessions all lack energy has a NULL total and mean.
    """
    return summary.groupBy("site", "session_dt").agg(*site_day_aggregates())

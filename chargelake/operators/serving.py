"""Dashboard queries over the gold marts.

These read small, already aggregated tables (one row per session or per
site-day), so each is a single aggregate or a projection. Orders are total:
every sort carries a key tie-break so repeated runs return the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.functions import exact_mean, exact_sum, is_finite_number, rnd

# Number of sessions in the dashboard's latest-sessions table.
RECENT_SESSIONS = 25


def session_extract(summary: DataFrame) -> DataFrame:
    """The session mart without end time, reading count and peak current."""
    return summary.select(
        "session_uid",
        "site",
        "station_id",
        "session_start_ts",
        "session_dt",
        "duration_min",
        "duration_hr",
        "energy_kwh",
        "peak_power_kw",
        "avg_power_kw",
        "is_idle_session",
    )


def daily_extract(daily: DataFrame) -> DataFrame:
    """All daily columns, by date."""
    return daily.orderBy("session_dt", "site")


def daily_series(daily: DataFrame) -> DataFrame:
    """Daily energy and sessions by date; sites stay separate rows, unlabelled."""
    return daily.orderBy("session_dt", "site").select(
        "session_dt", "total_energy_kwh", "sessions", "charging_sessions"
    )


def dashboard_kpis(daily: DataFrame) -> DataFrame:
    """Headline figures over all site-days.

    ``stations`` is the largest station count of any site-day, not a distinct
    count; ``avg_session_min`` is the unweighted mean of the daily means.
    """
    return daily.agg(
        exact_sum("total_energy_kwh").alias("total_kwh"),
        F.sum("sessions").cast("bigint").alias("total_sessions"),
        F.sum("charging_sessions").cast("bigint").alias("charging_sessions"),
        F.max("active_stations").cast("bigint").alias("stations"),
        rnd(exact_mean("avg_session_min"), 0).alias("avg_session_min"),
    )


def station_throughput(summary: DataFrame) -> DataFrame:
    """Sessions, energy and mean minutes per station id, largest energy first.

    Equal station ids at different sites merge into one row, as on the
    single-site dashboard; use ``filter_sites`` first to keep sites apart.
    """
    return (
        summary.groupBy("station_id")
        .agg(
            F.count("*").alias("sessions"),
            rnd(exact_sum("energy_kwh"), 1).alias("energy_kwh"),
            rnd(exact_mean("duration_min"), 0).alias("avg_min"),
        )
        .orderBy(F.desc_nulls_last("energy_kwh"), F.asc("station_id"))
    )


def recent_sessions(summary: DataFrame, n: int = RECENT_SESSIONS) -> DataFrame:
    """The ``n`` most recently started sessions, ties broken by session key.

    ``orderBy`` next to ``limit`` plans as a top-k, so no full sort happens.
    """
    return (
        summary.orderBy(F.desc("session_start_ts"), F.asc("session_uid"))
        .limit(n)
        .select(
            "session_start_ts",
            "station_id",
            "duration_min",
            "energy_kwh",
            "peak_power_kw",
            "is_idle_session",
        )
    )


def filter_sites_and_dates(
    df: DataFrame,
    sites: Sequence[str] | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
    date_column: str = "session_dt",
) -> DataFrame:
    """Keep listed sites (all when none are listed) within an inclusive date range."""
    if sites:
        df = df.where(F.col("site").isin(list(sites)))
    if first is not None:
        df = df.where(F.col(date_column) >= F.lit(first))
    if last is not None:
        df = df.where(F.col(date_column) <= F.lit(last))
    return df


def filtered_daily_series(
    daily: DataFrame,
    sites: Sequence[str] | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """The daily series for chosen sites and dates, by date then site."""
    return (
        filter_sites_and_dates(daily, sites, first, last)
        .select("site", "session_dt", "total_energy_kwh", "sessions", "charging_sessions")
        .orderBy("session_dt", "site")
    )


def duration_histogram(summary: DataFrame, width_min: float = 30.0) -> DataFrame:
    """Sessions per site in fixed-width buckets of the rounded plug-in minutes."""
    if not width_min > 0:
        raise ValueError("width_min must be positive")
    w = F.lit(float(width_min))
    bucket = F.floor(F.col("duration_min") / w).cast("double") * w
    return summary.groupBy("site", bucket.alias("bucket_start_min")).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("is_idle_session")).alias("idle_sessions"),
    )


def monthly_site_energy(summary: DataFrame) -> DataFrame:
    """Monthly roll-up per site of sessions, stations, energy and plug-in hours."""
    return summary.groupBy("site", F.trunc("session_dt", "month").alias("month")).agg(
        F.count("*").alias("sessions"),
        F.count_if(~F.col("is_idle_session")).alias("charging_sessions"),
        F.count_distinct("station_id").alias("active_stations"),
        rnd(exact_sum("energy_kwh"), 2).alias("energy_kwh"),
        rnd(exact_sum("duration_hr"), 2).alias("plugged_in_hr"),
    )


def top_sessions_by_energy(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the most energy at each site (NULL and NaN excluded).

    Ranked with a per-site window limited to ``k``; Spark plans it as a
    group-limit that keeps only k rows per site in each task before the shuffle,
    so a site holding most sessions does not concentrate them in one task.
    """
    w = Window.partitionBy("site").orderBy(F.desc("energy_kwh"), F.asc("session_uid"))
    return (
        summary.where(is_finite_number("energy_kwh"))
        .select("site", "session_uid", "station_id", "energy_kwh")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("site", F.col("rank").cast("int").alias("rank"), "session_uid", "station_id", "energy_kwh")
    )

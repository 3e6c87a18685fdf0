"""Charging-API session records: landing, current state, merging and enrichment.

The API delivers several versions of a session record, sometimes repeated.
The newest ``updated_at`` wins as a whole row; fields are never merged
across versions. Picking the newest row is a ``max_by`` aggregate, which
reduces each task's rows per key before the shuffle, so a session with very
many versions does not pile up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions import exact_sum, is_finite_number

META_COLUMNS = (
    "session_uid",
    "api_session_id",
    "site",
    "station_id",
    "connection_time",
    "disconnect_time",
    "done_charging_time",
    "kwh_delivered",
    "user_id",
    "updated_at",
    "user_inputs",
)

REQUEST_FIELDS = (
    "kwh_requested",
    "miles_requested",
    "wh_per_mile",
    "minutes_available",
    "requested_departure",
    "payment_required",
)


def flatten_requests(session_meta: DataFrame) -> DataFrame:
    """One row per record version and driver request; records without requests keep one row."""
    record = [c for c in META_COLUMNS if c != "user_inputs"]
    return session_meta.select(*record, F.explode_outer("user_inputs").alias("req")).select(
        *record,
        *[F.col(f"req.{f}").alias(f) for f in REQUEST_FIELDS],
        F.col("req.modified_at").alias("input_modified_at"),
    )


def latest_versions(session_meta: DataFrame, key: str = "session_uid") -> DataFrame:
    """The newest version of each session record, all columns unchanged."""
    rest = [c for c in session_meta.columns if c != key]
    return (
        session_meta.groupBy(key)
        .agg(F.max_by(F.struct(*rest), "updated_at").alias("r"))
        .select(key, *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def merge_versions(target: DataFrame, updates: DataFrame, key: str = "session_uid") -> DataFrame:
    """Upsert: per key, the newest update if not older than the target row, else the target.

    Merging the same updates again yields the same rows.
    """
    cols = target.columns
    tagged = target.select(*cols, F.lit(0).alias("__src")).unionByName(
        updates.select(*cols, F.lit(1).alias("__src"))
    )
    rest = [c for c in cols if c != key]
    return (
        tagged.groupBy(key)
        .agg(F.max_by(F.struct(*rest), F.struct("updated_at", "__src")).alias("r"))
        .select(key, *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def incremental_merge(session_meta: DataFrame, cutoff: dt.datetime, lookback_hours: float = 72.0) -> DataFrame:
    """Target built up to ``cutoff``, merged with versions from the lookback window after it."""
    cutoff_lit = F.lit(cutoff).cast("timestamp")
    target = latest_versions(session_meta.where(F.col("updated_at") <= cutoff_lit))
    since = cutoff_lit - F.make_dt_interval(secs=F.lit(float(lookback_hours) * 3600.0))
    updates = session_meta.where(F.col("updated_at") > since)
    return merge_versions(target, updates)


def latest_request_kwh():
    """kWh requested in the driver's latest request (larger value on equal times)."""
    newest = F.array_max(
        F.transform("user_inputs", lambda x: F.struct(x["modified_at"].alias("m"), x["kwh_requested"].alias("k")))
    )
    return newest["k"]


def enrich_sessions(summary: DataFrame, latest: DataFrame) -> DataFrame:
    """Metered sessions with their current API record (NULLs when there is none)."""
    api = latest.select(
        "session_uid",
        "user_id",
        F.col("kwh_delivered").alias("api_kwh"),
        "disconnect_time",
        latest_request_kwh().alias("kwh_requested"),
    )
    return summary.select("session_uid", "site", "station_id", "session_dt", "energy_kwh").join(
        api, "session_uid", "left"
    )


def energy_vs_request(enriched: DataFrame) -> DataFrame:
    """Delivered against requested energy, for sessions with a positive request."""
    e, r = F.col("energy_kwh"), F.col("kwh_requested")
    return enriched.where(r.isNotNull() & (r > 0) & e.isNotNull() & ~F.isnan(e)).select(
        "session_uid",
        "site",
        "user_id",
        "energy_kwh",
        "kwh_requested",
        (e / r).alias("fulfilment"),
        (e >= r).alias("met"),
    )


def user_monthly_usage(enriched: DataFrame) -> DataFrame:
    """Per registered driver and month: sessions, metered energy and sites used."""
    return (
        enriched.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.trunc("session_dt", "month").alias("month"))
        .agg(
            F.count("*").alias("sessions"),
            exact_sum("energy_kwh").alias("energy_kwh"),
            F.count_distinct("site").alias("sites"),
        )
    )


def user_cohorts(latest: DataFrame) -> DataFrame:
    """Drivers first seen in a month, and how many of them are active each later month."""
    activity = (
        latest.where(F.col("user_id").isNotNull())
        .select("user_id", F.trunc(F.to_date("connection_time"), "month").alias("month"))
        .distinct()
    )
    cohorts = activity.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    age = F.months_between("month", "cohort_month").cast("int")
    return (
        activity.join(cohorts, "user_id")
        .groupBy("cohort_month", age.alias("age_months"))
        .agg(F.count("*").alias("active_users"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "age_months", "active_users", "cohort_size")
    )


def approx_distinct_users(session_meta: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers per site and UTC month (HyperLogLog++)."""
    return (
        session_meta.where(F.col("user_id").isNotNull())
        .groupBy("site", F.trunc(F.to_date("connection_time"), "month").alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    )


def reconcile_sessions(sessions: DataFrame, latest: DataFrame) -> DataFrame:
    """Per site and month: sessions metered, recorded by the API or both, and how their energy differs.

    A session's site and month are the meter's, or the record's if it was not
    metered. Energy is compared where both sides have a number.
    """
    metered = sessions.select(
        "session_uid",
        F.struct("site", F.trunc("session_dt", "month").alias("month")).alias("meter"),
        F.col("energy_delivered_kwh").alias("meter_kwh"),
    )
    recorded = latest.select(
        "session_uid",
        F.struct("site", F.trunc(F.to_date("connection_time"), "month").alias("month")).alias("api"),
        F.col("kwh_delivered").alias("api_kwh"),
    )
    place = F.coalesce("meter", "api")
    both = F.col("meter").isNotNull() & F.col("api").isNotNull()
    compared = both & is_finite_number("meter_kwh") & is_finite_number("api_kwh")
    return (
        metered.join(recorded, "session_uid", "full_outer")
        .groupBy(place["site"].alias("site"), place["month"].alias("month"))
        .agg(
            F.count_if(both).alias("matched"),
            F.count_if(F.col("api").isNull()).alias("meter_only"),
            F.count_if(F.col("meter").isNull()).alias("api_only"),
            F.count_if(compared).alias("compared"),
            F.sum(F.when(compared, F.col("meter_kwh"))).alias("meter_kwh"),
            F.sum(F.when(compared, F.col("api_kwh"))).alias("api_kwh"),
            F.max(F.when(compared, F.abs(F.col("meter_kwh") - F.col("api_kwh")))).alias("max_diff_kwh"),
        )
    )

"""Ordered scans within a session: neighbouring readings and running maxima.

Reports such as reading gaps, state durations and the hourly rise of the
energy counter need, for each reading, the session's previous or next
reading time, or the largest energy seen strictly earlier. A window over the
whole session would put every reading of a session into one task, so a
session with an extreme number of readings would stall its stage.

Instead the scan runs in two levels, the parallel prefix-scan pattern:

1. a window per (session, time bucket) gives neighbours and running values
   inside the bucket, so each window partition is bounded by one bucket;
2. one summary row per (session, bucket) (first time, last time, maximum)
   goes through a window per session, which carries values across buckets;
   it holds one row per bucket, far fewer than readings;
3. a join on (session, bucket) combines the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the buckets of the two-level scan.
BUCKET_UNIT = "hour"


BUCKET = "bucket"


def _bucket(ts: str) -> Column:
    return F.date_trunc(BUCKET_UNIT, F.col(ts))


def clustered_by_bucket(rows: DataFrame, key: str, ts: str, tasks: int | None = None) -> DataFrame:
    """Add the time bucket and cluster rows by (key, bucket) with one shuffle.

    Every later step of a two-level scan groups or windows by keys that
    include (key, bucket), so they reuse this partitioning instead of
    shuffling the reading-grain rows again. A key with very many rows is
    spread over its buckets. Rows without a time are left out. ``tasks`` bounds
    the rows that one task orders (see ``sources.tables.tasks_for``); without it
    adaptive execution chooses.
    """
    timed = rows.withColumn(BUCKET, _bucket(ts)).where(F.col(BUCKET).isNotNull())
    return timed.repartition(*([tasks] if tasks else []), key, BUCKET)


def _with_bucket(df: DataFrame, ts: str) -> DataFrame:
    return df if BUCKET in df.columns else df.withColumn(BUCKET, _bucket(ts))


def with_neighbour_times(times: DataFrame, key: str, ts: str) -> DataFrame:
    """Add ``prev_ts`` and ``next_ts``: the key's previous and next time.

    ``times`` should hold each (key, time) once; other columns are kept.
    """
    b = BUCKET
    keep_bucket = BUCKET in times.columns
    t = _with_bucket(times, ts)
    local = Window.partitionBy(key, b).orderBy(ts)
    t = t.withColumn("__prev_local", F.lag(ts).over(local)).withColumn(
        "__next_local", F.lead(ts).over(local)
    )
    across = Window.partitionBy(key).orderBy(b)
    buckets = (
        t.groupBy(key, b)
        .agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"))
        .select(
            key,
            b,
            F.lag("__last").over(across).alias("__prev_bucket_last"),
            F.lead("__first").over(across).alias("__next_bucket_first"),
        )
    )
    return (
        t.join(buckets, [key, b])
        .withColumn("prev_ts", F.coalesce("__prev_local", "__prev_bucket_last"))
        .withColumn("next_ts", F.coalesce("__next_local", "__next_bucket_first"))
        .drop(*([] if keep_bucket else [b]), "__prev_local", "__next_local", "__prev_bucket_last", "__next_bucket_first")
    )


def with_prior_max(rows: DataFrame, key: str, ts: str, value: str, out: str = "prior_max") -> DataFrame:
    """Add ``out``: the largest ``value`` of the key's rows with a strictly earlier time.

    NULL when no earlier row exists. Rows at the same time do not see each other.
    Buckets are ordered by their first time: so both sides of the join need the
    same columns, and Spark can read and shuffle the rows once for both.
    """
    b = BUCKET
    keep_bucket = BUCKET in rows.columns
    r = _with_bucket(rows, ts).withColumn("__t", F.unix_micros(F.col(ts)))
    earlier_in_bucket = (
        Window.partitionBy(key, b).orderBy("__t").rangeBetween(Window.unboundedPreceding, -1)
    )
    r = r.withColumn("__local_max", F.max(value).over(earlier_in_bucket))
    earlier_buckets = Window.partitionBy(key).orderBy("__first").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        r.groupBy(key, b)
        .agg(F.max(value).alias("__bucket_max"), F.min(ts).alias("__first"))
        .select(key, b, F.max("__bucket_max").over(earlier_buckets).alias("__before_bucket"))
    )
    return (
        r.join(buckets, [key, b])
        .withColumn(out, F.greatest("__local_max", "__before_bucket"))
        .drop(*([] if keep_bucket else [b]), "__t", "__local_max", "__before_bucket")
    )


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def counter_decreases(typed_readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sessions whose energy counter falls below an earlier reading.

    A reading is low when an earlier reading of the session (strictly earlier
    time) had more energy. Repeats count each time.
    """
    rows = clustered_by_bucket(
        typed_readings.where(_finite("energy_delivered_kwh")).select("session_uid", "reading_ts", "energy_delivered_kwh"),
        "session_uid",
        "reading_ts",
        tasks,
    )
    scanned = with_prior_max(rows, "session_uid", "reading_ts", "energy_delivered_kwh")
    low = F.col("prior_max") > F.col("energy_delivered_kwh")
    return (
        scanned.where(low)
        .groupBy("session_uid")
        .agg(
            F.count("*").alias("low_readings"),
            F.max(F.col("prior_max") - F.col("energy_delivered_kwh")).alias("max_drop_kwh"),
        )
    )


def session_hourly_energy(typed_readings: DataFrame) -> DataFrame:
    """Energy each session drew in each clock hour, from its counter's rises.

    A rise is what a reading adds to the largest energy seen before it (0 at
    first), so the rises of an hour add up to the largest energy by its end
    less the largest before it. Readings are reduced to hours in one pass, and
    only those few rows are put in order. Falls and resets add nothing; a
    session's hours add up to its largest energy when that is positive.
    """
    kept = typed_readings.where(_finite("energy_delivered_kwh") & F.col("reading_ts").isNotNull())
    hours = kept.groupBy("session_uid", "site", _bucket("reading_ts").alias("hour")).agg(
        F.max("energy_delivered_kwh").alias("top")
    )
    earlier = Window.partitionBy("session_uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("top").over(earlier), F.lit(0.0))
    return hours.withColumn("kwh", F.col("top") - before).where("kwh > 0").select("session_uid", "site", "hour", "kwh")


def reading_gaps(typed_readings: DataFrame, min_gap_s: int = 300, tasks: int | None = None) -> DataFrame:
    """Sessions whose largest silence between distinct reading times exceeds ``min_gap_s``."""
    times = (
        clustered_by_bucket(typed_readings.where(F.col("reading_ts").isNotNull()), "session_uid", "reading_ts", tasks)
        .select("session_uid", BUCKET, "reading_ts")
        .distinct()
    )
    scanned = with_neighbour_times(times, "session_uid", "reading_ts")
    gap = F.unix_seconds("reading_ts") - F.unix_seconds("prev_ts")
    return (
        scanned.groupBy("session_uid")
        .agg(
            F.max(gap).alias("max_gap_s"),
            F.count_if(gap > F.lit(min_gap_s)).alias("gaps"),
            F.count("*").alias("readings"),
        )
        .where(F.col("max_gap_s") > F.lit(min_gap_s))
    )


def state_durations(typed_readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Seconds each session spent in each charging state.

    The state is trimmed and upper-cased (NULL is ``UNKNOWN``). Each distinct
    reading time holds until the next one and is credited to its state; the
    last holds 0 s.
    """
    state = F.coalesce(F.upper(F.trim("charging_state")), F.lit("UNKNOWN"))
    per_time = (
        clustered_by_bucket(typed_readings.where(F.col("reading_ts").isNotNull()), "session_uid", "reading_ts", tasks)
        .groupBy("session_uid", BUCKET, "reading_ts")
        .agg(F.max(state).alias("state"))
    )
    scanned = with_neighbour_times(per_time, "session_uid", "reading_ts")
    held = F.coalesce(F.unix_seconds("next_ts") - F.unix_seconds("reading_ts"), F.lit(0))
    return scanned.groupBy("session_uid", "state").agg(
        F.sum(held).cast("bigint").alias("seconds"),
        F.count("*").alias("readings"),
    )


def idle_time(typed_readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per session: seconds plugged in, seconds charging, and the idle rest.

    Plugged time is the span from the first to the last reading. Each distinct
    reading time holds until the next one and counts as charging when the
    current at that time (the largest if repeated) is above zero.
    """
    per_time = (
        clustered_by_bucket(typed_readings.where(F.col("reading_ts").isNotNull()), "session_uid", "reading_ts", tasks)
        .groupBy("session_uid", BUCKET, "site", "station_id", "reading_ts")
        .agg(F.max("charging_current_a").alias("current"))
    )
    scanned = with_neighbour_times(per_time, "session_uid", "reading_ts")
    held = F.coalesce(F.unix_seconds("next_ts") - F.unix_seconds("reading_ts"), F.lit(0))
    per_session = scanned.groupBy("session_uid", "site", "station_id").agg(
        (F.unix_seconds(F.max("reading_ts")) - F.unix_seconds(F.min("reading_ts"))).alias("plugged_s"),
        F.sum(F.when(F.col("current") > 0, held).otherwise(F.lit(0))).cast("bigint").alias("charging_s"),
    )
    return per_session.select(
        "session_uid",
        "site",
        "station_id",
        "plugged_s",
        "charging_s",
        (F.col("plugged_s") - F.col("charging_s")).alias("idle_s"),
        F.when(F.col("plugged_s") > 0, (F.col("plugged_s") - F.col("charging_s")) / F.col("plugged_s")).alias(
            "idle_share"
        ),
    )


def station_faults(typed_readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per station and UTC day with a fault: fault times, and the sessions they interrupted.

    The state is trimmed and upper-cased. A reading time is in FAULT if any of
    its readings is, else in CHARGING if any is. A fault interrupts its session
    if the session was charging at its latest earlier time without a fault; the
    session resumed if it charged at any time after the day's last such fault.
    """
    state = F.upper(F.trim("charging_state"))
    rank = F.when(state == "FAULT", 2).when(state == "CHARGING", 1).otherwise(0)
    per_time = (
        clustered_by_bucket(
            typed_readings.where(F.col("charging_state").isNotNull() & F.col("reading_ts").isNotNull()),
            "session_uid",
            "reading_ts",
            tasks,
        )
        .groupBy("session_uid", BUCKET, "site", "station_id", "reading_ts")
        .agg(F.max(rank).alias("rank"))
        # Time and state of the times without a fault, in one number that grows with time.
        .withColumn("calm", F.when(F.col("rank") < 2, F.unix_micros("reading_ts") * 2 + F.col("rank")))
    )
    scanned = with_prior_max(per_time, "session_uid", "reading_ts", "calm", "before")
    fault = F.col("rank") == 2
    was_charging = F.pmod("before", F.lit(2)) == 1
    days = scanned.groupBy("session_uid", "site", "station_id", F.to_date("reading_ts").alias("day")).agg(
        F.count_if(fault).alias("faults"),
        F.max(F.when(fault & was_charging, F.col("reading_ts"))).alias("interrupted_at"),
        F.max(F.when(F.col("rank") == 1, F.col("reading_ts"))).alias("charged_at"),
    )
    last_charge = F.max("charged_at").over(Window.partitionBy("session_uid"))
    interrupted = F.col("interrupted_at").isNotNull()
    return (
        days.withColumn("last_charge", last_charge)
        .where("faults > 0")
        .groupBy("site", "station_id", "day")
        .agg(
            F.sum("faults").alias("fault_readings"),
            F.count("*").alias("fault_sessions"),
            F.count_if(interrupted).alias("interrupted_sessions"),
            F.count_if(interrupted & (F.col("last_charge") < F.col("interrupted_at"))).alias("unresumed_sessions"),
        )
    )

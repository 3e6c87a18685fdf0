"""Station configuration: type-2 history, current state and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.functions import ntz_as_utc

STATION_KEY = ("site", "station_id")
ATTRIBUTES = ("max_pilot_a", "evse_model", "firmware", "is_active")

SCD2_COLUMNS = STATION_KEY + ATTRIBUTES + ("valid_from", "valid_to", "is_current")


def history(snapshots: DataFrame) -> DataFrame:
    """Type-2 dimension: one row per change of a station's configuration.

    Exports repeating the previous state are dropped (NULL equals NULL); the
    first export always starts the history. ``valid_to`` is the next kept
    export's time, NULL for the current row. The window per station holds one
    row per distinct export, a small number per station.
    """
    exports = snapshots.select(*STATION_KEY, *ATTRIBUTES, "updated_at").dropDuplicates(
        [*STATION_KEY, "updated_at"]
    )
    w = Window.partitionBy(*STATION_KEY).orderBy("updated_at")
    prev = F.lag(F.struct(*ATTRIBUTES)).over(w)
    changed = exports.withColumn("__prev", prev).where(
        F.col("__prev").isNull() | ~F.col("__prev").eqNullSafe(F.struct(*ATTRIBUTES))
    )
    return (
        changed.withColumn("valid_to", F.lead("updated_at").over(w))
        .select(
            *STATION_KEY,
            *ATTRIBUTES,
            F.col("updated_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def extend_history(closed: DataFrame, current_and_new: DataFrame) -> DataFrame:
    """Append-only refresh: keep closed rows as stored, rebuild from each station's open row on.

    ``closed`` are stored rows with a ``valid_to``; ``current_and_new`` are the
    stored open rows (as exports) plus new exports. Closed history is never
    rewritten.
    """
    return closed.unionByName(history(current_and_new))


def current(snapshots: DataFrame) -> DataFrame:
    """Each station's attributes from its latest export."""
    return (
        snapshots.groupBy(*STATION_KEY)
        .agg(F.max_by(F.struct(*ATTRIBUTES, "updated_at"), "updated_at").alias("r"))
        .select(*STATION_KEY, "r.*")
    )


def as_of(sessions: DataFrame, scd2: DataFrame) -> DataFrame:
    """Each session with the station configuration valid at its start (start read as UTC).

    A range join without pairing every session with every version:

    * closed versions are listed under each month their validity touches and
      meet sessions on (station, start month), so a session only sees the
      versions of its own month;
    * the open version (at most one per station) meets sessions on the
      station key alone.

    Both are left joins with the validity test in the join condition, so each
    session keeps exactly one row: validity intervals of a station do not
    overlap, and sessions without a valid version keep NULLs.
    """
    # The session date is the start's UTC date, so its month buckets the start.
    s = sessions.select(
        "session_uid",
        *STATION_KEY,
        "session_start_ts",
        ntz_as_utc("session_start_ts").alias("start"),
        F.trunc("session_dt", "month").alias("month"),
    )
    closed = scd2.where(F.col("valid_to").isNotNull()).select(
        *[F.col(c).alias(f"c_{c}") for c in (*STATION_KEY, *ATTRIBUTES, "valid_from", "valid_to")],
        F.explode(
            F.sequence(
                F.trunc(F.to_date("valid_from"), "month"),
                F.trunc(F.to_date("valid_to"), "month"),
                F.expr("interval 1 month"),
            )
        ).alias("c_month"),
    )
    open_rows = scd2.where(F.col("valid_to").isNull()).select(
        *[F.col(c).alias(f"o_{c}") for c in (*STATION_KEY, *ATTRIBUTES, "valid_from")]
    )
    with_closed = s.join(
        closed,
        (s["site"] == closed["c_site"])
        & (s["station_id"] == closed["c_station_id"])
        & (s["month"] == closed["c_month"])
        & (closed["c_valid_from"] <= s["start"])
        & (s["start"] < closed["c_valid_to"]),
        "left",
    )
    both = with_closed.join(
        open_rows,
        (with_closed["site"] == open_rows["o_site"])
        & (with_closed["station_id"] == open_rows["o_station_id"])
        & (open_rows["o_valid_from"] <= with_closed["start"]),
        "left",
    )
    in_closed = F.col("c_valid_from").isNotNull()

    def pick(c: str):
        return F.when(in_closed, F.col(f"c_{c}")).otherwise(F.col(f"o_{c}")).alias(c)

    return both.select(
        "session_uid", *STATION_KEY, "session_start_ts", *[pick(c) for c in ATTRIBUTES], pick("valid_from")
    )

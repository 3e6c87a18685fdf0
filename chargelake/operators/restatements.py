"""How the published energy of a site's day changed as late and re-sent files arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelake.functions import name_date, name_start_text, parse_measure, parse_reading_ts, path_site, rnd, session_uid
from chargelake.functions.numeric import EXACT_DECIMAL
from chargelake.operators.bronze import checked_station, meter_files


def energy_by_landing_day(meter_lines: DataFrame) -> DataFrame:
    """Per session and UTC day on which files of it landed, the largest counter in those files.

    Readings without a valid time and files without a landing time are skipped.
    """
    per_file = (
        meter_files(meter_lines)
        .where(parse_reading_ts("reading_ts_raw").isNotNull() & F.col("file_modified_at").isNotNull())
        .groupBy("file_path", F.to_date("file_modified_at").alias("landed"))
        .agg(F.max(parse_measure("energy_delivered_kwh")).alias("energy"))
    )
    path = F.col("file_path")
    site = path_site(path)
    return (
        per_file.select(
            session_uid(site, checked_station(path), name_start_text(path)).alias("session_uid"),
            site.alias("site"),
            name_date(path).alias("session_dt"),
            "landed",
            "energy",
        )
        .groupBy("session_uid", "site", "session_dt", "landed")
        .agg(F.max("energy").alias("energy"))
    )


def daily_energy_restatements(landed_energy: DataFrame) -> DataFrame:
    """Every published state of a site's day: sessions and energy, from when until when, and the change.

    The days are not built anew for each landing day. A session's counter only
    grows as files arrive, so each landing adds the difference it made to its
    session, and running sums of the differences are the states. Sums are
    decimal, as in the daily mart, so a state is equal to the mart of that time.
    """
    session = Window.partitionBy("session_uid", "site", "session_dt").orderBy("landed")
    states = landed_energy.select(
        "site",
        "session_dt",
        "landed",
        (F.row_number().over(session) == 1).cast("long").alias("sessions"),
        rnd(F.max("energy").over(session.rowsBetween(Window.unboundedPreceding, Window.currentRow)), 3).alias("now"),
        rnd(F.max("energy").over(session.rowsBetween(Window.unboundedPreceding, -1)), 3).alias("before"),
    )
    infinity = F.lit(float("inf"))

    def change(of) -> Column:
        return F.sum(F.coalesce(of(F.col("now")), F.lit(0)) - F.coalesce(of(F.col("before")), F.lit(0)))

    changes = {
        "sessions": F.sum("sessions"),
        "known": change(lambda x: x.isNotNull().cast("long")),
        "exact": change(lambda x: x.try_cast(EXACT_DECIMAL)),
        # Values without a decimal form make the mart fall back to a sum of doubles.
        "inexact": change(lambda x: (x.isNotNull() & x.try_cast(EXACT_DECIMAL).isNull()).cast("long")),
        "finite": change(lambda x: F.when(F.abs(x) < infinity, x)),
        "nans": change(lambda x: F.isnan(x).cast("long")),
        "highs": change(lambda x: (x == infinity).cast("long")),
        "lows": change(lambda x: (x == -infinity).cast("long")),
    }
    day = Window.partitionBy("site", "session_dt").orderBy("landed")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    highs, lows = F.col("highs") > 0, F.col("lows") > 0
    total = (
        F.when(F.col("known") == 0, F.lit(None))
        .when(F.col("inexact") == 0, F.col("exact").cast("double"))
        .when((F.col("nans") > 0) | (highs & lows), F.lit(float("nan")))
        .when(highs, infinity)
        .when(lows, -infinity)
        .otherwise(F.col("finite"))
    )
    same = (F.col("sessions") == F.lag("sessions").over(day)) & F.col("total_energy_kwh").eqNullSafe(
        F.lag("total_energy_kwh").over(day)
    )
    return (
        states.groupBy("site", "session_dt", "landed")
        .agg(*[c.alias(name) for name, c in changes.items()])
        .select("site", "session_dt", "landed", *[F.sum(name).over(so_far).alias(name) for name in changes])
        .withColumn("total_energy_kwh", rnd(total, 2))
        .withColumn("same", F.coalesce(same, F.lit(False)))
        .where(~F.col("same"))
        .select(
            "site",
            "session_dt",
            F.col("landed").alias("known_from"),
            F.lead("landed").over(day).alias("known_to"),
            "sessions",
            "total_energy_kwh",
            (F.col("total_energy_kwh") - F.lag("total_energy_kwh").over(day)).alias("change_kwh"),
        )
    )

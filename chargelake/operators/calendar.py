"""Date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_dimension(
    sessions: DataFrame, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """One row per day from ``first`` to ``last`` (default: the sessions' date range).

    The range comes from one global aggregate of two values; the calendar it
    spans has one row per day, so generating it is small however large the
    sessions are.
    """
    bounds = sessions.agg(F.min("session_dt").alias("lo"), F.max("session_dt").alias("hi"))
    lo = F.lit(first) if first is not None else F.col("lo")
    hi = F.lit(last) if last is not None else F.col("hi")
    days = bounds.select(
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        ((F.dayofweek(d) + 5) % 7 + 1).alias("day_of_week"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start"),
    )

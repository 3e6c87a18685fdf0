"""How many different drivers charged at a site in any span of months.

Distinct counts of months don't add up, as a driver may come in several. So
each site and month keeps a sketch of its drivers (HyperLogLog, a few kilobytes
at most). Sketches can be merged over any months and sites without double
counting, and new sessions only change those of their months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's buckets: a standard error of 0.8 %.
PRECISION = 14

SUMMARY_SCHEMA = "site string, month date, drivers binary"


def monthly_drivers(session_meta: DataFrame) -> DataFrame:
    """A sketch of the drivers of each site and month (UTC, of the connection time); repeats change nothing.

    Sessions without a registered driver are left out.
    """
    known = session_meta.where(F.col("user_id").isNotNull())
    month = F.trunc(F.to_date("connection_time"), "month")
    return known.groupBy("site", month.alias("month")).agg(F.hll_sketch_agg("user_id", PRECISION).alias("drivers"))


def merged_drivers(summaries: DataFrame) -> DataFrame:
    """One sketch per site and month from summaries of several runs."""
    return summaries.groupBy("site", "month").agg(F.hll_union_agg("drivers").alias("drivers"))


def _count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).alias("drivers")


def drivers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Drivers of each site from the month ``first`` to the month ``last``, both included."""
    chosen = summaries.where(F.col("month").between(F.lit(first), F.lit(last)))
    return chosen.groupBy("site").agg(_count(F.hll_union_agg("drivers")))


def drivers_of_all_periods(summaries: DataFrame) -> DataFrame:
    """Drivers of each site for every two months that have any, from the first to the last of them.

    A site has one row per pair of months, however many sessions. The sketches of
    a period grow month by month from those of the period before.
    """
    firsts = summaries.select("site", F.col("month").alias("first_month"))
    periods = firsts.join(summaries, "site").where("first_month <= month")
    so_far = Window.partitionBy("site", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = periods.withColumn("drivers", F.hll_union_agg("drivers").over(so_far))
    return merged.select("site", "first_month", F.col("month").alias("last_month"), _count(F.col("drivers")))

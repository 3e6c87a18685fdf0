"""Driver counts of any period against exact counts, and summaries that grow month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chargelake.operators.driver_counts import drivers_between
from chargelake.plans import jobs, queries
from chargelake.plans.snapshots import SnapshotTable
from chargelake.plans.storage import Lake


def near(told: int, exact: int) -> bool:
    return abs(told - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_every_period_is_near_the_exact_count(spark, sf_small):
    seen = {}
    for r in spark.read.parquet(f"{sf_small}/session_meta.parquet").where("user_id is not null").collect():
        seen.setdefault(r.site, {}).setdefault(r.connection_time.date().replace(day=1), set()).add(r.user_id)
    expected = {
        (site, first, last): len(set().union(*(users for month, users in months.items() if first <= month <= last)))
        for site, months in seen.items() for first in months for last in months if first <= last
    }
    got = {(r.site, r.first_month, r.last_month): r.drivers for r in queries.active_drivers_any_period(spark, sf_small).collect()}
    assert got.keys() == expected.keys()
    assert all(near(got[k], n) for k, n in expected.items())


def test_new_sessions_change_their_months_alone(spark, scratch_dir):
    # Sessions made up for the test: in each of three months 3,000 drivers, half of them also in the next.
    def sessions(month, first):
        start = F.lit(dt.datetime(2021, month, 5))
        return spark.range(first, first + 3000).select(F.lit("a").alias("site"), start.alias("connection_time"), F.col("id").cast("string").alias("user_id"))

    lake, january, february = Lake(scratch_dir), sessions(1, 0), sessions(2, 1500)
    table = SnapshotTable(spark, lake.table("monthly_drivers"))
    jobs.add_driver_months(spark, january, lake)
    before = table.folders()
    jobs.add_driver_months(spark, february.unionByName(sessions(3, 3000)), lake)
    assert set(table.dated_parts(before[0])) <= set(table.folders())
    summaries = jobs.add_driver_months(spark, february.unionByName(february), lake)
    for last, exact in ((1, 3000), (2, 4500), (3, 6000)):
        row = drivers_between(summaries, dt.date(2021, 1, 1), dt.date(2021, last, 1)).first()
        assert near(row.drivers, exact)
    assert summaries.count() == 3

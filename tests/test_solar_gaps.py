"""Filled solar series: removed readings of a system that repeats its day come back, and values between two days."""

from __future__ import annotations

import datetime as dt

from chargelake.operators.solar import filled_readings

SCHEMA = "system_id long, ts timestamp, ac_power_kw double"


def test_removed_readings_come_back(spark):
    # A solar system made up for the test: the same 24 hours, five days long.
    start = dt.datetime(2021, 6, 1)
    full = {start + dt.timedelta(minutes=15 * i): float(i % 96 % 50) for i in range(5 * 96)}
    gone = {t for i, t in enumerate(full) if i < 479 and (i % 7 == 3 or 150 < i < 260)}
    rows = [(1, t, kw) for t, kw in full.items() if t not in gone] + [(1, t, float("nan")) for t in gone] + [(1, start, 0.0)]
    got = {r.interval_start: r for r in filled_readings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {t: r.ac_power_kw for t, r in got.items()} == full
    assert {t for t, r in got.items() if r.is_filled} == gone


def test_values_between_days_and_at_the_ends(spark):
    noon, quarter = dt.datetime(2021, 6, 1, 12), dt.timedelta(minutes=15)
    day = dt.timedelta(days=1)
    rows = [(1, noon, 1.0), (1, noon + 3 * day, 7.0), (1, noon + 4 * day - quarter, -0.5), (2, noon, None), (3, noon + quarter / 3, 2.0)]
    got = {(r.system_id, r.interval_start): (r.ac_power_kw, r.is_filled) for r in filled_readings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 4 * 96 + 1 and (2, noon) not in got
    assert [got[1, noon + i * day] for i in range(4)] == [(1.0, False), (3.0, True), (5.0, True), (7.0, False)]
    assert got[1, noon + day - quarter] == (-0.5, True) and got[1, noon + quarter] == (None, True)
    assert got[3, noon] == (2.0, False)

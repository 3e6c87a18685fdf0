"""Restated site-days and the counter check on small made-up meter lines."""

from __future__ import annotations

import datetime as dt

import pytest

from chargelake.operators import gold, restatements, silver
from chargelake.operators.bronze import to_bronze
from tests.meter_rows import SCHEMA, line

FIRST, SECOND = "alpha/s-1-2021-05-01T10-00-00-000001.csv.gz", "alpha/s-2-2021-05-01T11-00-00-000001.csv.gz"
TEN, ELEVEN = "2021-05-01T10:00:00+00:00", "2021-05-01T11:00:00+00:00"


def states(spark, *rows):
    landed = restatements.energy_by_landing_day(spark.createDataFrame(rows, SCHEMA))
    return [tuple(r)[2:] for r in restatements.daily_energy_restatements(landed).orderBy("known_from").collect()]


def test_only_changes_make_a_new_state(spark):
    day = [dt.date(2021, 5, d) for d in range(10)[1:]]
    got = states(
        spark,
        line(FIRST, 1, TEN, "n/a"),
        line(FIRST, 2, TEN, "2.0"),
        line(FIRST, 3, TEN, "1.5"),  # a re-sent copy with less energy changes nothing
        line(SECOND, 4, ELEVEN, "0.0"),
        line(SECOND, 5, "no time", "9.0"),
        line(SECOND, 6, ELEVEN, "0.25"),
    )
    assert got == [
        (day[0], day[1], 1, None, None),
        (day[1], day[3], 1, 2.0, None),
        (day[3], day[5], 2, 2.0, 0.0),
        (day[5], None, 2, 2.25, 0.25),
    ]


@pytest.mark.parametrize("values", [("1", "NaN", "5"), ("-Infinity", "3", "Infinity"), ("1e30", "2", "NaN"), ("Infinity", "-Infinity", "1")])
def test_last_state_equals_the_daily_mart_for_odd_numbers(spark, values):
    rows = [line(FIRST, 1, TEN, values[0]), line(SECOND, 2, TEN, values[1]), line(FIRST, 3, ELEVEN, values[2])]
    mart = gold.daily_site_energy(gold.session_summary(silver.sessions(silver.readings(to_bronze(spark.createDataFrame(rows, SCHEMA))))))
    want, last = mart.first(), states(spark, *rows)[-1]
    assert last[2] == want.sessions
    assert last[3] == pytest.approx(want.total_energy_kwh, nan_ok=True)

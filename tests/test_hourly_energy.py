"""Hourly energy and measure parsing on rows worked by hand (made up for the tests)."""

import datetime as dt

from chargelake.functions import parse_measure, parse_reading_ts
from chargelake.operators.sequences import session_hourly_energy


def test_hourly_energy_with_reset_tie_and_hour_boundary(spark):
    def at(hour, minute):
        return dt.datetime(2021, 5, 1, hour, minute)

    rows = [
        (at(9, 59), 2.0),  # rises 2 from 0
        (at(10, 0), 3.0),  # the next hour: 1
        (at(10, 30), 0.0),  # the counter restarts
        (at(10, 30), 4.5),  # at the same time, the larger value counts: 1.5
        (at(11, 15), 4.0),  # below the largest so far: nothing
        (at(13, 0), 6.0),  # 1.5
        (at(13, 5), float("nan")),
        (at(13, 6), None),
    ]
    readings = spark.createDataFrame([("u", "s", t, e) for t, e in rows], "session_uid string, site string, reading_ts timestamp, energy_delivered_kwh double")
    got = {r.hour.hour: r.kwh for r in session_hourly_energy(readings).collect()}
    assert got == {9: 2.0, 10: 2.5, 13: 1.5}


def test_measures_are_plain_numbers_and_times_have_an_offset(spark):
    texts = spark.createDataFrame([("1.5f",), ("16d",), (" 2.5 ",), ("1e3",), ("n/a",), (None,)], "t string")
    assert [r[0] for r in texts.select(parse_measure("t")).collect()] == [None, None, 2.5, 1000.0, None, None]
    times = spark.createDataFrame([("2021-05-01T10:00:00Z",), ("2021-05-01T10:00:00+00:00",)], "t string")
    assert [r[0] for r in times.select(parse_reading_ts("t").isNull()).collect()] == [True, False]

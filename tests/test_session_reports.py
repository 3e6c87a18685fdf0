"""Hand-worked cases of reports over a session's readings (all lines and prices are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from chargelake.operators import bronze, energy_cost, sequences, silver
from tests.meter_rows import SCHEMA, line

FILE = "alpha/s-1-2021-05-01T10-00-00-000001.csv.gz"


def typed(spark, lines):
    return silver.readings(bronze.to_bronze(spark.createDataFrame(lines, SCHEMA)))


def test_least_cost_fills_the_cheaper_half_hour_first(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    readings = typed(
        spark,
        [
            line(FILE, 1, "2021-05-01T10:00:00+00:00", "0.0", "4.0"),
            line(FILE, 1, "2021-05-01T10:30:00+00:00", "2.0", "4.0"),
            line(FILE, 1, "2021-05-01T11:30:00+00:00", "3.0", "NaN"),
        ],
    )
    sites = spark.createDataFrame([("alpha", "north")], "site string, price_node string")
    prices = spark.createDataFrame(
        [("north", dt.datetime(2021, 5, 1, 10), 100.0), ("north", dt.datetime(2021, 5, 1, 11), 50.0)],
        "node string, hour timestamp, price_per_mwh double",
    )
    hours = energy_cost.plugged_hours(readings)
    row = energy_cost.session_least_cost(hours, sites, prices).first()
    # Really 2 kWh at 100 and 1 at 50; at 4 kW the half hour at 50 could have taken 2.
    assert (row["kwh"], row["cost"], row["least_cost"]) == pytest.approx((3.0, 0.25, 0.2))


def test_faults_interrupt_only_charging_sessions(spark):
    lines = [
        line(FILE, 1, "2021-05-01T10:00:00+00:00", state="CHARGING"),
        line(FILE, 1, "2021-05-01T10:01:00+00:00", state=" fault"),
        line(FILE, 1, "2021-05-01T10:01:00+00:00", state="CHARGING"),
        line(FILE, 1, "2021-05-01T11:02:00+00:00", state="FAULT"),
        line(FILE, 1, "2021-05-01T11:03:00+00:00", state="CHARGING"),
        line(FILE, 1, "2021-05-02T00:00:00+00:00", state="FAULT"),
        line(FILE, 1, "2021-05-02T00:01:00+00:00", state="IDLE"),
        line(FILE, 1, "2021-05-02T00:02:00+00:00", state="FAULT"),
        line("alpha/s-1-2021-05-02T09-00-00-5.csv.gz", 2, "2021-05-02T09:00:00+00:00", state="FAULT"),
    ]
    rows = {r["day"].day: tuple(r)[3:] for r in sequences.station_faults(typed(spark, lines)).collect()}
    assert rows == {1: (2, 1, 1, 0), 2: (3, 2, 1, 1)}

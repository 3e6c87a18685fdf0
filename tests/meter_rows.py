"""Small meter-log tables built in the tests (made-up lines)."""

from __future__ import annotations

import datetime as dt

SCHEMA = (
    "file_path string, file_modified_at timestamp, reading_ts_raw string, charging_current_a string, "
    "actual_pilot_a string, voltage_v string, charging_state string, energy_delivered_kwh string, power_kw string"
)


def line(path, landed_day, ts, energy="1.0", power="2.0", current="10.0", pilot="16.0", state="CHARGING"):
    landed = dt.datetime(2021, 5, landed_day, 12, 0)
    return (path, landed, ts, current, pilot, "208.0", state, energy, power)


def small_meter_log(spark):
    rows = [
        line("alpha/s-1-2021-05-01T10-00-00-000001.csv.gz", 1, "2021-05-01T10:00:00+00:00", "0.0"),
        line("alpha/s-1-2021-05-01T10-00-00-000001.csv.gz", 1, "2021-05-01T10:30:00+00:00", "2.0"),
        line("alpha/s-1-2021-05-01T10-00-00-000001.csv.gz", 1, "2021-05-01T10:30:00+00:00", "2.0"),
        line("alpha/deep/er/s-2-2021-05-02T23-00-00-5.csv.gz", 3, "2021-05-02T16:30:00-07:00", "n/a", None),
        line("beta/s-1-2021-05-01T08-00-00-000000.csv.gz", 2, "2021-05-01T08:00:00+00:00", "NaN"),
        line("beta/resend/s-1-2021-05-01T08-00-00-000000.csv.gz", 9, "2021-05-01T08:00:00+00:00", "NaN"),
        line("gamma/s-9-2021-05-04T00-00-00-000000.csv.gz", 4, "2021-05-04T00:00:00+00:00"),
    ]
    return spark.createDataFrame(rows, SCHEMA)

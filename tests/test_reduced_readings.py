"""Reports that need few of a log's readings derive session keys for those alone, and read the log once."""

from __future__ import annotations

import pytest

from chargelake.operators import bronze, sequences, silver
from chargelake.plans import queries as q
from chargelake.sources.tables import table_path
from tests.meter_rows import SCHEMA, line, small_meter_log


def log_with_falls(spark):
    # Lines made up for the test: the counter falls, and a re-sent copy of the file has an hour of its own.
    name = "s-7-2021-05-03T09-00-00-000000.csv.gz"
    more = [
        line(f"alpha/{name}", 3, "2021-05-03T09:10:00+00:00", "1.5"),
        line(f"alpha/{name}", 3, "2021-05-03T09:50:00+00:00", "4.0"),
        line(f"alpha/{name}", 3, "2021-05-03T10:05:00+00:00", "3.0"),
        line(f"alpha/{name}", 3, "2021-05-03T10:15:00+00:00", "NaN"),
        line(f"alpha/{name}", 3, None, "9.0"),
        line(f"alpha/resend/{name}", 5, "2021-05-03T11:05:00+00:00", "6.0"),
    ]
    return small_meter_log(spark).union(spark.createDataFrame(more, SCHEMA))


@pytest.mark.parametrize(
    ("reduced", "report"), [(silver.hour_tops, sequences.session_hourly_energy)]
)
def test_reduced_readings_give_the_same_report(spark, reduced, report):
    log = log_with_falls(spark)
    got, want = report(reduced(log)), report(silver.readings(bronze.to_bronze(log)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    per_line = plan[plan.rindex("Aggregate [file_path") :].split("\n", 1)[1]
    assert "concat_ws" not in per_line  # the session key


def test_counter_check_reads_the_log_once(spark, scratch_dir):
    log_with_falls(spark).write.parquet(table_path(scratch_dir, "meter_log"))
    falls = q.counter_decrease_check(spark, scratch_dir)
    assert [tuple(r) for r in falls.collect()] == [("alpha:s-7:2021-05-03T09:00:00.000000", 1, 1.0)]
    assert "ReusedExchange" in falls._jdf.queryExecution().executedPlan().toString()

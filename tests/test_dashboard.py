"""Dashboard files: equal to their reports, complete in the manifest, and untouched by a failed run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chargelake.plans import dashboard, queries
from chargelake.plans.storage import Lake


def test_published_files_equal_the_reports(spark, sf_tiny, scratch_dir, monkeypatch):
    monkeypatch.setattr(queries, "_lake", lambda *_: Lake(scratch_dir))
    told = {r.dataset: r for r in queries.dashboard_publish(spark, sf_tiny).collect()}
    board = dashboard.Dashboard(spark, Lake(scratch_dir))
    assert len(told) == 7
    for name, report in told.items():
        want, stored = getattr(queries, name)(spark, sf_tiny), board.read(name)
        assert stored.dtypes == want.dtypes and (report.rows, report.columns) == (want.count(), len(want.columns))
        # Sums of doubles may differ in the last digits between two runs.
        rounded = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in want.dtypes]
        assert sorted(map(str, stored.select(rounded).collect())) == sorted(map(str, want.select(rounded).collect()))
        assert (report.control_kwh is None) == (name in ("duration_histogram", "user_cohorts"))
    for entry in board.manifest().collect():
        assert entry.files and all(os.path.exists(board.path(file)) for file in entry.files)


def test_a_failed_run_leaves_the_published_data(spark, scratch_dir):
    lake = Lake(scratch_dir)
    board = dashboard.Dashboard(spark, lake)
    with pytest.raises(FileNotFoundError):
        board.read("daily_extract")
    energy = spark.createDataFrame([(1.5,), (None,), (float("nan"),)], "total_energy_kwh double")
    nothing = spark.createDataFrame([], "ev_kwh double, site string")
    first = {"daily_extract": energy, "solar_offset_hourly": nothing, "user_cohorts": nothing}
    told = {tuple(r) for r in dashboard.publish(spark, first, lake).collect()}
    assert told == {("daily_extract", 3, 1, 1.5), ("solar_offset_hourly", 0, 2, 0.0), ("user_cohorts", 0, 2, None)}
    before = sorted(board.manifest().collect())
    failing = spark.range(1).select(F.raise_error(F.lit("no source")).cast("double").alias("ev_kwh"))
    with pytest.raises(Exception, match="no source"):
        dashboard.publish(spark, {"daily_extract": energy.limit(1), "solar_offset_hourly": failing}, lake).collect()
    assert sorted(board.manifest().collect()) == before and board.read("daily_extract").count() == 3
    assert board.read("solar_offset_hourly").columns == ["ev_kwh", "site"]
    assert {tuple(r) for r in dashboard.publish(spark, first, lake).collect()} == told

"""Increments carried through all layers, and JSON exports (made-up lines and records)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chargelake.operators.quality import QualityError
from chargelake.plans import jobs, refresh
from chargelake.plans.storage import Lake
from tests.meter_rows import SCHEMA, line, small_meter_log


def daily_rows(spark, lake):
    return sorted(map(str, refresh.RefreshedLayers(spark, lake).read("daily").collect()))


def test_increments_equal_a_full_build_also_after_a_stop(spark, scratch_dir, monkeypatch):
    log = small_meter_log(spark)
    whole, steps = Lake(f"{scratch_dir}/whole"), Lake(f"{scratch_dir}/steps")
    refresh.refresh_new_files(spark, log, whole)
    refresh.refresh_new_files(spark, log.where(F.col("file_modified_at") < "2021-05-03"), steps)
    before = daily_rows(spark, steps)
    with monkeypatch.context() as m:
        m.setattr(refresh, "test_sessions_source", lambda sessions: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_new_files(spark, log, steps)
    assert daily_rows(spark, steps) == before
    touched = refresh.refresh_new_files(spark, log, steps)
    assert {tuple(r) for r in touched.collect()} == {
        ("alpha", dt.date(2021, 5, 2)), ("beta", dt.date(2021, 5, 1)), ("gamma", dt.date(2021, 5, 4))
    }
    assert daily_rows(spark, steps) == daily_rows(spark, whole)
    assert refresh.RefreshedLayers(spark, steps).read("bronze").count() == log.count()
    stored = refresh.RefreshedLayers(spark, steps).table.folders()
    assert refresh.refresh_new_files(spark, log, steps).isEmpty()
    assert refresh.RefreshedLayers(spark, steps).table.folders() == stored


def test_bad_time_leaves_all_layers_as_they_were(spark, scratch_dir):
    lake = Lake(scratch_dir)
    refresh.refresh_new_files(spark, small_meter_log(spark), lake)
    before = daily_rows(spark, lake)
    bad = spark.createDataFrame([line("beta/s-1-2021-05-01T09-00-00-1.csv.gz", 10, "noon")], SCHEMA)
    with pytest.raises(QualityError):
        refresh.refresh_new_files(spark, bad, lake)
    assert daily_rows(spark, lake) == before


def test_exports_that_are_not_one_object_are_set_aside(spark, scratch_dir):
    item = '{"id": "a", "sessionId": "007:s:1", "connectionTime": "Tue, 03 Jan 2023 16:24:42 GMT", "kWhDelivered": 2, "userInputs": []}'
    good = '{"items": [%s, %s], "meta": {"site": "007"}}' % (item, item.replace('"a"', '"\\u00e9", "parkingSpace": [1]'))
    texts = {
        "good": good, "empty": "", "none": '{"meta": {"site": "007"}, "items": []}', "cut": good[:-3], "twice": good + good,
        "list": f"[{good}]", "behind": good + " x", "comma": good + "," + good, "null": "null", "bare": "{}",
        "quotes": good.replace('"', "'"),
    }
    now = dt.datetime(2023, 1, 4)
    exports = spark.createDataFrame([(k, now, v) for k, v in texts.items()], "file_path string, modified_at timestamp, content string")
    lake = Lake(scratch_dir)
    for _ in range(2):
        rows = jobs.land_session_exports(spark, exports, lake).orderBy("api_session_id").collect()
        aside = {r["file_path"] for r in jobs.unreadable_exports(spark, lake).collect()}
    assert [(r["file_path"], r["api_session_id"], r["site"], r["kwh_delivered"], r["user_inputs"]) for r in rows] == [
        ("good", "a", "007", 2.0, []), ("good", "é", "007", 2.0, [])
    ]
    assert rows[0]["updated_at"] is None and rows[0]["connection_time"] is not None
    assert aside == {"empty", "cut", "twice", "list", "behind", "comma", "null", "quotes"}


def test_exports_landed_in_portions_all_stay(spark, scratch_dir):
    # Export files made up for the test; one has an empty site, one is replaced later.
    def file(path, day, *ids, site="007"):
        items = ", ".join('{"id": "%s"}' % i for i in ids)
        return path, dt.datetime(2023, 1, day), '{"meta": {"site": "%s"}, "items": [%s]}' % (site, items)

    a, b, odd, again = file("a", 1, "x", "x"), file("b", 2, "y"), file("c", 2, "z", site=""), file("a", 3, "w")
    lake, schema = Lake(scratch_dir), "file_path string, modified_at timestamp, content string"
    for landed in ([a], [b, odd], [a, b, odd], [a, b, odd, again], []):
        rows = jobs.land_session_exports(spark, spark.createDataFrame(landed, schema), lake)
    assert sorted((r.file_path, r.site, r.api_session_id) for r in rows.collect()) == [
        ("a", "007", "w"), ("a", "007", "x"), ("a", "007", "x"), ("b", "007", "y"), ("c", "", "z")
    ]

"""Write jobs: gates, idempotent re-runs, partition scope, samples, compaction, increments."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chargelake.operators.quality import QualityError
from chargelake.plans import jobs
from chargelake.plans.snapshots import SnapshotTable
from chargelake.plans.storage import Lake, read_bronze
from tests.meter_rows import SCHEMA, line, small_meter_log


@pytest.fixture
def lake(scratch_dir):
    return Lake(scratch_dir)


def site_counts(spark, path):
    return {r.site: r.rows for r in jobs.site_row_counts(spark, path).collect()}


def test_ingest_site_is_idempotent_and_keeps_other_sites(spark, lake):
    meter = small_meter_log(spark)
    assert jobs.ingest_site(spark, meter, lake.bronze, "alpha") == 4
    assert jobs.ingest_site(spark, meter, lake.bronze, "beta") == 2
    assert jobs.ingest_site(spark, meter, lake.bronze, "beta") == 2
    assert site_counts(spark, lake.bronze) == {"alpha": 4, "beta": 2}


def test_ingest_missing_site_fails_naming_it(spark, lake):
    with pytest.raises(FileNotFoundError, match="delta"):
        jobs.ingest_site(spark, small_meter_log(spark), lake.bronze, "delta")


def test_sample_sizes(spark, lake):
    meter = small_meter_log(spark)
    assert jobs.ingest_site(spark, meter, lake.bronze, "alpha", sample=3) == 3
    full = {tuple(r) for r in read_bronze(spark, lake.bronze).collect()}
    other = Lake(lake.root + "-full")
    jobs.ingest_site(spark, meter, other.bronze, "alpha")
    assert full <= {tuple(r) for r in read_bronze(spark, other.bronze).collect()}
    zero = Lake(lake.root + "-zero")
    assert jobs.ingest_site(spark, meter, zero.bronze, "alpha", sample=0) == 0


def test_all_sites_law_and_rerun(spark, lake):
    meter = small_meter_log(spark)
    jobs.ingest_all_sites(spark, meter, lake.bronze)
    jobs.ingest_all_sites(spark, meter, lake.bronze)
    assert site_counts(spark, lake.bronze) == {"alpha": 4, "beta": 2, "gamma": 1}


def test_bad_name_fails_the_whole_run(spark, lake):
    meter = small_meter_log(spark).unionByName(
        spark.createDataFrame([line("beta/oops.csv.gz", 5, "2021-05-01T08:00:00+00:00")], SCHEMA)
    )
    with pytest.raises(Exception, match="oops.csv.gz"):
        jobs.ingest_all_sites(spark, meter, lake.bronze)


def test_silver_gate_fails_with_count_and_keeps_silver(spark, lake):
    meter = small_meter_log(spark)
    jobs.ingest_all_sites(spark, meter, lake.bronze)
    counts = {r.table_name: r.rows for r in jobs.build_silver(spark, lake).collect()}
    assert counts == {"charging_meter_readings": 7, "charging_sessions": 4}  # the re-sent beta file feeds the same session
    bad = meter.unionByName(
        spark.createDataFrame(
            [line("gamma/s-9-2021-05-04T00-00-00-000000.csv.gz", 4, None),
             line("gamma/s-9-2021-05-04T00-00-00-000000.csv.gz", 4, "2021-05-04 01:00")],
            SCHEMA,
        )
    )
    jobs.ingest_all_sites(spark, bad, lake.bronze)
    with pytest.raises(QualityError, match="2 readings"):
        jobs.build_silver(spark, lake)
    assert jobs.read_silver(spark, lake, "readings").count() == 7


def test_sessions_sum_to_readings(spark, lake):
    jobs.ingest_all_sites(spark, small_meter_log(spark), lake.bronze)
    jobs.build_silver(spark, lake)
    total = jobs.read_silver(spark, lake, "sessions").agg(F.sum("n_readings")).first()[0]
    assert total == jobs.read_silver(spark, lake, "readings").count()


def test_backfill_replaces_its_dates_in_the_silver_that_gold_reads(spark, lake):
    meter = small_meter_log(spark)
    jobs.ingest_all_sites(spark, meter, lake.bronze)
    jobs.build_silver(spark, lake)
    day = dt.date(2021, 5, 1)
    more = spark.createDataFrame([line("gamma/s-8-2021-05-01T00-00-00-000000.csv.gz", 4, "2021-05-01T01:00:00+00:00")], SCHEMA)
    jobs.ingest_all_sites(spark, meter.unionByName(more), lake.bronze)
    for first, last in ((day, day), (day, day), (dt.date(2030, 1, 1), None)):
        part = jobs.backfill_silver(spark, lake, first, last)
    assert part.count() == 0
    partly = {layer: sorted(map(str, jobs.read_silver(spark, lake, layer).collect())) for layer in ("readings", "sessions")}
    jobs.build_silver(spark, lake)
    for layer, rows in partly.items():
        assert rows == sorted(map(str, jobs.read_silver(spark, lake, layer).collect()))
    assert len(partly["readings"]) == 8


def test_compaction_keeps_rows_and_bounds_files(spark, lake):
    jobs.ingest_all_sites(spark, small_meter_log(spark), lake.bronze)
    before = sorted(tuple(r) for r in read_bronze(spark, lake.bronze).collect())
    out = jobs.compact_bronze(spark, lake, 1).collect()
    assert all(r.files == 1 for r in out)
    assert sorted(tuple(r) for r in read_bronze(spark, lake.bronze).collect()) == before


def test_compaction_writes_each_partition_once_and_swaps_it_in(spark, lake):
    jobs.ingest_all_sites(spark, small_meter_log(spark), lake.bronze)
    landed = [f.name for f in Path(lake.bronze).rglob("*.parquet")]
    jobs.compact_bronze(spark, lake)
    compacted = [f.name for f in Path(lake.bronze).rglob("*.parquet")]
    everything = [f.name for f in Path(lake.root).rglob("*.parquet")]
    assert sorted(everything) == sorted([*landed, *compacted])


def test_tables_of_many_files_have_no_checksum_files(spark, lake):
    jobs.ingest_all_sites(spark, small_meter_log(spark), lake.bronze)
    jobs.build_silver(spark, lake)
    for folder in (lake.bronze, f"{lake.table('silver')}/data"):
        assert list(Path(folder).rglob("*.parquet")) and not list(Path(folder).rglob("*.parquet.crc"))


def test_a_busy_day_of_a_site_lands_in_one_file(spark, lake):
    times = [f"2021-05-01T{h:02}:{m:02}:00+00:00" for h in range(24) for m in range(60)]
    lines = [line(f"alpha/s-{s}-2021-05-01T00-00-00-000001.csv.gz", 1, ts) for s in range(9) for ts in times]
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4096")
    try:
        jobs.ingest_all_sites(spark, spark.createDataFrame(lines, SCHEMA).repartition(8), lake.bronze)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert [r.files for r in jobs.partition_files(spark, lake.bronze).collect()] == [1]


def test_increments_add_up_and_never_repeat_a_file(spark, lake):
    meter = small_meter_log(spark)
    t1 = dt.datetime(2021, 5, 1, 12, 0)
    first = jobs.ingest_increment(spark, meter.where(F.col("file_modified_at") <= dt.datetime(2021, 5, 3, 12)), lake, t1)
    assert first.files == 2
    second = jobs.ingest_increment(spark, meter, lake, first.high_mark)
    again = jobs.ingest_increment(spark, meter, lake, first.high_mark)
    assert again.files == 0
    everything = {tuple(r) for r in first.rows.collect()} | {tuple(r) for r in second.rows.collect()}
    expected = jobs.bronze_ops.to_bronze(meter.where(F.col("file_modified_at") > t1))
    assert sorted(first.rows.collect() + second.rows.collect()) == sorted(expected.collect())
    assert len(everything) <= expected.count()


def test_increment_after_a_stop_loses_and_repeats_nothing(spark, lake, monkeypatch):
    meter = small_meter_log(spark)
    done = jobs.ingest_increment(spark, meter.where(F.col("file_path").startswith("alpha/")), lake)

    def stop(self, folders):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(SnapshotTable, "commit", stop)
        with pytest.raises(RuntimeError):
            jobs.ingest_increment(spark, meter, lake)
    assert jobs.read_incremental_bronze(spark, lake).count() == done.rows.count() == 4
    jobs.ingest_increment(spark, meter, lake)
    stored = jobs.read_incremental_bronze(spark, lake)
    assert {r.site: r["count"] for r in stored.groupBy("site").count().collect()} == {"alpha": 4, "beta": 2, "gamma": 1}


META = "session_uid string, api_session_id string, site string, station_id string, connection_time timestamp, disconnect_time timestamp, done_charging_time timestamp, kwh_delivered double, user_id string, updated_at timestamp, user_inputs array<struct<kwh_requested double, miles_requested int, wh_per_mile int, minutes_available int, requested_departure timestamp, payment_required boolean, modified_at timestamp>>"


def test_merging_new_records_alone_keeps_the_stored_sessions(spark, lake):
    # Session records made up for the test.
    def record(uid, kwh, day):
        at = dt.datetime(2021, 1, day)
        return (uid, uid, "007", "s", at, None, None, kwh, None, at, None)

    first = spark.createDataFrame([record("a", 1.0, 1), record("b", 2.0, 2)], META)
    later = spark.createDataFrame([record("b", 5.0, 9), record("c", 3.0, 9)], META)
    jobs.merge_session_records(spark, first, lake)
    merged = jobs.merge_session_records(spark, later, lake)
    assert {r.session_uid: r.kwh_delivered for r in merged.collect()} == {"a": 1.0, "b": 5.0, "c": 3.0}
    for records in (first, first.unionByName(later), later.unionByName(later)):
        landed = jobs.land_session_records(spark, records, lake)
    assert sorted((r.site, r.session_uid, r.kwh_delivered) for r in landed.collect()) == [
        ("007", "a", 1.0), ("007", "b", 2.0), ("007", "b", 5.0), ("007", "c", 3.0)
    ]


def test_gold_build_stops_on_repeated_keys(spark, lake):
    jobs.ingest_all_sites(spark, small_meter_log(spark), lake.bronze)
    jobs.build_silver(spark, lake)
    jobs.publish_silver(spark, lake, namespace="raw_test")
    counts = {r.mart_name: r.rows for r in jobs.build_gold(spark, lake, "ci", source_namespace="raw_test").collect()}
    assert counts == {"mart_session_summary": 4, "mart_daily_site_energy": 4}
    sessions = spark.table("raw_test.charging_sessions")
    sessions.unionByName(sessions.limit(1)).write.mode("overwrite").saveAsTable("raw_test.charging_sessions_dup")
    spark.table("raw_test.charging_sessions_dup").write.mode("overwrite").saveAsTable("raw_test.charging_sessions")
    with pytest.raises(jobs.SourceTestFailed) as failure:
        jobs.build_gold(spark, lake, "ci", source_namespace="raw_test")
    assert failure.value.violations.count() == 1
    assert spark.table("ci.mart_session_summary").count() == 4


def test_publish_fails_naming_a_missing_input(spark, lake):
    with pytest.raises(Exception, match="charging_meter_readings"):
        jobs.publish_silver(spark, lake, namespace="raw_missing")


def test_station_history_extends_without_rewriting(spark, lake):
    # Station exports made up for the test: a repeated state, a repeated row, a change.
    rows = [
        ("s", "a", 32.0, "M1", None, True, dt.datetime(2021, 1, 1)),
        ("s", "a", 32.0, "M1", None, True, dt.datetime(2021, 2, 1)),
        ("s", "a", 40.0, "M1", "1.2", True, dt.datetime(2021, 3, 1)),
        ("s", "a", 40.0, "M1", "1.2", True, dt.datetime(2021, 3, 1)),
        ("s", "b", 16.0, "M2", "2.0", False, dt.datetime(2021, 1, 5)),
    ]
    later = [("s", "a", 40.0, "M1", "1.2", False, dt.datetime(2021, 6, 1))]
    schema = "site string, station_id string, max_pilot_a double, evse_model string, firmware string, is_active boolean, updated_at timestamp"
    first = jobs.store_station_history(spark, spark.createDataFrame(rows, schema), lake).collect()
    assert len(first) == 3
    grown = jobs.store_station_history(spark, spark.createDataFrame(rows + later, schema), lake)
    full = jobs.stations_ops.history(spark.createDataFrame(rows + later, schema))
    assert sorted(tuple(r) for r in grown.collect()) == sorted(tuple(r) for r in full.collect())
    closed = {tuple(r) for r in first if r.valid_to is not None}
    assert closed <= {tuple(r) for r in grown.collect()}


def test_station_history_keeps_closed_files(spark, lake):
    # Station exports made up for the test.
    schema = "site string, station_id string, max_pilot_a double, evse_model string, firmware string, is_active boolean, updated_at timestamp"
    first = [
        ("s", "a", 32.0, "M1", None, True, dt.datetime(2021, 1, 1)),
        ("s", "a", 40.0, "M1", None, True, dt.datetime(2021, 2, 1)),
    ]
    jobs.store_station_history(spark, spark.createDataFrame(first, schema), lake)
    table = SnapshotTable(spark, lake.table("station_scd2"))

    def closed_files():
        return {f for f in table.folders() if f.startswith("closed")}

    before = closed_files()
    later = first + [("s", "a", 48.0, "M1", None, True, dt.datetime(2021, 3, 1))]
    jobs.store_station_history(spark, spark.createDataFrame(later, schema), lake)
    jobs.store_station_history(spark, spark.createDataFrame(later, schema), lake)
    assert before and before <= closed_files()
    rows = jobs.store_station_history(spark, spark.createDataFrame(later, schema), lake).collect()
    assert sorted((r.max_pilot_a, r.is_current) for r in rows) == [(32.0, False), (40.0, False), (48.0, True)]


def test_station_history_takes_late_exports_of_other_stations(spark, lake):
    # Station exports made up for the test: station b's arrive later, though they are older.
    schema = "site string, station_id string, max_pilot_a double, evse_model string, firmware string, is_active boolean, updated_at timestamp"

    def exports(station, *days):
        return [("s", station, float(d), "M1", None, True, dt.datetime(2021, 1, d)) for d in days]

    jobs.store_station_history(spark, spark.createDataFrame(exports("a", 1, 9), schema), lake)
    rows = jobs.store_station_history(spark, spark.createDataFrame(exports("b", 2, 9), schema), lake).collect()
    assert sorted((r.station_id, r.max_pilot_a) for r in rows) == [("a", 1.0), ("a", 9.0), ("b", 2.0), ("b", 9.0)]

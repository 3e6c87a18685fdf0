"""Operators checked against brute-force versions, tolerances and plan properties."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chargelake.operators import approx, sequences
from chargelake.plans import jobs, layers, queries
from chargelake.plans.storage import Lake
from chargelake.sources.tables import Tables


def ts(h, m=0, s=0, day=1):
    return dt.datetime(2021, 5, day, h, m, s)


def test_two_level_neighbours_match_a_plain_window(spark):
    # Times made up for the test, around hour boundaries.
    times = [("a", ts(9, 59, 59)), ("a", ts(10, 0, 0)), ("a", ts(10, 30)), ("a", ts(13, 5)), ("b", ts(0, 0, 1, day=2)), ("c", ts(23, 59, 59))]
    df = spark.createDataFrame(times, "k string, t timestamp")
    got = sorted(tuple(r) for r in sequences.with_neighbour_times(df, "k", "t").select("k", "t", "prev_ts", "next_ts").collect())
    w = Window.partitionBy("k").orderBy("t")
    want = sorted(tuple(r) for r in df.select("k", "t", F.lag("t").over(w), F.lead("t").over(w)).collect())
    assert got == want


def test_two_level_prior_max_matches_brute_force(spark):
    # Values made up for the test: ties at one time, falls, several hours.
    rows = [("a", ts(9, 10), 5.0), ("a", ts(9, 50), 3.0), ("a", ts(10, 0), 4.0), ("a", ts(10, 0), 7.0), ("a", ts(12, 0), 6.0), ("b", ts(1), 1.0)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = sorted((r.k, r.t, r.v, r.prior_max) for r in sequences.with_prior_max(df, "k", "t", "v").collect())
    want = []
    for k, t, v in rows:
        earlier = [x for kk, tt, x in rows if kk == k and tt < t]
        want.append((k, t, v, max(earlier) if earlier else None))
    assert got == sorted(want)


def _readings(spark, spans):
    rows = []
    for uid, site, station, start, end in spans:
        rows.append((uid, site, station, start, 1.0, 10.0, 16.0))
        rows.append((uid, site, station, end, 2.0, 10.0, 16.0))
    return spark.createDataFrame(
        rows,
        "session_uid string, site string, station_id string, reading_ts timestamp, energy_delivered_kwh double, charging_current_a double, power_kw double",
    )


# Session spans made up for the test: across midnight, nested, zero-length, multi-day.
SPANS = [
    ("u1", "s", "x", ts(22), ts(2, day=2)),
    ("u2", "s", "x", ts(23), ts(23, 30)),
    ("u3", "s", "y", ts(23, 30), ts(23, 30)),
    ("u4", "s", "y", ts(0, 0, 0, day=2), ts(1, day=2)),
    ("u5", "s", "y", ts(5, day=3), ts(6, day=5)),
]


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_power_quantiles_within_rank_tolerance(spark, sf_small):
    t = Tables(spark, sf_small)
    readings = layers.silver_readings(t)
    got = approx.power_quantiles_by_station(readings).collect()
    kept = readings.where("power_kw > 0 and not isnan(power_kw)").groupBy("site", "station_id").agg(F.collect_list("power_kw").alias("v"))
    values = {(r.site, r.station_id): r.v for r in kept.collect()}
    assert len(got) == len(values)
    for r in got:
        v = values[(r.site, r.station_id)]
        assert r.readings == len(v)
        for q, x in ((0.5, r.p50_kw), (0.9, r.p90_kw), (0.99, r.p99_kw)):
            assert _rank_ok(v, q, x), (r.site, r.station_id, q)


def test_distinct_users_within_tolerance(spark, sf_small):
    t = Tables(spark, sf_small)
    got = {(r.site, r.month): r.users for r in queries.approx_distinct_users_by_site_month(spark, sf_small).collect()}
    exact = (
        t.session_meta.where("user_id is not null")
        .groupBy("site", F.trunc(F.to_date("connection_time"), "month").alias("month"))
        .agg(F.count_distinct("user_id").alias("n"))
    )
    for r in exact.collect():
        n = got[(r.site, r.month)]
        assert abs(n - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def test_daily_mart_does_not_depend_on_partitioning(spark, sf_small):
    a = sorted(tuple(r) for r in queries.daily_site_energy(spark, sf_small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b = sorted(tuple(r) for r in queries.daily_site_energy(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_site_count_prunes_partitions(spark, sf_tiny, scratch_dir):
    lake = Lake(scratch_dir)
    jobs.ingest_all_sites(spark, Tables(spark, sf_tiny).meter_log, lake.bronze)
    plan = _plan(jobs.site_row_counts(spark, lake.bronze, ["harborview_hub"]))
    assert "PartitionFilters: [isnotnull(site" in plan and "harborview_hub" in plan


def test_site_filter_reaches_the_parquet_reader(spark, sf_tiny):
    plan = _plan(layers.bronze_rows(Tables(spark, sf_tiny), "harborview_hub"))
    assert "StringStartsWith(file_path,harborview_hub/)" in plan


def test_sessions_prune_columns_and_hash_aggregate(spark, sf_tiny):
    plan = _plan(layers.silver_sessions(Tables(spark, sf_tiny)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "voltage_v" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_layers_as_sql_views(spark, sf_tiny):
    names = layers.register_views(spark, sf_tiny)
    assert "mart_daily_site_energy" in names
    by_sql = spark.sql("select site, session_dt, sessions from mart_daily_site_energy")
    by_df = queries.daily_site_energy(spark, sf_tiny).select("site", "session_dt", "sessions")
    assert sorted(by_sql.collect()) == sorted(by_df.collect())


def test_integrity_check_reads_each_table_once(spark, sf_tiny):
    plan = queries.referential_integrity(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    for table in ("meter_log", "session_meta", "charging_sites", "station_snapshots", "pv_readings", "pv_systems"):
        assert len(re.findall(rf"FileScan parquet .*{table}\.parquet", plan)) == 1

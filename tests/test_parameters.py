"""Reports with parameters, checked with chosen values."""

from __future__ import annotations

import datetime as dt

from chargelake.operators import quality
from chargelake.plans import queries


def test_freshness_statuses(spark):
    # Latest times made up for the test: 10 h, 30 h and 50 h before as_of, and an empty source.
    as_of = dt.datetime(2022, 1, 3, 12, 0)
    def src(hours_ago):
        rows = [] if hours_ago is None else [(as_of - dt.timedelta(hours=hours_ago),)]
        return spark.createDataFrame(rows, "t timestamp"), "t"
    out = quality.source_freshness(
        {"fresh": src(10), "stale": src(30), "old": src(50), "empty": src(None)}, as_of
    ).collect()
    got = {r.table_name: (r.status, r.age_hours) for r in out}
    assert got["fresh"] == ("pass", 10.0)
    assert got["stale"] == ("warn", 30.0)
    assert got["old"] == ("error", 50.0)
    assert got["empty"] == ("error", None)


def test_filtered_series_respects_sites_and_dates(spark, sf_small):
    daily = queries.daily_site_energy(spark, sf_small).collect()
    sites = sorted({r.site for r in daily})[:2]
    dates = sorted(r.session_dt for r in daily)
    first, last = dates[len(dates) // 4], dates[3 * len(dates) // 4]
    got = queries.filtered_daily_series(spark, sf_small, sites, first, last).collect()
    want = sorted(
        (r.session_dt, r.site) for r in daily if r.site in sites and first <= r.session_dt <= last
    )
    assert [(r.session_dt, r.site) for r in got] == want


def test_histogram_width_and_top_k(spark, sf_small):
    wide = queries.duration_histogram(spark, sf_small, width_min=60.0).collect()
    assert all(r.bucket_start_min % 60.0 == 0 for r in wide)
    top = queries.top_sessions_by_energy(spark, sf_small, k=2).collect()
    per_site = {}
    for r in top:
        per_site.setdefault(r.site, []).append(r)
    for rows in per_site.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 2
        assert rows[0].energy_kwh >= rows[-1].energy_kwh

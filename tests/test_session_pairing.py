"""Pairs of metered sessions and API records against taking them one by one (all sessions are made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from chargelake.operators import session_pairing
from chargelake.plans import queries

START = dt.datetime(2021, 5, 1)
SPAN = "site string, starts timestamp, ends timestamp, kwh double"


def one_by_one(metered, recorded):
    pairs = []
    for uid, site, a, b, kwh in metered:
        for record, record_site, c, d, record_kwh in recorded:
            shared = (min(b, d) - max(a, c)).total_seconds()
            if site != record_site or site is None or shared < 0:
                continue
            score = (shared + 1) / ((max(b, d) - min(a, c)).total_seconds() + 1)
            if (kwh or 0) > 0 and (record_kwh or 0) > 0:
                score *= min(kwh, record_kwh) / max(kwh, record_kwh)
            pairs.append((-score, uid, record, site))
    taken, used = {}, set()
    for minus, uid, record, site in sorted(pairs):
        if (0, uid) not in used and (1, record) not in used:
            used |= {(0, uid), (1, record)}
            taken[uid] = (record, site, -minus, uid == record)
    return taken


def test_pairs_are_those_taken_one_by_one(spark):
    rng = random.Random(3)

    def span():
        start = START + dt.timedelta(minutes=30 * rng.randrange(200), microseconds=rng.choice([0, 0, 250_000]))
        hours = rng.choice([0, 0.5, 1, 2, 9, 30])
        kwh = rng.choice([None, float("nan"), -1.0, 0.0, 4.0, 5.0, 8.0])
        return rng.choice(["a", "b", None]), start, start + dt.timedelta(hours=hours), kwh

    metered = [(f"k{i:02}", *span()) for i in range(90)]
    # Records that never end stay within the time the site was metered.
    recorded = [(f"k{i:02}", *span()) for i in range(80)] + [("open", "a", START, dt.datetime(9999, 1, 1), 5.0)]
    pairs = session_pairing.overlapping_pairs(
        spark.createDataFrame(metered, f"session_uid string, {SPAN}"), spark.createDataFrame(recorded, f"record_uid string, {SPAN}")
    )
    rows = session_pairing.best_pairs(pairs).collect()
    got = {r.session_uid: tuple(r)[1:] for r in rows}
    want = one_by_one(metered, recorded)
    assert len(rows) == len(got) > 30 and set(got) == set(want)
    for uid, (record, site, score, same_key) in want.items():
        assert got[uid] == (record, site, pytest.approx(score), same_key)


def test_damaged_keys_are_found_again(spark, sf_small):
    """Records whose keys are replaced pair with the same sessions as before."""
    t = queries._tables(spark, sf_small)
    metered = session_pairing.materialize(session_pairing.metered_spans(queries.layers.silver_readings(t)))
    recorded = session_pairing.recorded_spans(queries.session_meta.latest_versions(t.session_meta))
    damaged = recorded.selectExpr("concat('x-', record_uid) record_uid", "site", "starts", "ends", "kwh")
    pairs = session_pairing.best_pairs(session_pairing.overlapping_pairs(metered, damaged)).collect()
    known = {r.record_uid for r in recorded.collect()} & {r.session_uid for r in metered.collect()}
    found = [r for r in pairs if r.record_uid == f"x-{r.session_uid}"]
    assert not any(r.same_key for r in pairs) and len(found) >= 0.9 * len(known) > 0

"""Site charging schedules against every possible schedule of small cases (all sessions and prices are made up)."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from chargelake.operators import charging_plan
from chargelake.plans import jobs, queries
from chargelake.plans.storage import Lake

START = dt.datetime(2021, 5, 1)
HOURS = "session_uid string, site string, hour timestamp, kwh double, most_kwh double"


def hour(h):
    return START + dt.timedelta(hours=h)


def hour_cost(load, price, solar):
    return min((load - used) * price for used in range(min(load, solar) + 1))


def cheapest(places, capacity, prices, solar):
    """Least cost over all schedules in whole kWh, which hold an optimal one if all amounts are whole."""
    sessions = {}
    for uid, h, kwh, most in places:
        sessions.setdefault(uid, []).append((h, kwh, most))
    loads = {tuple([0] * len(prices))}
    for own in sessions.values():
        ways = [w for w in itertools.product(*(range(most + 1) for _, _, most in own)) if sum(w) == sum(k for _, k, _ in own)]
        added = set()
        for load, way in itertools.product(loads, ways):
            new = list(load)
            for (h, _, _), kwh in zip(own, way):
                new[h] += kwh
            added.add(tuple(new))
        loads = added
    real = [sum(k for _, at, k, _ in places if at == h) for h in range(len(prices))]
    allowed = [load for load in loads if all(x <= max(capacity, r) for x, r in zip(load, real))]
    return min(sum(map(hour_cost, load, prices, solar)) for load in allowed)


def random_site(rng):
    n_hours = rng.randint(2, 7)
    places = []
    for s in range(rng.randint(1, 5)):
        first = rng.randrange(n_hours)
        for h in range(first, min(n_hours, first + rng.randint(1, 3))):
            kwh = rng.randint(0, 2)
            places.append((f"s{s}", h, kwh, kwh + rng.randint(0, 2)))
    prices = [rng.choice([-20, 0, 10, 30, 50, 50, 90]) for _ in range(n_hours)]
    return places, rng.randint(1, 6), prices, [rng.choice([0, 0, 1, 3, 20]) for _ in range(n_hours)]


def test_schedules_cost_as_little_as_the_best_of_all(spark, scratch_dir):
    rng = random.Random(5)
    cases = {f"site{i}": random_site(rng) for i in range(150)}
    hours = [(f"{site}:{uid}", site, hour(h), float(k), float(m)) for site, (p, *_) in cases.items() for uid, h, k, m in p]
    sites = [(site, site, float(c)) for site, (_, c, _, _) in cases.items()]
    prices = [(site, hour(h), float(x)) for site, (_, _, p, _) in cases.items() for h, x in enumerate(p)]
    solar = [(site, hour(h), float(x)) for site, (_, _, _, s) in cases.items() for h, x in enumerate(s) if x]
    contended = charging_plan.contended_hours(
        spark.createDataFrame(hours, HOURS),
        spark.createDataFrame(sites, "site string, price_node string, service_capacity_kw double"),
        spark.createDataFrame(prices, "node string, hour timestamp, price_per_mwh double"),
        spark.createDataFrame(solar, "site string, hour timestamp, solar_kwh double"),
    )
    schedule = jobs.plan_site_charging(spark, contended, Lake(scratch_dir))
    got = {r.site: r for r in charging_plan.schedule_costs(schedule).collect()}
    drawing = {site for site, (p, *_) in cases.items() if any(k for _, _, k, _ in p)}
    assert set(got) == drawing
    for site in drawing:
        places, capacity, p, s = cases[site]
        used = {uid for uid, _, k, _ in places if k}
        want = cheapest([x for x in places if x[0] in used], capacity, p, s)
        assert got[site].least_cost * 1000 == pytest.approx(want, abs=1e-6), cases[site]
        assert got[site].sessions == len(used) and got[site].least_cost <= got[site].cost

    limits = {(uid, at): m for uid, _, at, _, m in hours}
    energy, planned, loads = {}, {}, {}
    for r in schedule.collect():
        total = r.solar_kwh + r.grid_kwh
        assert -1e-9 <= r.solar_kwh and -1e-9 <= r.grid_kwh and total <= limits[r.session_uid, r.hour] + 1e-9
        energy[r.session_uid] = energy.get(r.session_uid, 0) + r.drawn_kwh
        planned[r.session_uid] = planned.get(r.session_uid, 0) + total
        load = loads.setdefault((r.site, r.hour), [0.0, 0.0, 0.0, r.site_solar_kwh])
        load[0] += total
        load[1] += r.drawn_kwh
        load[2] += r.solar_kwh
    assert planned == pytest.approx(energy)
    for (site, _), (total, real, from_solar, available) in loads.items():
        assert total <= max(cases[site][1], real) + 1e-6 and from_solar <= available + 1e-6


def test_without_solar_and_with_room_sites_cost_the_sum_of_their_sessions(spark, sf_small, scratch_dir):
    t = queries._tables(spark, sf_small)
    plugged = queries.energy_cost.plugged_hours(queries.layers.silver_readings(t))
    roomy = t.charging_sites.selectExpr("site", "price_node", "1e9D service_capacity_kw")
    no_solar = spark.createDataFrame([], "site string, hour timestamp, solar_kwh double")
    hours = charging_plan.contended_hours(plugged, roomy, queries._rt_prices(t), no_solar)
    got = charging_plan.schedule_costs(jobs.plan_site_charging(spark, hours, Lake(scratch_dir))).collect()
    alone = queries.session_least_cost(spark, sf_small).groupBy("site").agg({"least_cost": "sum", "cost": "sum", "*": "count"})
    want = {r["site"]: (r["count(1)"], r["sum(cost)"], r["sum(least_cost)"]) for r in alone.collect()}
    assert {r.site for r in got} == set(want)
    for r in got:
        assert (r.sessions, r.cost, r.least_cost) == pytest.approx(want[r.site], abs=1e-6)

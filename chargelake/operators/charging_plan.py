"""The cheapest way a site could have charged its sessions, sharing its capacity and solar power.

Sessions compete only in contended hours, in which they could together draw
more than the site's capacity, or more than its solar power while the grid
costs money. Spark cuts each site's history wherever no session spans two
contended hours, so a task plans one such stretch, not a whole site.

Within a stretch, hours are filled from the cheapest kWh to the dearest, each as
far as the sessions allow. Energy placed earlier may move to another session,
but never leaves its hour, and that makes the greedy order optimal: the hourly
loads that sessions can reach form a polymatroid.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelake.functions import is_finite_number

SCHEDULE_SCHEMA = (
    "site string, session_uid string, hour timestamp, price_per_mwh double, site_solar_kwh double,"
    " drawn_kwh double, solar_kwh double, grid_kwh double"
)

# Amounts of energy below this many kWh count as none.
NO_KWH = 1e-9


def fill_hours(
    sessions: Sequence[int], hours: Sequence[int], most: Sequence[float], need: Sequence[float], tiers: Iterable[tuple[float, int, float]]
) -> list[float]:
    """Energy of each place, a session in an hour, at the lowest total cost.

    Place ``i`` lets session ``sessions[i]`` draw up to ``most[i]`` in
    ``hours[i]``. ``need`` is each session's energy; ``tiers`` are (cost of a
    kWh, hour, kWh available at that cost).
    """
    of_hour, of_session = defaultdict(list), defaultdict(list)
    for i, (s, h) in enumerate(zip(sessions, hours)):
        of_hour[h].append(i)
        of_session[s].append(i)
    left, drawn = list(need), [0.0] * len(most)
    full_hours, full_sessions = set(), set()

    def way_into(target: int) -> tuple[list[tuple[int, int | None]], set, set]:
        """Places that gain energy, each with the place its session gives up; or all that was searched."""
        gives, gains, queue = {target: None}, {}, deque([target])
        while queue:
            hour = queue.popleft()
            for i in of_hour[hour]:
                s = sessions[i]
                if s in gains or s in full_sessions or most[i] - drawn[i] <= NO_KWH:
                    continue
                gains[s] = i
                if left[s] > NO_KWH:
                    way, given = [(i, None)], gives[hour]
                    while given is not None:
                        i = gains[sessions[given]]
                        way.append((i, given))
                        given = gives[hours[i]]
                    return way, set(), set()
                for j in of_session[s]:
                    if drawn[j] > NO_KWH and hours[j] not in gives and hours[j] not in full_hours:
                        gives[hours[j]] = j
                        queue.append(hours[j])
        return [], set(gives), set(gains)

    for _, hour, room in sorted(tiers):
        while room > NO_KWH and hour not in full_hours:
            way, searched_hours, searched_sessions = way_into(hour)
            if not way:
                # Nothing found from here can ever take more, so no later search needs to enter it.
                full_hours |= searched_hours
                full_sessions |= searched_sessions
                break
            source = sessions[way[0][0]]
            amount = min(room, left[source], *(most[i] - drawn[i] for i, _ in way), *(drawn[j] for _, j in way if j is not None))
            for i, j in way:
                drawn[i] += amount
                if j is not None:
                    drawn[j] -= amount
            left[source] -= amount
            room -= amount
    return drawn


def _plan_stretch(rows: pd.DataFrame) -> pd.DataFrame:
    """The schedule of one stretch of a site's history."""
    session, uids = pd.factorize(rows["session_uid"])
    hour, _ = pd.factorize(rows["hour"])
    rows = rows.assign(s=session, h=hour)
    tiers = []
    for h in rows.drop_duplicates("h").itertuples():
        free = min(h.site_solar_kwh, h.capacity_kwh) if h.price_per_mwh > 0 else 0.0
        tiers += [(0.0, h.h, free), (h.price_per_mwh, h.h, h.capacity_kwh - free)]
    need = rows.groupby("s")["drawn_kwh"].sum().reindex(range(len(uids))).tolist()
    rows["planned"] = fill_hours(session.tolist(), hour.tolist(), rows["most_kwh"].tolist(), need, tiers)
    load = rows.groupby("h")["planned"].transform("sum")
    # Solar power is shared in proportion; where the grid pays for use, it stays unused.
    share = (rows["site_solar_kwh"] / load.where(load > 0)).clip(upper=1.0).fillna(0.0).where(rows["price_per_mwh"] > 0, 0.0)
    rows["solar_kwh"] = rows["planned"] * share
    rows["grid_kwh"] = rows["planned"] - rows["solar_kwh"]
    return rows[["site", "session_uid", "hour", "price_per_mwh", "site_solar_kwh", "drawn_kwh", "solar_kwh", "grid_kwh"]]


def contended_hours(hours: DataFrame, charging_sites: DataFrame, rt_prices: DataFrame, site_solar: DataFrame) -> DataFrame:
    """Priced hours of the sessions that drew energy in them, with the site's capacity and solar power.

    ``hours`` comes from ``plugged_hours``. A site may draw its service capacity
    or, if that is more or the capacity is unknown, what it really drew.
    """
    capacity = F.when(is_finite_number("service_capacity_kw"), F.col("service_capacity_kw"))
    sites = charging_sites.select("site", F.col("price_node").alias("node"), capacity.alias("service_kwh"))
    session, site_hour = Window.partitionBy("session_uid"), Window.partitionBy("site", "hour")
    solar = F.greatest(F.coalesce("solar_kwh", F.lit(0.0)), F.lit(0.0))
    could_draw = F.sum("most_kwh").over(site_hour)
    contended = (F.count("*").over(site_hour) > 1) & (
        (could_draw > F.col("capacity_kwh"))
        | ((F.col("price_per_mwh") > 0) & (F.col("site_solar_kwh") > 0) & (F.col("site_solar_kwh") < could_draw))
    )
    return (
        hours.join(sites, "site")
        .join(rt_prices, ["node", "hour"])
        .withColumn("session_kwh", F.sum("kwh").over(session))
        .where("session_kwh > 0")
        .join(site_solar, ["site", "hour"], "left")
        .withColumn("site_solar_kwh", solar)
        .withColumn("capacity_kwh", F.greatest("service_kwh", F.sum("kwh").over(site_hour)))
        .withColumn("contended", contended)
        .select(
            "site", "session_uid", "hour", "price_per_mwh", "site_solar_kwh", "capacity_kwh",
            F.col("kwh").alias("drawn_kwh"), "most_kwh", "contended",
        )
    )


def _stretches(hours: DataFrame) -> DataFrame:
    """Per session the stretch it is planned in: ``shared`` ones hold all that compete, the others a day's sessions."""
    def in_contest(edge) -> Column:
        return edge(F.when(F.col("contended"), F.col("hour")))

    spans = hours.groupBy("site", "session_uid").agg(
        F.min("hour").alias("first"), in_contest(F.min).alias("hour"), in_contest(F.max).alias("until")
    )
    # Sessions that span each hour's start, from one row per site and hour.
    edges = spans.where("hour is not null").select(
        "site", F.explode(F.array(F.struct("hour", F.lit(1).alias("n")), F.struct(F.col("until").alias("hour"), F.lit(-1).alias("n")))).alias("e")
    )
    site = Window.partitionBy("site").orderBy("hour")
    spanning = F.coalesce(F.sum("n").over(site.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (
        edges.groupBy("site", "e.hour").agg(F.sum("e.n").alias("n"))
        .withColumn("start", F.when(spanning == 0, F.col("hour")))
        .select("site", "hour", F.last("start", ignorenulls=True).over(site).alias("stretch"))
    )
    return spans.join(starts, ["site", "hour"], "left").select(
        "session_uid",
        F.col("stretch").isNotNull().alias("shared"),
        F.coalesce("stretch", F.date_trunc("day", "first")).alias("stretch"),
    )


def least_cost_schedule(hours: DataFrame) -> DataFrame:
    """kWh per session and hour, from solar and from the grid, at each site's lowest total cost.

    ``hours`` comes from ``contended_hours`` and is read twice, so store it first.
    """
    return (
        hours.join(_stretches(hours), "session_uid")
        .groupBy("site", "shared", "stretch")
        .applyInPandas(_plan_stretch, SCHEDULE_SCHEMA)
    )


def schedule_costs(schedule: DataFrame) -> DataFrame:
    """Per site: sessions, energy, what it cost when really drawn (solar first), and the schedule's cost."""
    price = F.col("price_per_mwh") / F.lit(1000.0)
    sessions = schedule.groupBy("site").agg(F.count_distinct("session_uid").alias("sessions"))
    hours = schedule.groupBy("site", "hour").agg(
        F.max("price_per_mwh").alias("price_per_mwh"),
        F.max("site_solar_kwh").alias("solar"),
        F.sum("drawn_kwh").alias("kwh"),
        F.sum("grid_kwh").alias("grid"),
    )
    costs = hours.groupBy("site").agg(
        F.sum("kwh").alias("kwh"),
        F.sum(F.greatest(F.col("kwh") - F.col("solar"), F.lit(0.0)) * price).alias("cost"),
        F.sum(F.col("grid") * price).alias("least"),
    )
    # Equal costs may differ in the last digit, as they are added up in another order.
    return sessions.join(costs, "site").select("site", "sessions", "kwh", "cost", F.least("least", "cost").alias("least_cost"))

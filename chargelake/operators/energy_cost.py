"""What charging cost at wholesale prices, and what solar could have covered or saved.

Hourly session energy is priced at the site's grid node. Sites and hourly
prices are small, keyed tables; session-hours are the large side and are
never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.functions import is_finite_number


def priced_session_hours(hourly_energy: DataFrame, charging_sites: DataFrame, rt_prices: DataFrame) -> DataFrame:
    """Session-hours with their site's price for that hour (NULL when unpriced)."""
    nodes = charging_sites.select("site", F.col("price_node").alias("node"))
    return hourly_energy.join(nodes, "site", "left").join(rt_prices, ["node", "hour"], "left")


def _cost_aggregates() -> list:
    priced = F.col("price_per_mwh").isNotNull()
    return [
        F.sum("kwh").alias("kwh"),
        F.sum(F.when(priced, F.col("kwh")).otherwise(F.lit(0.0))).alias("priced_kwh"),
        F.sum(F.when(priced, F.col("kwh") * F.col("price_per_mwh") / F.lit(1000.0))).alias("cost"),
    ]


def session_energy_cost(hourly_energy: DataFrame, charging_sites: DataFrame, rt_prices: DataFrame) -> DataFrame:
    """Per session: energy, the part that could be priced, its cost and mean price."""
    return (
        priced_session_hours(hourly_energy, charging_sites, rt_prices)
        .groupBy("session_uid", "site")
        .agg(*_cost_aggregates())
        .withColumn(
            "avg_price_per_mwh",
            F.when(F.col("priced_kwh") != 0, F.col("cost") * F.lit(1000.0) / F.col("priced_kwh")),
        )
    )


def site_daily_cost(hourly_energy: DataFrame, charging_sites: DataFrame, rt_prices: DataFrame) -> DataFrame:
    """Per site and UTC day of the hour: energy, priced energy, cost, sessions."""
    return (
        priced_session_hours(hourly_energy, charging_sites, rt_prices)
        .groupBy("site", F.to_date("hour").alias("day"))
        .agg(*_cost_aggregates(), F.count_distinct("session_uid").alias("sessions"))
    )


def solar_offset_hourly(hourly_energy: DataFrame, site_solar: DataFrame) -> DataFrame:
    """Per site and hour: EV demand, solar production and the part solar could cover."""
    ev = hourly_energy.groupBy("site", "hour").agg(F.sum("kwh").alias("ev_kwh"))
    both = ev.join(site_solar, ["site", "hour"], "full_outer")
    ev_kwh = F.coalesce("ev_kwh", F.lit(0.0))
    solar_kwh = F.coalesce("solar_kwh", F.lit(0.0))
    return both.select(
        "site",
        "hour",
        ev_kwh.alias("ev_kwh"),
        solar_kwh.alias("solar_kwh"),
        F.least(ev_kwh, solar_kwh).alias("offset_kwh"),
    )


def solar_peak_savings(offset: DataFrame, charging_sites: DataFrame, rt_prices: DataFrame) -> DataFrame:
    """Per site and day: cost at actual hours versus all of it at the day's solar peak hour."""
    nodes = charging_sites.select("site", F.col("price_node").alias("node"))
    hours = offset.join(nodes, "site", "left").join(rt_prices, ["node", "hour"], "left")
    has_solar = F.col("solar_kwh") > 0
    days = hours.groupBy("site", "node", F.to_date("hour").alias("day")).agg(
        F.sum("ev_kwh").alias("ev_kwh"),
        F.sum(
            F.when(F.col("price_per_mwh").isNotNull(), F.col("ev_kwh") * F.col("price_per_mwh") / F.lit(1000.0))
        ).alias("cost"),
        # Hour with the most solar, earliest among equals; NULL without solar.
        F.max_by(
            F.when(has_solar, F.col("hour")),
            F.when(has_solar, F.struct(F.col("solar_kwh"), -F.unix_micros("hour"))),
        ).alias("peak_hour"),
    )
    peak_price = rt_prices.select("node", F.col("hour").alias("peak_hour"), F.col("price_per_mwh").alias("peak_price"))
    shifted = F.col("ev_kwh") * F.col("peak_price") / F.lit(1000.0)
    return (
        days.where(F.col("ev_kwh") > 0)
        .join(peak_price, ["node", "peak_hour"], "left")
        .select(
            "site",
            "day",
            "ev_kwh",
            "cost",
            "peak_hour",
            shifted.alias("shifted_cost"),
            (F.col("cost") - shifted).alias("savings"),
        )
    )


def plugged_hours(typed_readings: DataFrame) -> DataFrame:
    """Every clock hour each session was plugged in: energy drawn and the most it could have drawn.

    A session is plugged in from its first to its last reading. An hour's limit
    (``most_kwh``) is the session's peak power over the plugged part of the
    hour, or what the hour really took if that is more. Readings are reduced to
    hours in one pass; the hours of a session then travel as one row.
    """
    hour = F.date_trunc("hour", "reading_ts")
    hours = (
        typed_readings.where(F.col("reading_ts").isNotNull())
        .groupBy("session_uid", "site", hour.alias("hour"))
        .agg(
            F.max(F.when(is_finite_number("energy_delivered_kwh"), F.col("energy_delivered_kwh"))).alias("top"),
            F.max(F.when(is_finite_number("power_kw"), F.col("power_kw"))).alias("power"),
            F.min("reading_ts").alias("first"),
            F.max("reading_ts").alias("last"),
        )
    )
    earlier = Window.partitionBy("session_uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("top").over(earlier), F.lit(0.0))
    sessions = (
        hours.withColumn("kwh", F.greatest(F.col("top") - before, F.lit(0.0)))
        .groupBy("session_uid", "site")
        .agg(
            F.coalesce(F.max("power"), F.lit(0.0)).alias("peak_kw"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.map_from_entries(F.collect_list(F.struct("hour", "kwh"))).alias("drawn"),
        )
    )
    touched = F.sequence(F.date_trunc("hour", "first"), F.date_trunc("hour", "last"), F.expr("interval 1 hour"))
    start = F.unix_micros("hour")
    plugged = F.least(F.unix_micros("last"), start + F.lit(3_600_000_000)) - F.greatest(F.unix_micros("first"), start)
    kwh = F.coalesce(F.try_element_at("drawn", F.col("hour")), F.lit(0.0))
    return (
        sessions.withColumn("hour", F.explode(touched))
        .withColumn("kwh", kwh)
        .withColumn("most_kwh", F.greatest("kwh", F.col("peak_kw") * plugged / F.lit(3.6e9)))
        .select("session_uid", "site", "hour", "kwh", "most_kwh")
    )


def session_least_cost(hours: DataFrame, charging_sites: DataFrame, rt_prices: DataFrame) -> DataFrame:
    """Per session: the cost of its energy, and the least it could have cost while plugged in.

    ``hours`` comes from ``plugged_hours``; hours without a price are left out.
    The least cost fills the cheapest hours first, each up to its limit.
    """
    nodes = charging_sites.select("site", F.col("price_node").alias("node"))
    priced = hours.join(nodes, "site").join(rt_prices, ["node", "hour"])
    session = Window.partitionBy("session_uid")
    cheaper = session.orderBy("price_per_mwh", "hour").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("most_kwh").over(cheaper), F.lit(0.0))
    placed = F.greatest(F.least(left, F.col("most_kwh")), F.lit(0.0))
    price = F.col("price_per_mwh") / F.lit(1000.0)
    return (
        priced.withColumn("total", F.sum("kwh").over(session))
        .withColumn("placed", placed)
        .groupBy("session_uid", "site")
        .agg(
            F.sum("kwh").alias("kwh"),
            F.sum(F.col("kwh") * price).alias("cost"),
            F.sum(F.col("placed") * price).alias("least"),
        )
        .where("kwh > 0")
        # Equal costs may differ in the last digit, as they are added up in another order.
        .select("session_uid", "site", "kwh", "cost", F.least("least", "cost").alias("least_cost"))
    )

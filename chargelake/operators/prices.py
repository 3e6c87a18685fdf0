"""Wholesale grid prices: hourly means and daily spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions import exact_mean

# Market of the real-time prices used to cost charging.
REAL_TIME_MARKET = "RTM"


def distinct_prices(grid_prices: DataFrame) -> DataFrame:
    """One row per (node, market, interval): repeated deliveries are identical copies."""
    return grid_prices.dropDuplicates(["node", "market", "interval_start"])


def hourly_prices(grid_prices: DataFrame) -> DataFrame:
    """Mean price per node, market and UTC hour over the reported intervals.

    The mean is exact (decimal sum over the count), so it does not depend on
    the order in which partial sums meet.
    """
    return (
        distinct_prices(grid_prices)
        .where(F.col("price_per_mwh").isNotNull())
        .groupBy("node", "market", F.date_trunc("hour", "interval_start").alias("hour"))
        .agg(exact_mean("price_per_mwh").alias("price_per_mwh"), F.count("*").alias("intervals"))
    )


def daily_spread(hourly: DataFrame) -> DataFrame:
    """Per node, market and UTC day: lowest and highest hourly price and when (earliest on ties)."""
    earliest = -F.unix_micros("hour")
    return (
        hourly.groupBy("node", "market", F.to_date("hour").alias("day"))
        .agg(
            F.min("price_per_mwh").alias("min_price"),
            F.max("price_per_mwh").alias("max_price"),
            F.max_by("hour", F.struct(-F.col("price_per_mwh"), earliest)).alias("min_hour"),
            F.max_by("hour", F.struct(F.col("price_per_mwh"), earliest)).alias("max_hour"),
        )
        .select(
            "node",
            "market",
            "day",
            "min_price",
            "max_price",
            (F.col("max_price") - F.col("min_price")).alias("spread"),
            "min_hour",
            "max_hour",
        )
    )


def real_time(hourly: DataFrame) -> DataFrame:
    """Hourly real-time prices keyed by node and hour."""
    return hourly.where(F.col("market") == REAL_TIME_MARKET).select("node", "hour", "price_per_mwh")

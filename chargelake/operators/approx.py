"""Approximate quantiles for dashboards, from mergeable sketches.

``percentile_approx`` keeps a bounded quantile summary per group that
merges across tasks, so the cost per group does not grow with its rows. An
accuracy of 10,000 bounds the rank error to 1/10,000 of the group's count,
well inside the 1% that dashboards need; every returned value occurs in the
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.functions import is_finite_number
from chargelake.operators.prices import distinct_prices

ACCURACY = 10_000


def power_quantiles_by_station(typed_readings: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile charging power per station (positive readings)."""
    kept = typed_readings.where(is_finite_number("power_kw") & (F.col("power_kw") > 0))
    return (
        kept.groupBy("site", "station_id")
        .agg(F.count("*").alias("readings"), F.percentile_approx("power_kw", [0.5, 0.9, 0.99], ACCURACY).alias("q"))
        .select(
            "site",
            "station_id",
            "readings",
            F.col("q")[0].alias("p50_kw"),
            F.col("q")[1].alias("p90_kw"),
            F.col("q")[2].alias("p99_kw"),
        )
    )


def duration_quantiles_by_site(summary: DataFrame) -> DataFrame:
    """Median and 90th percentile plug-in minutes per site."""
    return (
        summary.groupBy("site")
        .agg(F.count("*").alias("sessions"), F.percentile_approx("duration_min", [0.5, 0.9], ACCURACY).alias("q"))
        .select("site", "sessions", F.col("q")[0].alias("p50_min"), F.col("q")[1].alias("p90_min"))
    )


def price_quantiles_by_node_month(grid_prices: DataFrame) -> DataFrame:
    """5th, 50th and 95th percentile real-time price per node and UTC month."""
    kept = distinct_prices(grid_prices).where(F.col("price_per_mwh").isNotNull())
    return (
        kept.groupBy("node", F.trunc(F.to_date("interval_start"), "month").alias("month"))
        .agg(
            F.count("*").alias("intervals"),
            F.percentile_approx("price_per_mwh", [0.05, 0.5, 0.95], ACCURACY).alias("q"),
        )
        .select(
            "node",
            "month",
            "intervals",
            F.col("q")[0].alias("p05"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p95"),
        )
    )

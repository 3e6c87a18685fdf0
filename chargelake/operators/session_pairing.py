"""Pair metered sessions with charging-API records by time and energy, whatever their keys say.

A record filed under a damaged key still began and ended with its session and
counted about the same energy. Sessions and records that overlap meet in blocks
of a few hours. The best pairs are then taken in rounds: a pair that is the best
of both its sides can be taken at once, as no better pair can claim either, so
each round settles pairs everywhere, with the result of taking all in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.session import materialize

BLOCK_SECONDS = 6 * 3600

PAIR_COLUMNS = ("session_uid", "record_uid", "site", "score")


def metered_spans(typed_readings: DataFrame) -> DataFrame:
    """Each metered session from its first to its last reading, with its energy."""
    return (
        typed_readings.where(F.col("reading_ts").isNotNull())
        .groupBy("session_uid", "site")
        .agg(
            F.min("reading_ts").alias("starts"),
            F.max("reading_ts").alias("ends"),
            F.max("energy_delivered_kwh").alias("kwh"),
        )
    )


def recorded_spans(latest: DataFrame) -> DataFrame:
    """Each API record that has a key and ends no earlier than it begins, with its energy."""
    return latest.where("session_uid is not null and disconnect_time >= connection_time").select(
        F.col("session_uid").alias("record_uid"),
        "site",
        F.col("connection_time").alias("starts"),
        F.col("disconnect_time").alias("ends"),
        F.col("kwh_delivered").alias("kwh"),
    )


def _in_blocks(spans: DataFrame, others: DataFrame, name: str) -> DataFrame:
    """Spans once per block of time they touch, within the time the other side covers at the site."""
    covered = others.groupBy("site").agg(F.min("starts").alias("since"), F.max("ends").alias("until"))

    def block(ts: Column) -> Column:
        return F.floor(F.unix_seconds(ts) / F.lit(BLOCK_SECONDS))

    first, last = F.greatest("starts", "since"), F.least("ends", "until")
    key = [c for c in spans.columns if c.endswith("_uid")]
    return (
        spans.join(covered, "site")
        .where(first <= last)
        .select("site", *key, F.struct("starts", "ends", "kwh").alias(name), F.explode(F.sequence(block(first), block(last))).alias("block"))
    )


def overlapping_pairs(metered: DataFrame, recorded: DataFrame) -> DataFrame:
    """Sessions and records of one site that share an instant, with a score of up to 1.

    The score is the shared part of the time both cover together, times the
    ratio of the smaller to the larger energy where both are positive numbers.
    """
    m, r = F.col("m"), F.col("r")
    later_start, earlier_end = F.greatest(m["starts"], r["starts"]), F.least(m["ends"], r["ends"])

    def seconds(start: Column, end: Column) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6) + F.lit(1.0)

    in_time = seconds(later_start, earlier_end) / seconds(
        F.least(m["starts"], r["starts"]), F.greatest(m["ends"], r["ends"])
    )
    known = (m["kwh"] > 0) & (r["kwh"] > 0) & ~F.isnan(m["kwh"]) & ~F.isnan(r["kwh"])
    in_energy = F.when(known, F.least(m["kwh"], r["kwh"]) / F.greatest(m["kwh"], r["kwh"])).otherwise(F.lit(1.0))
    return (
        _in_blocks(metered, recorded, "m")
        .join(_in_blocks(recorded, metered, "r"), ["site", "block"])
        # A pair may share several blocks; it counts in the one where it begins to overlap.
        .where((later_start <= earlier_end) & (F.floor(F.unix_seconds(later_start) / F.lit(BLOCK_SECONDS)) == F.col("block")))
        .select("session_uid", "record_uid", "site", (in_time * in_energy).alias("score"))
    )


def best_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs taken by score, highest first, each session and record once; equal scores go by the smaller keys."""
    place = F.struct((-F.col("score")).alias("minus_score"), "session_uid", "record_uid", "site")
    left, taken = materialize(pairs.select(*PAIR_COLUMNS)), []
    while not left.isEmpty():
        of_session = left.groupBy("session_uid").agg(F.min(place).alias("p")).select("p.*")
        of_record = left.groupBy("record_uid").agg(F.min(place).alias("p")).select("p.session_uid", "p.record_uid")
        best = materialize(of_session.join(of_record, ["session_uid", "record_uid"]))
        taken.append(best.select("session_uid", "record_uid", "site", (-F.col("minus_score")).alias("score")))
        left = materialize(
            left.join(best.select("session_uid"), "session_uid", "left_anti")
            .join(best.select("record_uid"), "record_uid", "left_anti")
            .select(*PAIR_COLUMNS)
        )
    return reduce(DataFrame.unionByName, taken, left).withColumn("same_key", F.col("session_uid") == F.col("record_uid"))

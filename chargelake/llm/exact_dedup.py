"""Exact duplicates by progressive refinement, in DataFrame functions alone.

Texts are equal if they are identical once each run of ASCII white space is one
space. Equal texts have equal lengths and equal first characters, so only rows
that share these with another row have their whole text hashed, where they lie:
no text is moved between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import single_spaced


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text (null: empty) with single spaces."""
    return F.sha2(single_spaced(text), 256)


def shared_buckets(keys: DataFrame, key: Column, buckets: int) -> DataFrame:
    """``bucket`` of each hashed ``key`` that more than one row falls in: at most ``buckets`` rows."""
    hashed = keys.select(F.pmod(key, F.lit(buckets)).cast("int").alias("bucket"))
    return hashed.groupBy("bucket").count().where("count > 1").select("bucket")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: tuple[str, ...] = (),
    prefix: int = 200,
    buckets: int = 1 << 20,
) -> DataFrame:
    """``id_col``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Null text counts as empty. Of equal texts the row with the smallest id
    stays (``keep_id``; a null id only if all are null). Repeated rows count
    in ``group_size`` and are flagged alike. ``buckets`` bounds the table of
    lengths, and then of first ``prefix`` characters, that is sent to every
    task; rows that meet in a bucket by chance are only hashed for nothing.
    """
    text = single_spaced(F.col(text_col))
    carried = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.length(text).alias("length"), *carried)
    length = F.xxhash64("length")
    start = F.xxhash64("length", F.substring("text", 1, prefix))

    def narrowed(df: DataFrame, key: Column, among: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(among), F.pmod(key, F.lit(buckets)).cast("int") == among["bucket"], how)

    by_length = shared_buckets(rows, length, buckets)
    by_start = shared_buckets(narrowed(rows, length, by_length, "left_semi"), start, buckets)
    marked = narrowed(rows, start, by_start, "left")
    # Rows alone in their bucket get a key of their own, which spreads them in the join below.
    digest = F.when(F.col("bucket").isNotNull(), F.sha2("text", 256)).otherwise(F.xxhash64("id").cast("string"))
    hashed = marked.select("id", "length", digest.alias("digest"), F.col("bucket").isNotNull().alias("hashed"), *(f"carried_{i}" for i in range(len(carry))))
    groups = (
        hashed.where("hashed")
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"), F.min("length").alias("length"))
        .where("group_size > 1")
    )
    # Joining on the length too makes Spark shuffle both sides, and so split a group of very many copies.
    joined = hashed.join(groups, ["digest", "length"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        *(F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)),
    )

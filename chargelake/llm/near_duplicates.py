"""Near duplicates: an n-gram Jaccard join with MinHash banding.

A text is the set of its word n-grams. MinHash signatures are cut into bands;
texts that agree in a band meet in a bucket. Each text then travels to the
smallest member of its buckets, once however many buckets they share, so every
pair that shares a bucket meets there and is verified on the full sets. What
comes out of a meeting is a few links per text, never its pairs, and connected
texts form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import (
    code_points,
    folded,
    join_groups,
    mixed,
    rolling,
    runs,
    stored,
    texts_of,
    word_hashes,
)
from chargelake.session import materialize


def band_shape(threshold: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    Of the shapes within ``most_hashes`` the one with most rows is taken: it
    brings the fewest dissimilar texts together.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        agree = threshold**rows
        bands = 1 if agree >= 1 else int(np.ceil(np.log(1 - recall) / np.log1p(-agree)))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("most_hashes is too small for this recall")
    return best


def ngram_sets(texts: list[str], n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first, 32-bit hashes of each text's distinct n-grams, and their bounds.

    Words are lower-case letters and digits. A text of fewer than ``n`` words is one n-gram.
    """
    for lo, hi in runs(texts):
        flat, starts = code_points(texts[lo:hi])
        words, begins, _ = word_hashes(folded("words")[flat])
        first = np.searchsorted(begins, starts)
        number = np.repeat(np.arange(hi - lo), np.diff(first))
        grams = rolling(words, n)
        inside = number[: len(grams)] == number[n - 1 :]
        owner, grams = number[: len(grams)][inside], grams[inside]
        short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < n))
        whole = [mixed(np.sum(mixed(words[first[i] : first[i + 1]] + np.arange(1, first[i + 1] - first[i] + 1, dtype=np.uint64)), keepdims=True)) for i in short]
        owner, grams = np.append(owner, short), np.concatenate([grams, *whole])
        keys = np.unique(owner.astype(np.uint64) << np.uint64(32) | grams >> np.uint64(32))
        bounds = np.searchsorted(keys, np.arange(hi - lo + 1, dtype=np.uint64) << np.uint64(32))
        yield lo, (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), bounds


def band_values(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit value per text and band from the least hashes of its n-grams. No text may be empty."""
    seeds = np.random.default_rng(11).integers(0, 2**32, size=(bands * rows, 2), dtype=np.uint64).astype(np.uint32)
    out = np.zeros((len(bounds) - 1, bands), dtype=np.uint64)
    for i, (factor, shift) in enumerate(seeds):
        least = np.minimum.reduceat((grams ^ shift) * (factor | np.uint32(1)), bounds[:-1])
        out[:, i // rows] = mixed(out[:, i // rows] + least + np.uint64(i))
    return out


def similar_members(sets: list[np.ndarray], pivots: list[np.ndarray], pivot: int, split: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For the texts of one meeting: first member of each one's component, and its number of links.

    Shared n-grams are counted through lists of the texts that have each. A
    pair that also meets at a smaller pivot is counted there. With ``split``,
    the texts before it are compared with those from it on, and no others.
    """
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    order = np.argsort(grams, kind="stable")
    _, place = np.unique(grams[order], return_inverse=True)
    listed = owner[order] >= split
    having, count = owner[order][listed], np.bincount(place[listed], minlength=place[-1] + 1)
    begin = np.cumsum(count) - count
    spot = np.empty(len(grams), dtype=np.int64)
    spot[order] = place
    component, links = np.arange(m), np.zeros(m, dtype=np.int64)
    earlier = [p[p < pivot] for p in pivots]
    # Filled up with the pivot itself, which is not among the earlier ones.
    met = np.full((m, max(map(len, earlier))), pivot)
    for i, own in enumerate(earlier):
        met[i, : len(own)] = own

    start = 0
    for i in range(split or m):
        own = spot[start : start + sizes[i]]
        start += sizes[i]
        n, at = count[own], begin[own]
        entries = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(having[entries], minlength=m)
        shared[: i + 1] = 0
        # Compared without division, so that a pair right at the threshold is in.
        near = np.flatnonzero((shared > 0) & (shared * (1 + threshold) + 1e-9 >= threshold * (sizes[i] + sizes)))
        apart = component[near[component[near] != component[i]]]
        if len(apart):
            joined = np.append(apart, component[i])
            component[np.isin(component, joined)] = joined.min()
        if len(earlier[i]):
            near = near[~np.isin(met[near], earlier[i]).any(axis=1)]
        links[i] += len(near)
        links[near] += 1
    return component, links


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    most_hashes: int = 128,
    meeting_rows: int = 4000,
) -> DataFrame:
    """``id_col``, ``class_id`` and ``n_links`` of each row.

    Texts whose sets of ``n`` consecutive words have a Jaccard similarity of at
    least ``threshold`` are linked, and linked texts share a class, named by
    its smallest id. ``n_links`` is the number of different texts found linked
    directly; texts with equal sets (copies) count as one. Texts without a word
    (null: empty) are alone in their class. Ids are whole numbers; rows with a
    null id are left out; repeated rows are each returned.

    More than ``meeting_rows`` texts at one place meet in parts: each part by
    itself, and each two parts once. So every pair is compared, and the work
    for such a place grows with the square of its texts.
    """
    bands, rows = band_shape(threshold, recall, most_hashes)
    texts = texts_of(docs, id_col, text_col).where("id is not null").withColumn("id", F.col("id").cast("long"))

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["id"].to_numpy()
            for lo, grams, bounds in ngram_sets(frame["text"].tolist(), n):
                full = np.flatnonzero(np.diff(bounds))
                own = ids[lo : lo + len(bounds) - 1]
                values, digest = np.zeros((0, bands), np.uint64), np.zeros(0, np.uint64)
                if len(full):
                    edges = np.append(bounds[full], len(grams))
                    values = band_values(grams, edges, bands, rows)
                    digest = mixed(np.add.reduceat(mixed(grams.astype(np.uint64)), edges[:-1]) + np.diff(edges).astype(np.uint64))
                yield pd.DataFrame({"id": own[full], "digest": digest.view(np.int64), "bands": list(values.view(np.int64))})
                yield pd.DataFrame({"id": np.delete(own, full), "digest": None, "bands": None})

    sketches = stored(texts.mapInPandas(sketch, "id long, digest long, bands array<long>"), "sketches")
    wordless = sketches.where("digest is null").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    copies = sketches.where("digest is not null").select("id", "digest")
    firsts = copies.groupBy("digest").agg(F.min("id").alias("first_id"))
    of_first = join_groups(copies, firsts, ["digest"]).select("id", "first_id")

    distinct = sketches.join(firsts.select("digest", F.col("first_id").alias("id")), ["id", "digest"])
    members = distinct.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(F.min("id").alias("pivot"), F.max("id").alias("hi")).where("pivot < hi").drop("hi")
    # A text has few different pivots, at most one per band.
    meetings = join_groups(members, buckets, ["band", "value"]).groupBy("id").agg(F.sort_array(F.collect_set("pivot")).alias("pivots"))
    meetings = stored(meetings, "meetings")
    places = meetings.select("id", F.explode("pivots").alias("pivot"))
    crowds = places.groupBy("pivot").count().where(F.col("count") > meeting_rows)
    crowds = materialize(crowds.select("pivot", F.ceil(F.col("count") / meeting_rows).cast("int").alias("parts")))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lo, grams, bounds in ngram_sets(frame["text"].tolist(), n):
                part = frame.iloc[lo : lo + len(bounds) - 1]
                sets = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pd.DataFrame({"id": part["id"], "pivots": part["pivots"], "visits": part["visits"], "grams": sets})

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for meeting in whole_groups(frames, ["pivot", "low", "high"]):
            ids, low = meeting["id"].to_numpy(), meeting["low"].iloc[0]
            split = 0
            if low < meeting["high"].iloc[0]:
                split = int((meeting["part"] == low).sum())
                if split in (0, len(ids)):
                    continue  # One of the two parts is empty.
            sets = [np.frombuffer(g, dtype=np.uint32) for g in meeting["grams"]]
            component, links = similar_members(sets, meeting["pivots"].tolist(), meeting["pivot"].iloc[0], split, threshold)
            yield pd.DataFrame({"a": ids, "b": ids[component], "n": links})

    parts = F.coalesce("parts", F.lit(1))
    placed = places.join(crowds, "pivot", "left").select("id", "pivot", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), parts.alias("parts"))
    visits = placed.groupBy("id").agg(F.collect_list(F.struct("pivot", "part", "parts")).alias("visits"))
    repeated = bool(texts.groupBy("id").count().where("count > 1").take(1))
    sets = texts.dropDuplicates(["id"]) if repeated else texts
    schema = "id long, pivots array<long>, visits array<struct<pivot:long,part:int,parts:int>>, grams binary"
    sent = sets.join(visits.join(meetings, "id"), "id").mapInPandas(send, schema).select("id", "pivots", "grams", F.inline("visits"))
    met = sent.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "id", "pivots", "grams", "pivot", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    spread = met.repartition("pivot", "low", "high").sortWithinPartitions("pivot", "low", "high", "part", "id")
    found = stored(spread.mapInPandas(meet, "a long, b long, n long"), "links")
    classes = components(found.where("a <> b").select("a", "b"))
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n_links"))
    named = counts.join(classes.withColumnRenamed("id", "first_id"), "first_id", "left")
    told = join_groups(of_first, named, ["first_id"], "left").select(
        "id", F.coalesce("class_id", "first_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
    return told.unionAll(wordless).withColumnRenamed("id", id_col)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of frames that are sorted by ``keys``, each whole."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for _, group in frame.groupby(keys, sort=True):
            if held and tuple(held[0][keys].iloc[0]) != tuple(group[keys].iloc[0]):
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
            held.append(group)
    if held:
        yield pd.concat(held, ignore_index=True)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id``, the smallest id connected to it, for each id in a link (``a``, ``b``).

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour. The number of
    rounds grows with the logarithm of the longest path.
    """

    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        near = join_groups(edges, least, ["a"])
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = materialize(edges), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id")).unionAll(
                edges.select(F.col("b").alias("id"), F.col("b").alias("class_id")).distinct()
            )
        before = mark
        edges = materialize(stars(stars(edges, larger=True), larger=False))

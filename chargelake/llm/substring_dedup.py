"""Removal of long word sequences that an earlier document has, by super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the smallest
hash among the short word groups in it, so equal windows have equal minimisers,
and neighbouring windows mostly share theirs. Such a stretch of windows is a
super-k-mer: one string that goes to its minimiser's bucket, where its windows
are sorted and compared.

Three steps keep the traffic low. Only minimisers that occur in two documents
matter. Of equal super-k-mers only the first document's can hold a window's
first occurrence; the others are removed whole. What is left travels, and each
bucket finds the windows that an even earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import (
    MIX,
    ascii_words,
    code_points,
    join_groups,
    mixed,
    rolling,
    runs,
    stored,
    texts_of,
    word_hashes,
)


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of the joined texts, and the first word of each text."""
    flat, starts = code_points(texts)
    solid = np.where((flat == 32) | ((flat >= 9) & (flat <= 13)), np.uint32(0), flat + np.uint32(1))
    hashes, begins, ends = word_hashes(solid)
    return hashes, begins, ends, np.searchsorted(begins, starts)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values, in a number of steps that grows with log(width)."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Two 64-bit hashes of each window, as pairs."""
    second = mixed(words + np.uint64(MIX[1]))
    return np.stack([hashes_of(words, window), hashes_of(second, window)], axis=1)


def hashes_of(words: np.ndarray, window: int) -> np.ndarray:
    """Hash of each window by doubling: log(window) steps."""
    out, width = None, 0
    block, size = words, 1
    factor = MIX[0]
    while True:
        if window & size:
            if out is None:
                out, width = block, size
            else:
                # The part so far lies before this block of ``size`` words.
                n = len(words) - width - size + 1
                out = out[:n] * np.uint64(factor) + block[width : width + n]
                width += size
        if width == window:
            return mixed(out[: len(words) - window + 1].copy())
        block = block[:-size] * np.uint64(factor) + block[size:]
        size, factor = size * 2, factor * factor % 2**64


def super_kmers(texts: list[str], window: int, group: int) -> Iterator[tuple]:
    """For runs of texts: arrays of text number, minimiser, first word, words and digest of each super-k-mer."""
    for lo, hi in runs(texts):
        hashes, _, _, first = words_of(texts[lo:hi])
        if len(hashes) < window:
            continue
        minima = window_minima(rolling(hashes, group), window - group + 1)
        number = np.repeat(np.arange(hi - lo), np.diff(first))
        inside = number[: len(minima)] == number[window - 1 :]
        fresh = np.append(True, (minima[1:] != minima[:-1]) | (number[1 : len(minima)] != number[: len(minima) - 1]))
        begins = np.flatnonzero(fresh & inside)
        # A stretch ends before the next one, or where windows would leave the text.
        ends = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True)) + 1
        words = ends - begins + window - 1
        # Digest of a stretch of words from running sums, made independent of its place.
        weights = np.cumprod(np.full(len(hashes), MIX[0], dtype=np.uint64))
        total = np.append(np.uint64(0), np.cumsum(hashes * weights, dtype=np.uint64))
        digest = (total[begins + words] - total[begins]) * inverse_powers(len(hashes))[begins]
        yield lo + number[begins], minima[begins], begins - first[number[begins]], words, mixed(digest + words.astype(np.uint64))


def inverse_powers(n: int) -> np.ndarray:
    """Inverses modulo 2**64 of the powers 0 to n - 1 of the hash's factor."""
    out = np.full(n, pow(MIX[0], -1, 2**64), dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def earlier_windows(strings: list[str], owner: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Stretches (string, first word, words) whose windows also start in a string of a smaller owner."""
    hashes, _, _, first = words_of(strings)
    number = np.repeat(np.arange(len(strings)), np.diff(first))
    if len(hashes) < window:
        return []
    pairs = window_hashes(hashes, window)
    at = np.flatnonzero(number[: len(pairs)] == number[window - 1 :])
    who = owner[number[at]]
    order = np.lexsort((who, pairs[at, 1], pairs[at, 0]))
    at, who, sorted_pairs = at[order], who[order], pairs[at[order]]
    fresh = np.append(True, (sorted_pairs[1:] != sorted_pairs[:-1]).any(axis=1))
    least = who[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    hit = np.sort(at[least < who])
    if not len(hit):
        return []
    cut = np.flatnonzero((np.diff(hit) > 1) | (np.diff(number[hit]) > 0)) + 1
    begins, ends = hit[np.append(0, cut)], hit[np.append(cut, len(hit)) - 1]
    return [(int(number[a]), int(a - first[number[a]]), int(b - a + window)) for a, b in zip(begins, ends, strict=True)]


def unique_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    group: int = 8,
    bucket_rows: int = 50_000,
) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` of each row.

    Removed is each word in a window of ``window`` words whose sequence also
    starts in a row with a smaller id, as the texts were given. Words are what
    ASCII white space separates, compared unchanged; kept words are joined by
    one space. Ids are whole numbers. Null text is empty. Rows with a null id,
    and repeated rows among themselves, remove nothing from each other.

    ``group`` is the number of words that a minimiser hashes. A minimiser with
    more than ``bucket_rows`` different super-k-mers is not compared in one
    bucket: its windows are aggregated one by one, which spreads them.
    """
    rows = texts_of(docs, id_col, text_col).where("id is not null")
    kind = rows.schema["id"].dataType.simpleString()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["id"].to_numpy()
            for number, minimiser, first, words, digest in super_kmers(frame["text"].tolist(), window, group):
                yield pd.DataFrame(
                    {"id": ids[number], "minimiser": minimiser.view(np.int64), "digest": digest.view(np.int64), "first": first, "words": words}
                )

    stretches = stored(rows.mapInPandas(cut, "id long, minimiser long, digest long, first int, words int"), "super-k-mers")
    spread = stretches.groupBy("minimiser").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    shared = join_groups(stretches, spread.where("lo < hi").select("minimiser"), ["minimiser"])
    origin = shared.groupBy("minimiser", "digest").agg(F.min("id").alias("first_id"))
    dated = stored(join_groups(shared, origin, ["minimiser", "digest"]), "shared-super-k-mers")
    copies = dated.where("id > first_id").select("id", "first", "words")

    # The first document of each super-k-mer sends its words, unless no other super-k-mer has the minimiser.
    several = dated.groupBy("minimiser").agg(F.min("digest").alias("a"), F.max("digest").alias("b"), F.count(F.when(F.col("id") == F.col("first_id"), 1)).alias("strings"))
    several = several.where("a < b").select("minimiser", (F.col("strings") > bucket_rows).alias("large"))
    senders = join_groups(dated.where("id = first_id"), several, ["minimiser"])
    lists = senders.groupBy("id").agg(F.collect_list(F.struct("first", "words", "minimiser", "large")).alias("parts"))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, text, parts in frame[["id", "text", "parts"]].itertuples(index=False):
                words = ascii_words(text)
                out = [(i, p["first"], p["minimiser"], p["large"], " ".join(words[p["first"] : p["first"] + p["words"]])) for p in parts]
                yield pd.DataFrame(out, columns=["id", "first", "minimiser", "large", "string"])

    strings = rows.join(lists, "id").mapInPandas(send, "id long, first int, minimiser long, large boolean, string string")
    strings = stored(strings, "super-k-mer-words")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in whole_buckets(frames):
            found = earlier_windows(bucket["string"].tolist(), bucket["id"].to_numpy(), window)
            number, first, words = np.array(found, dtype=np.int64).reshape(-1, 3).T
            yield pd.DataFrame({"id": bucket["id"].to_numpy()[number], "first": bucket["first"].to_numpy()[number] + first, "words": words})

    bucketed = strings.where("not large").repartition("minimiser").sortWithinPartitions("minimiser")
    within = bucketed.mapInPandas(compare, "id long, first int, words int")

    def single(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i, first, string in frame[["id", "first", "string"]].itertuples(index=False):
                pairs = window_hashes(words_of([string])[0], window).view(np.int64)
                yield pd.DataFrame({"id": i, "first": first + np.arange(len(pairs)), "a": pairs[:, 0], "b": pairs[:, 1]})

    windows = strings.where("large").mapInPandas(single, "id long, first int, a long, b long")
    earliest = windows.groupBy("a", "b").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    across = join_groups(windows, earliest, ["a", "b"]).where("id > lo").select("id", "first", F.lit(window).alias("words"))

    removed = copies.unionAll(within).unionAll(across).groupBy("id").agg(F.collect_set(F.struct("first", "words")).alias("removed"))

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for i, text, spans in frame[["id", "text", "removed"]].itertuples(index=False):
                words = ascii_words(text)
                kept = words
                if spans is not None and len(spans):
                    gone = np.zeros(len(words), dtype=bool)
                    for s in spans:
                        gone[s["first"] : s["first"] + s["words"]] = True
                    kept = [words[j] for j in np.flatnonzero(~gone)]
                out.append((i, len(words), len(words) - len(kept), " ".join(kept)))
            yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept_text"])

    schema = f"id {kind}, n_words long, n_removed long, kept_text string"
    without_id = texts_of(docs, id_col, text_col).where("id is null").select("*", F.lit(None).cast("array<struct<first:int,words:int>>").alias("removed"))
    told = rows.join(removed, "id", "left").mapInPandas(keep, schema).unionAll(without_id.mapInPandas(keep, schema))
    return told.withColumnRenamed("id", id_col)


def whole_buckets(frames: Iterator[pd.DataFrame], rows: int = 5000) -> Iterator[pd.DataFrame]:
    """Frames of at least ``rows`` rows, but for the last, that never part the rows of a minimiser."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) < rows:
            continue
        joined = pd.concat(held, ignore_index=True)
        last = joined["minimiser"].iloc[-1]
        cut = int((joined["minimiser"] != last).to_numpy().nonzero()[0].max(initial=-1)) + 1
        if cut:
            yield joined.iloc[:cut].reset_index(drop=True)
        held = [joined.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)

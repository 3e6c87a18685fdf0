"""Text batches as flat numpy arrays, and small helpers the corpus operators share.

Python tasks receive texts in Arrow batches. ``runs`` cuts a batch so that the
arrays built from it stay small whatever the text lengths, and ``code_points``
lays the texts of a run end to end as one array of Unicode code points, which
numpy then processes without a Python step per character.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.session import fresh_folder

#: ASCII white space: what separates words in the exact operators.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Characters of text handled at once in a task; one longer text is handled alone.
RUN_CHARS = 1 << 17

#: Odd multipliers of 64-bit mixing steps (fractional parts of the golden ratio and of roots).
MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``text`` (null: empty) alone, whatever other columns ``docs`` has."""
    return docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    )


def single_spaced(text: Column) -> Column:
    """``text`` (null: empty) with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per key, so that one key may hold most rows.

    Spark splits the rows of such a key over tasks only if it shuffles both
    sides for the join. Groups that come from an aggregation on the same keys
    would stay where they are; joining on one more column, a hash of the keys,
    has them shuffled too.
    """
    hashed = F.xxhash64(*keys).alias("key_hash")
    return rows.select("*", hashed).join(groups.select("*", hashed), [*keys, "key_hash"], how).drop("key_hash")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder that every executor sees, and read back.

    Later steps start from the files, also after an executor is lost.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: White space that str.split knows beyond ASCII's.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
SOLID = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_words(text: str) -> list[str]:
    """The words between ASCII white space."""
    return SOLID.findall(text) if OTHER_SPACE.search(text) else text.split()


def runs(texts: list[str], limit: int = RUN_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts with at most ``limit`` characters in all."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def code_points(texts: list[str], between: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by ``between``, and where each text starts.

    The starts have one more entry, the length of the array.
    """
    joined = between.join(texts) + between if texts else ""
    flat = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + len(between)
    return flat, np.concatenate(([0], np.cumsum(lengths)))


@cache
def folded(kind: str) -> np.ndarray:
    """Lower-case code point of every code point that is of ``kind``, else 0.

    ``kind`` is ``letters`` or ``words`` (letters, digits and combining marks).
    """
    import sys
    import unicodedata

    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for start, stop in ((0, 0x323B0), (0xE0100, 0xE01F0)):  # no letter or mark lies elsewhere
        for cp in range(start, stop):
            ch = chr(cp)
            if ch.isalpha() or (kind == "words" and (ch.isalnum() or unicodedata.combining(ch))):
                table[cp] = ord(ch.lower()[0])
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(MIX[1])
    x ^= x >> np.uint64(27)
    x *= np.uint64(MIX[2])
    x ^= x >> np.uint64(31)
    return x


def word_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word; words are the runs of non-zero codes.

    A word's hash is a polynomial in its codes, taken from running sums, so it
    depends on nothing around the word.
    """
    inside = np.concatenate(([False], codes != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    hashes = np.zeros(len(starts), dtype=np.uint64)
    lengths = ends - starts
    # One step per letter position over all words still long enough: few steps, as words are short.
    live = np.arange(len(starts))
    for step in range(min(int(lengths.max()), 24)):
        live = live[lengths[live] > step]
        hashes[live] = hashes[live] * np.uint64(MIX[0]) + codes[starts[live] + step]
    for i in live[lengths[live] > 24]:
        hashes[i] = hash_long(codes[starts[i] : ends[i]])
    return mixed(hashes), starts, ends


def hash_long(codes: np.ndarray) -> np.uint64:
    """Hash of one long run of codes."""
    weights = mixed(np.arange(1, len(codes) + 1, dtype=np.uint64))
    return np.sum(mixed(codes.astype(np.uint64) + weights) * weights, dtype=np.uint64)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive values; position i covers i .. i+width-1."""
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(values) - width + 1, dtype=np.uint64)
    for i in range(width):
        out *= np.uint64(MIX[0])
        out += values[i : i + len(out)]
    return mixed(out)


class Memo(dict):
    """Results of ``make`` by its argument: ``memo[x]`` makes what it has not kept.

    The last ``size`` results made or used stay, and at most as many older ones.
    """

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class HashArray:
    """Keys as a sorted array of hashes, with an index from a hash's first bits to its place."""

    def __init__(self, keys: np.ndarray):
        hashes = keys * np.uint64(MIX[0])
        self.order = np.argsort(hashes)
        bits = max(int(len(keys)).bit_length() + 2, 8)
        self.shift = np.uint64(64 - bits)
        self.hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        firsts = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(self.hashes, firsts).clip(max=len(keys)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the hash order of each wanted key, and whether it is there."""
        hashes = wanted * np.uint64(MIX[0])
        at = self.starts.take(hashes >> self.shift)
        there = self.hashes.take(at)
        behind = np.flatnonzero(there < hashes)
        while len(behind):
            at[behind] += 1
            there[behind] = self.hashes[at[behind]]
            behind = behind[there[behind] < hashes[behind]]
        seen = there == hashes
        return np.where(seen, at, 0), seen

"""Benchmark decontamination by q-gram counting in diagonal bands.

Texts are compared as lower-case words with single spaces. A passage that
holds a benchmark item with at most e edits shares at least
``length - q + 1 - q * e`` of its q-grams, all within e diagonals (document
position less item position). Documents are scanned in place for the items'
q-grams; counts in overlapping diagonal bands leave few regions, and an
alignment confined to the band settles each of them. Short items allow no
edits, so they are looked up whole, between the bounds of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import MIX, HashArray, code_points, folded, runs, texts_of

Q = 8
#: Bits of the table that tells most foreign q-grams from the items'.
SIEVE_BITS = 20


def plain_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of lower-case words with one 0 after each word, where each text starts, positions in the texts."""
    flat, starts = code_points(texts)
    codes = folded("words")[flat]
    keep = codes != 0
    keep[1:] |= keep[:-1].copy()
    at = np.flatnonzero(keep)
    return codes[at], np.searchsorted(at, starts), at


def qgram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the Q = 8 codes from each position on; the last positions have none."""
    out, weight = codes.astype(np.uint64), MIX[0]
    for width in (1, 2, 4):
        if len(out) <= width:
            return out[:0]
        out = out[:-width] * np.uint64(weight) + out[width:]
        weight = weight * weight % 2**64
    return out * np.uint64(MIX[1])


def without_spaces(codes: np.ndarray) -> np.ndarray:
    """Whether each code is of a script that puts no spaces between words (Thai to Khmer, Han, Kana)."""
    southern = (codes >= 0x0E00) & (codes < 0x0F00) | (codes >= 0x1000) & (codes < 0x10A0) | (codes >= 0x1780) & (codes < 0x1800)
    return southern | (codes >= 0x2E80) & (codes < 0xAC00) | (codes >= 0x20000)


def word_bounds(codes: np.ndarray) -> np.ndarray:
    """Whether a word may begin or end before each code, and after the last."""
    edge, loose = codes == 0, without_spaces(codes)
    bounds = np.ones(len(codes) + 1, dtype=bool)
    bounds[1:-1] = edge[1:] | edge[:-1] | loose[1:] | loose[:-1]
    return bounds


def window_hashes(codes: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` codes from each of ``begins`` on, from running sums of a polynomial."""
    factor = MIX[0]
    powers, inverses = (
        np.cumprod(np.append(np.uint64(1), np.full(len(codes), x, dtype=np.uint64)), dtype=np.uint64)
        for x in (factor, pow(factor, -1, 2**64))
    )
    sums = np.append(np.uint64(0), np.cumsum(codes * powers[:-1], dtype=np.uint64))
    return (sums[begins + length] - sums[begins]) * inverses[begins]


class ItemIndex:
    """Sorted q-grams of benchmark items, with each item's edit budget and least shared count."""

    def __init__(self, ids: list, texts: list[str], edit_rate: float, min_chars: int):
        codes, starts, _ = plain_codes(texts)
        items = [codes[a : max(b - 1, a)] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        kept = [i for i, item in enumerate(items) if len(item) >= max(min_chars, Q)]
        short = [i for i, item in enumerate(items) if 0 < len(item) < max(min_chars, Q)]
        self.ids, self.items = [ids[i] for i in kept + short], [items[i] for i in kept]
        #: Short items by length, then by hash; their numbers follow those of the others.
        self.short: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = {}
        for number, i in enumerate(short, len(kept)):
            item = items[i]
            found = self.short.setdefault(len(item), {}).setdefault(int(window_hashes(item, np.array([0]), len(item))[0]), [])
            found.append((number, item))
        self.chars = [len(items[i]) for i in kept + short]
        lengths = np.array([len(x) for x in self.items], dtype=np.int64)
        # Beyond (length - Q) / Q edits the shared count could be 0, so nothing could be ruled out.
        self.edits = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - Q * self.edits
        grams = [qgram_hashes(x) for x in self.items]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        distinct, self.first, self.copies = np.unique(hashes[order], return_index=True, return_counts=True)
        self.grams = HashArray(distinct)
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, dtype=bool)
        self.sieve[distinct >> np.uint64(64 - SIEVE_BITS)] = True

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position in ``codes``, item and position in the item of each shared q-gram."""
        hashes = qgram_hashes(codes)
        at = np.flatnonzero(self.sieve[hashes >> np.uint64(64 - SIEVE_BITS)])
        found, seen = self.grams.find(hashes[at])
        at, found = at[seen], self.grams.order[found[seen]]
        lo, n = self.first[found], self.copies[found]
        entry = np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(at, n), self.owner[entry], self.place[entry]


def banded_alignment(item: np.ndarray, codes: np.ndarray, low: int, width: int) -> tuple[int, int, int]:
    """Fewest edits between ``item`` and a passage of ``codes``, and the passage's start and end.

    Only diagonals ``low`` to ``low + width - 1`` are used.
    """
    verbatim = codes[max(low, 0) : max(low + width - 1 + len(item), 0)].tobytes().find(item.tobytes())
    if verbatim >= 0 and verbatim % item.itemsize == 0:
        begin = max(low, 0) + verbatim // item.itemsize
        return 0, begin, begin + len(item)
    far = len(item) + width + 1
    diagonals = np.arange(width)
    region = np.full(len(item) + width, -1, dtype=np.int64)
    a, b = max(low, 0), min(low + len(region), len(codes))
    region[a - low : b - low] = codes[a:b]
    cost, start = np.zeros(width, dtype=np.int64), diagonals.copy()
    for i, code in enumerate(item):
        straight = cost + (region[i : i + width] != code)
        skipped = np.append(cost[1:] + 1, far)
        start = np.where(straight <= skipped, start, np.append(start[1:], 0))
        # Characters of the text may be passed over: the least cost from any diagonal to the left.
        level = np.minimum(straight, skipped) - diagonals
        least = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == least, diagonals, 0))
        cost, start = least + diagonals, start[source]
    end = int(cost.argmin())
    return int(cost[end]), low + int(start[end]), low + len(item) + end


def short_leaks(index: ItemIndex, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text number, item and position of the first place of each short item in each text."""
    bounds = word_bounds(codes)
    for length, items in index.short.items():
        begins = np.flatnonzero(bounds[: len(codes) + 1 - length] & bounds[length:]) if length <= len(codes) else np.zeros(0, np.int64)
        number = np.searchsorted(starts, begins, side="right") - 1
        inside = begins + length <= starts[number + 1]
        begins, number, met = begins[inside], number[inside], set()
        hashes = window_hashes(codes, begins, length)
        for at in np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items)))).tolist():
            own = codes[begins[at] : begins[at] + length]
            for item, text in items[int(hashes[at])]:
                if (number[at], item) not in met and np.array_equal(own, text):
                    met.add((number[at], item))
                    yield int(number[at]), item, int(begins[at])


def leaks_in(index: ItemIndex, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
    """Text number, item, edits, start and end in the text of the best match of each leaked item."""
    for lo, hi in runs(texts):
        codes, starts, at = plain_codes(texts[lo:hi])
        text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts[lo:hi]])))
        for n, i, first in short_leaks(index, codes, starts) if index.short else ():
            last = first + index.chars[i] - 1
            yield lo + n, i, 0, int(at[first] - text_starts[n]), int(at[last] - text_starts[n]) + 1
        position, item, place = index.shared(codes)
        number = np.searchsorted(starts, position, side="right") - 1
        inside = position + Q <= starts[number + 1]
        position, item, place, number = position[inside], item[inside], place[inside], number[inside]
        if not len(position):
            continue
        offset = len(codes) + 1  # keeps diagonals positive
        step = index.edits[item] + 1
        band = (position - place + offset) // step
        pair = np.concatenate((number * len(index.ids) + item,) * 2)
        bands = np.concatenate((band, band - 1))
        span = int(bands.max()) + 2
        regions, counts = np.unique(pair * span + bands + 1, return_counts=True)
        pairs, bands = regions // span, regions % span - 1
        enough = counts >= index.least[pairs % len(index.ids)]
        best: dict[int, tuple[int, int, int]] = {}
        for p, b in zip(pairs[enough].tolist(), bands[enough].tolist(), strict=True):
            if p in best and best[p][0] == 0:
                continue
            n, i = divmod(p, len(index.ids))
            s = int(index.edits[i]) + 1
            own = codes[starts[n] : starts[n + 1]]
            found = banded_alignment(index.items[i], own, b * s - offset - int(starts[n]), 2 * s)
            if found[0] < s and (p not in best or found < best[p]):
                best[p] = found
        for p, (edits, a, b) in best.items():
            n, i = divmod(p, len(index.ids))
            own = at[starts[n] : starts[n + 1]]
            first, last = max(a, 0), min(b, len(own)) - 1
            yield lo + n, i, edits, int(own[first] - text_starts[n]), int(own[last] - text_starts[n]) + 1


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    edit_rate: float = 0.08,
    min_chars: int = 40,
    block_chars: int = 1_500_000,
) -> DataFrame:
    """One row per document and benchmark item that it holds: ``id_col``, ``item_id``, ``edits``, ``start``, ``end``, ``item_chars``.

    An item leaks if a passage matches it with at most ``edit_rate`` edits per
    character. Items of fewer than ``min_chars`` characters must stand there
    word for word; as ordinary text holds the shortest by chance, ``item_chars``
    tells how long an item is (in letters, digits and single spaces). Items
    without letters and digits, and nulls, are in no document. ``start`` and
    ``end`` place the best match in the text; repeated rows are each reported.
    Items are taken in blocks of about ``block_chars`` characters, one scan for
    each, so the index that a task holds stays near 100 MB whatever the benchmark's size.
    """
    items = texts_of(benchmark, item_col, item_text_col)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(chars) // block_chars
    rows = texts_of(docs, id_col, text_col)
    kind, item_kind = (df.schema["id"].dataType.simpleString() for df in (rows, items))
    schema = f"`{id_col}` {kind}, item_id {item_kind}, edits int, start int, end int, item_chars int"

    def scan(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([r.id for r in own], [r.text for r in own], edit_rate, min_chars)

        def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = list(leaks_in(index, frame["text"].tolist())) if index.ids else []
                columns = list(zip(*found, strict=True)) or [()] * 5
                yield pd.DataFrame(
                    {
                        id_col: frame["id"].iloc[list(columns[0])].to_numpy(),
                        "item_id": [index.ids[i] for i in columns[1]],
                        "edits": columns[2],
                        "start": columns[3],
                        "end": columns[4],
                        "item_chars": [index.chars[i] for i in columns[1]],
                    }
                )

        return rows.mapInPandas(find, schema)

    return reduce(DataFrame.unionAll, [scan(b) for b in range(blocks)])

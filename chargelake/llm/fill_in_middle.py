"""Texts rearranged so that a model learns to fill in a missing middle part.

A text is cut at two of its tokens' ends into prefix, middle and suffix, and
the middle is moved behind the other two. Finding the ends means counting
tokens, and corpora repeat themselves, so a text is first cut into chunks where
a rolling hash of the last characters says so: equal passages give equal
chunks, wherever they stand. Each task remembers a summary per chunk (token
ends inside, what its edges are made of). Adding summaries up counts a whole
text's tokens and tells which chunk holds a cut; only that chunk is searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import MIX, Memo, code_points, runs, texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Where a token ends before the text does: a solid character, then white space.
TOKEN_END = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D])")
WHITE = frozenset("\x20\x09\x0a\x0b\x0c\x0d")


def chunk_ends(flat: np.ndarray, bits: int = 8) -> np.ndarray:
    """Positions at which a chunk ends: where the hash of the last 16 code points has ``bits`` leading zeros.

    A position whose predecessor qualifies too doesn't count, so a run of one character is one chunk.
    """
    hashes = flat.astype(np.uint64) + np.uint64(1)
    for width in (1, 2, 4, 8):
        hashes[width:] = hashes[width:] * np.uint64(MIX[width % 3]) + (hashes[:-width] ^ hashes[:-width] >> np.uint64(29))
    chosen = hashes * np.uint64(MIX[0]) >> np.uint64(64 - bits) == 0
    chosen[1:] &= ~chosen[:-1]
    return np.flatnonzero(chosen) + 1


def summary(chunk: str) -> tuple[int, bool, bool]:
    """Token ends inside a chunk, and whether it begins with white space and ends with a solid character."""
    return len(TOKEN_END.findall(chunk)), chunk[0] in WHITE, chunk[-1] not in WHITE


class TokenCounter:
    """Counts tokens chunk by chunk, and remembers the summaries of chunks met before.

    A token is a run of solid characters with the white space before it, or the
    white space at a text's end.
    """

    #: Longer chunks, such as repetitive texts give, are counted anew each time.
    longest = 4096

    def __init__(self, remembered: int = 50_000):
        self.summaries = Memo(summary, remembered)

    def split(self, texts: list[str]) -> Iterator[tuple[list[str], list[int]]]:
        """Chunks of each text, and the number of token ends up to the end of each chunk.

        An end that falls between two chunks counts for the second.
        """
        flat, starts = code_points(texts)
        ends = chunk_ends(flat)
        for text, start, cuts in zip(texts, starts[:-1], np.split(ends, np.searchsorted(ends, starts[1:-1], side="right")), strict=True):
            inner = [c for c in (cuts - start).tolist() if 0 < c < len(text)]
            chunks = [text[a:b] for a, b in pairwise([0, *inner, len(text)])] if text else []
            counts, solid = [], False
            for chunk in chunks:
                inside, white_first, solid_last = self.summaries[chunk] if len(chunk) <= self.longest else summary(chunk)
                counts.append(inside + (solid and white_first))
                solid = solid_last
            yield chunks, list(accumulate(counts))


def cut_position(chunks: list[str], ends: list[int], tokens: int) -> int:
    """Number of characters in the first ``tokens`` tokens of a text given by its chunks."""
    if tokens == 0:
        return 0
    before = 0
    for i, chunk in enumerate(chunks):
        if ends[i] >= tokens:
            wanted = tokens - (ends[i - 1] if i else 0)
            if i and chunk[0] in WHITE and chunks[i - 1][-1] not in WHITE:
                wanted -= 1  # the end between the last chunk and this one
            return before + (next(islice(TOKEN_END.finditer(chunk), wanted - 1, None)).end() if wanted else 0)
        before += len(chunk)
    return before


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each row's whole text.

    ``rate`` of 100 texts are rearranged, and of these ``suffix_first`` of 100
    have the suffix before the prefix (form ``spm``, else ``psm``). Empty texts,
    nulls, and texts that hold one of the three markers stay as they are (form
    ``plain``, lengths null). All draws depend on the seed and the id alone, so
    repeated rows get equal results; a null id draws like an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = texts_of(docs, id_col, text_col).select("id", "text", *draws)

    def rearrange(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter()
        for frame in frames:
            texts, out = frame["text"].tolist(), []
            draws = frame[[f"draw{i}" for i in range(4)]].to_numpy().tolist()
            for lo, hi in runs(texts):
                for text, draw, (chunks, ends) in zip(texts[lo:hi], draws[lo:hi], counter.split(texts[lo:hi]), strict=True):
                    n = ends[-1] + 1 if text else 0
                    if not text or draw[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        out.append((n, "plain", None, None, text))
                        continue
                    first, last = sorted(len(text) if d % (n + 1) == n else cut_position(chunks, ends, d % (n + 1)) for d in draw[:2])
                    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:last], SUFFIX + text[last:]
                    spm = draw[3] % 100 < suffix_first
                    parts = (suffix, prefix, middle) if spm else (prefix, suffix, middle)
                    out.append((n, "spm" if spm else "psm", first, last - first, "".join(parts)))
            made = pd.DataFrame(out, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            made[["prefix_chars", "middle_chars"]] = made[["prefix_chars", "middle_chars"]].astype("Int64")
            made.insert(0, "id", frame["id"].to_numpy())
            yield made

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInPandas(rearrange, schema).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from.

    No part holds a marker, so the first one of each kind is where a part begins.
    """

    def part(start: str, stop: str | None) -> Column:
        after = F.substring(output, F.locate(start, output) + len(start), F.length(output))
        return F.substring_index(after, stop, 1) if stop else after

    middle = part(MIDDLE, None)
    return (
        F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
        .otherwise(output)
    )

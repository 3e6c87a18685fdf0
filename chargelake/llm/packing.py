"""Best-fit packing of token pieces into sequences by minimum bin slack.

Only the number of pieces of each length matters for which lengths share a
sequence, and there are at most ``capacity`` lengths. So Spark counts lengths,
the fullest combinations are found from these counts alone, and each piece
finds its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.llm.text import runs, texts_of
from chargelake.llm.tokens import word_encoder
from chargelake.session import materialize


def fullest(left: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """Lengths, each used at most as often as ``left`` has it, whose sum is the largest up to ``room``.

    Bit s of a set tells that a sum s is possible. A length's copies are added
    in groups of doubling size. Longer pieces are tried first.
    """
    reached, mask = 1, (1 << (room + 1)) - 1
    steps: list[tuple[int, int, int]] = []
    for length in lengths:
        if length > room:
            continue
        copies, group = min(left[length], room // length), 1
        while copies:
            group = min(group, copies)
            steps.append((reached, length, group))
            reached |= reached << (length * group) & mask
            copies, group = copies - group, group * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for before, length, group in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * group
            total -= length * group
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths (length to number), and how many sequences use each.

    Each is built on the longest piece left, filled by the fullest combination
    of the others, and repeated for as long as its pieces last.
    """
    left, plan = {k: n for k, n in counts.items() if n}, []
    lengths = sorted(left, reverse=True)
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        used: dict[int, int] = {longest: 1}
        for length in fullest(left, lengths, capacity - longest):
            used[length] = used.get(length, 0) + 1
        left[longest] += 1
        times = min(left[k] // n for k, n in used.items())
        for k, n in used.items():
            left[k] -= n * times
        plan.append((used, times))
        lengths = [k for k in lengths if left[k]]
    return plan


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` of each text's ids with ``end_id`` after them."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        for frame in frames:
            texts, out = frame["text"].tolist(), []
            for lo, hi in runs(texts):
                for i, ids in enumerate(encoder.encode(texts[lo:hi]), lo):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        out.append((i, piece, at // 4, len(own) // 4, crc32(own)))
            rows = pd.DataFrame(out, columns=["id", "piece", "start", "length", "ids_crc32"])
            rows["id"] = frame["id"].iloc[rows["id"].astype(int)].to_numpy()
            yield rows

    rows = texts_of(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = 256,
) -> DataFrame:
    """``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` per piece.

    A text's token ids (null: none) are followed by ``end_id``; only longer
    documents are cut, into pieces of ``capacity``. Pieces lie in their
    sequence without gaps. Repeated rows are packed as documents of their own.
    Pieces of one length are ranked in ``shards`` parts, so a length that most
    pieces have is not ranked by one task.
    """
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col)
    shard = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shards)).cast("int")
    pieces = materialize(pieces.withColumn("shard", shard))
    # At most capacity x shards rows, whatever the number of pieces.
    counts = pieces.groupBy("length", "shard").count().toPandas().sort_values(["length", "shard"])
    totals = counts.groupby("length")["count"].sum()
    before = (counts.groupby("length")["count"].cumsum() - counts["count"]).to_numpy()
    shard_keys = counts["length"].to_numpy() * shards + counts["shard"].to_numpy()

    # For each length, from which rank on it is used by which combination.
    taken, sequence, uses = dict.fromkeys(totals.index, 0), 0, []
    for used, times in packing_plan(totals.to_dict(), capacity):
        offset = 0
        for length, n in used.items():
            uses.append((length, taken[length], n, sequence, offset))
            taken[length] += n * times
            offset += length * n
        sequence += times
    use = np.array(sorted(uses), dtype=np.int64).reshape(-1, 5)
    use_keys = use[:, 0] << 48 | use[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length = frame["length"].to_numpy()
            rank = frame["rank"].to_numpy() - 1 + before[np.searchsorted(shard_keys, length * shards + frame["shard"].to_numpy())]
            _, first, n, sequence, offset = use[np.searchsorted(use_keys, length << 48 | rank, side="right") - 1].T
            frame["sequence_id"] = sequence + (rank - first) // n
            frame["offset"] = offset + (rank - first) % n * length
            yield frame.drop(columns=["shard", "rank"])

    order = Window.partitionBy("length", "shard").orderBy("id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order).cast("long"))
    kind = pieces.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInPandas(place, schema).withColumnRenamed("id", id_col)

"""Toxicity classifier: FTRL-proximal logistic regression over hashed words, n-grams and skip-grams.

A text is the set of its words, its pairs of neighbouring words and its pairs
with one or two words between them, each hashed to one of ``HASHED`` features.
Training visits labelled texts one by one; each coordinate has its own learning
rate, and the L1 penalty keeps all but the telling features at exactly zero. So
the model is a few hundred weights, whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import MIX, code_points, folded, mixed, runs, texts_of, word_hashes

BITS = 20
#: Number of hashed features; the bias has the index after them.
HASHED = 1 << BITS


def word_features(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first and number of texts, then text number and feature of each gram.

    Case and punctuation don't matter. Grams of a text may repeat.
    """
    for lo, hi in runs(texts):
        flat, starts = code_points(texts[lo:hi])
        words, begins, _ = word_hashes(folded("words")[flat])
        owner = np.searchsorted(starts, begins, side="right") - 1
        grams, owners = [words], [owner]
        for apart in (1, 2, 3):
            together = owner[apart:] == owner[:-apart]
            # Pairs with one and with two words between them are the same feature.
            pairs = mixed(words[:-apart] * np.uint64(MIX[0]) + words[apart:] + np.uint64(min(apart, 2)))
            grams.append(pairs[together])
            owners.append(owner[:-apart][together])
        yield lo, hi - lo, np.concatenate(owners), (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def distinct_features(number: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of text number and feature once, in order."""
    keys = np.unique(number << 32 | feature)
    return keys >> 32, keys & 0xFFFFFFFF


@dataclass
class ToxicityModel:
    """The features that have a weight, in order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Score of each text; one without words gets the score of the bias alone."""
        table = np.zeros(HASHED)
        table[self.features] = self.weights
        sums = np.full(len(texts), self.bias)
        for lo, size, number, feature in word_features(texts):
            telling = table[feature] != 0
            number, feature = distinct_features(number[telling], feature[telling])
            sums[lo : lo + size] += np.bincount(number, table[feature], minlength=size)
        return 1 / (1 + np.exp(-sums.clip(-500, 500)))


def follow_the_leader(rows: list[np.ndarray], toxic: np.ndarray, rate: float, l1: float, passes: int, seed: int) -> np.ndarray:
    """Weights of all features and the bias, from ``passes`` over the rows in random order.

    A coordinate keeps the sum of its adjusted gradients (``pull``) and of their
    squares (``seen``); its weight follows from these two, and is zero while
    ``pull`` stays within the penalty ``l1``.
    """
    pull, seen = np.zeros(HASHED + 1), np.zeros(HASHED + 1)
    rows = [np.append(row, HASHED) for row in rows]

    def weights(at: np.ndarray | slice) -> np.ndarray:
        beyond = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - l1, 0)
        return -beyond * rate / (1 + np.sqrt(seen[at]))

    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-w.sum().clip(-500, 500))) - toxic[i]
            before = seen[at]
            seen[at] = before + error * error
            pull[at] += error - (np.sqrt(seen[at]) - np.sqrt(before)) / rate * w
    return weights(slice(None))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 6000,
    rate: float = 2.0,
    l1: float = 8.0,
    passes: int = 5,
    seed: int = 7,
) -> ToxicityModel | None:
    """Fit the classifier on at most ``max_rows`` labelled texts of each class, drawn by a hash of their id.

    ``labels`` holds ``id_col`` and ``label_col`` (1 toxic, 0 not; null: left
    out). An id labelled both ways counts as toxic; of several texts with one id
    the first in order counts. None if the labelled texts are of one class only.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    drawn = [known.where(F.col("label") == side).orderBy(F.xxhash64("id"), "id").limit(max_rows) for side in (0, 1)]

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lo, size, number, feature in word_features(frame["text"].tolist()):
                number, feature = distinct_features(number, feature)
                sets = np.split(feature.astype(np.int32), np.searchsorted(number, np.arange(1, size)))
                part = frame.iloc[lo : lo + size]
                yield pd.DataFrame({"id": part["id"].astype(str), "label": part["label"], "features": sets})

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame(columns=["id", "label", "features"]), *frames])
        sample["order"] = sample["features"].map(bytes)
        sample = sample.sort_values(["id", "order"]).drop_duplicates("id")
        toxic = sample["label"].to_numpy(dtype=float)
        if len(set(toxic)) == 2:
            weights = follow_the_leader(list(sample["features"]), toxic, rate, l1, passes, seed)
            kept = np.append(np.flatnonzero(weights[:-1]), HASHED)
            yield pd.DataFrame({"feature": kept, "weight": weights[kept]})

    # Both are bounded by max_rows: the labels sent to every task, and the texts that one task learns from.
    labelled = texts_of(docs, id_col, text_col).join(F.broadcast(drawn[0].unionAll(drawn[1])), "id")
    sample = labelled.mapInPandas(features, "id string, label int, features array<int>").repartition(1)
    weights = sample.mapInPandas(fit, "feature int, weight double").toPandas().sort_values("feature")
    if weights.empty:
        return None
    return ToxicityModel(weights["feature"].to_numpy()[:-1], weights["weight"].to_numpy()[:-1], weights["weight"].iloc[-1])


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Score (0 to 1, higher: likelier toxic) of a whole text.

    Null counts as empty; an empty text gets the score of the bias alone.
    Without a model every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch.tolist()))

    return score(F.coalesce(text.cast("string"), F.lit("")))

"""Text quality classifier: naive Bayes support vectors over character n-grams.

A text is the set of its hashed character trigrams, case kept and digits
alike, and of marks for word n-grams that say one word over and over. Each trigram's indicator is scaled by the log ratio of its frequency in
good and in bad texts, and a linear model with hinge loss is fitted to these
scaled indicators by dual coordinate descent. The margin becomes a score from
0 to 1 by a logistic curve fitted on texts kept out of the descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import MIX, code_points, runs, texts_of, word_hashes

#: Number of hashed trigrams.
HASHED = 1 << 18
#: After the trigrams: the marks for one word 2, 3, 4 and 5 times in a row, and the bias, always on.
REPEATS = 4
BIAS = HASHED + REPEATS


def trigram_sets(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first, text number and feature of each distinct trigram.

    Each text has the bias feature, so none is without features.
    """
    digits = np.arange(ord("0"), ord("9") + 1)
    for lo, hi in runs(texts):
        flat, starts = code_points(texts[lo:hi])
        codes = flat.astype(np.uint64)
        codes[(codes >= digits[0]) & (codes <= digits[-1])] = digits[0]
        grams = codes.copy()
        for back in (1, 2):
            grams[back:] += codes[:-back] << np.uint64(21 * back)
        grams *= np.uint64(MIX[0])
        number = np.repeat(np.arange(hi - lo, dtype=np.uint64), np.diff(starts))
        # Trigrams begin at a text's third character: no n-gram spans two texts.
        inside = np.arange(len(flat)) - np.repeat(starts[:-1], np.diff(starts)) >= 2
        keys = number << np.uint64(32) | grams >> np.uint64(64 - 18)
        bias = np.arange(hi - lo, dtype=np.uint64) << np.uint64(32) | np.uint64(BIAS)
        keys = np.sort(np.concatenate((keys[inside], repeats(flat, number), bias)))
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        yield lo, (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def repeats(flat: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Keys of the marks for repeated words; ``number`` is the text number at each code point."""
    words, starts, _ = word_hashes(np.where(flat > 32, flat, 0))
    owner = number[starts]
    again = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))[: len(words)]
    found, run = [], again
    for times in range(REPEATS):
        found.append(np.unique(owner[run]) << np.uint64(32) | np.uint64(HASHED + times))
        run = run & np.append(False, run[:-1])[: len(words)]
    return np.concatenate(found)


@dataclass
class QualityModel:
    """Weight of each trigram's indicator, and the logistic curve of the margin."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, texts: list[str]) -> np.ndarray:
        out = np.zeros(len(texts))
        for lo, number, feature in trigram_sets(texts):
            sizes = np.bincount(number)
            out[lo : lo + len(sizes)] = np.bincount(number, self.weights[feature]) / np.sqrt(sizes)
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.margins(texts) + self.offset).clip(-500, 500)))


def hinge_descent(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: np.ndarray, passes: int, seed: int) -> np.ndarray:
    """Weights of a linear hinge-loss model over scaled indicators, by dual coordinate descent.

    Row i's features are ``scale`` at its indices over the square root of their
    number; ``y`` is 1 or -1; ``cost`` bounds each dual variable.
    """
    w, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[r] / np.sqrt(len(r)) for r in rows]
    norms = np.array([v @ v for v in values])
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in draw.permutation(len(rows)):
            if norms[i] == 0:
                continue
            gradient = y[i] * (w[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * y[i] * values[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return w


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope (never negative) and offset of the logistic curve of labels over margins."""
    x, slope, offset = margins / (margins.std() or 1.0), 1.0, 0.0
    # Labels drawn slightly together keep the curve finite when the classes separate.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-(slope * x + offset).clip(-30, 30)))
        g, h = p - target, p * (1 - p) + 1e-9
        hessian = np.array([[h @ (x * x) + 1e-6, h @ x], [h @ x, h.sum() + 1e-6]])
        step = np.linalg.solve(hessian, [g @ x, g.sum()])
        slope, offset = slope - step[0], offset - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return max(slope, 0.0) / (margins.std() or 1.0), offset


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 8000,
    cost: float = 1.0,
    passes: int = 30,
    seed: int = 7,
) -> QualityModel | None:
    """Fit the classifier on at most ``max_rows`` labelled texts, drawn by a hash of their id.

    ``labels`` holds ``id_col`` and ``label_col`` (1 good, 0 bad; null: left
    out). Four fifths fit the model, the rest its logistic curve. None if the
    drawn labels hold one class only.
    """
    drawn = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lo, number, feature in trigram_sets(frame["text"].tolist()):
                sets = np.split(feature.astype(np.int32), np.flatnonzero(np.diff(number)) + 1)
                part = frame.iloc[lo : lo + len(sets)]
                yield pd.DataFrame({"id": part["id"].astype(str), "label": part["label"], "features": sets})

    # The drawn labels are at most max_rows rows, so they can go to every task.
    labelled = texts_of(docs, id_col, text_col).join(F.broadcast(drawn), "id")
    sample = labelled.mapInPandas(features, "id string, label int, features array<int>").toPandas()
    sample = sample.drop_duplicates("id").sort_values("id", ignore_index=True)
    good = sample["label"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    rows = [np.asarray(r) for r in sample["features"]]
    fit = np.random.default_rng(seed).random(len(rows)) < 0.8
    if len(set(good[fit])) < 2 or len(set(good[~fit])) < 2:
        fit[:] = True
    chosen = [rows[i] for i in np.flatnonzero(fit)]
    seen = [
        1.0 + np.bincount(np.concatenate([r for r, g in zip(chosen, good[fit], strict=True) if g == side]), minlength=BIAS + 1)
        for side in (True, False)
    ]
    ratio = np.log(seen[0] / seen[0].sum()) - np.log(seen[1] / seen[1].sum())
    ratio[BIAS] = 1.0
    share = good[fit].mean()
    costs = cost * np.where(good[fit], 0.5 / share, 0.5 / (1 - share))
    w = hinge_descent(chosen, ratio, np.where(good[fit], 1.0, -1.0), costs, passes, seed)
    weights = (w * ratio).astype(np.float32)
    rest = np.flatnonzero(~fit) if not fit.all() else np.arange(len(rows))
    margins = np.array([weights[rows[i]].sum() / np.sqrt(len(rows[i])) for i in rest])
    return QualityModel(weights, *logistic_curve(margins, good[rest]))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Score (0 to 1, higher: likelier good) of a whole text.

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

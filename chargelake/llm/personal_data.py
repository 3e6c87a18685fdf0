"""Personal data in texts: exact patterns, and a skip-chain random field that adds to them.

Patterns find e-mail and IP addresses, card and phone numbers. They miss what
is written a little differently. So every token with a digit or an ``@`` is a
node of a conditional random field with a label (none or one of the kinds).
Neighbouring tokens are linked, and so are tokens that repeat or resemble an
earlier one however far away; loopy message passing over these links makes one
document's labels agree. The field is fitted on the patterns' own findings.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelake.llm.text import runs, texts_of

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Digits are taken as a whole, from the first of a run on: the same matches, in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
MAYBE = re.compile("[0-9@]")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, longest, non-overlapping addresses: a local part, ``@`` and a dotted domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind. A match that fails its check is not retried."""
    if not MAYBE.search(text):
        return []
    found = [Span(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) < 4 and int(p) < 256 for p in parts):
            found.append(Span(m.start(), 1, m.end()))
    for kind, pattern, fewest, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() < 200 else m[0].translate(DIGITS_ONLY)
            if fewest <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append(Span(m.start(), kind, m.end()))
    return sorted(found)


DIGITS_ONLY = dict.fromkeys(map(ord, " ().-+"))


@dataclass
class Graph:
    """Tokens of many texts with their hashed features, and typed links between them.

    Links of type 0 join neighbours, 1 repeated tokens and 2 tokens of one shape.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    links: np.ndarray


FEATURE_BITS = 12


def token_graph(texts: list[str]) -> Graph:
    """The graph of all tokens with a digit or ``@``. A token links to the last like it: links stay few."""
    where, features, links = [], [], []
    for number, text in enumerate(texts):
        if not MAYBE.search(text):
            continue
        last: dict[tuple, int] = {}
        previous_end = -2
        for m in CANDIDATE.finditer(text):
            token = m[0].strip(".,;:!?\"'<>[]{}")
            start = m.start() + m[0].find(token)
            end, node = start + len(token), len(where)
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "0", token[:64]))
            before, after = text[max(start - 24, 0) : start].split(), text[end : end + 24].split()
            digits = min(sum(map(str.isdigit, token[:64])), 20)
            own = (
                "bias",
                f"shape {shape}",
                f"digits {digits}",
                f"first {token[:1] if not token[:1].isalnum() else '-'}",
                f"at {token.count('@')} dots {min(token.count('.'), 4)}",
                f"before {before[-1].lower() if before else ''}",
                f"after {after[0].lower() if after else ''}",
            )
            features.append([crc32(f.encode("utf-8", "surrogatepass")) >> (32 - FEATURE_BITS) for f in own])
            if m.start() - previous_end <= 1:
                links.append((node - 1, node, 0))
            previous_end = m.end()
            for kind, key in ((1, token.lower()), (2, shape)):
                if len(token) >= 7:
                    if (kind, key) in last:
                        links.append((last[kind, key], node, kind))
                    last[kind, key] = node
            where.append((number, start, end))
    table = np.array(where, dtype=np.int64).reshape(-1, 3)
    return Graph(*table.T, np.array(features, dtype=np.int64).reshape(-1, 7), np.array(links, dtype=np.int64).reshape(-1, 3))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class EntityField:
    """Label weights of features, and of label pairs for each type of link."""

    unary: np.ndarray
    pairs: np.ndarray

    @classmethod
    def blank(cls) -> EntityField:
        labels = len(KINDS) + 1
        return cls(np.zeros((1 << FEATURE_BITS, labels)), np.zeros((3, labels, labels)))

    def marginals(self, graph: Graph, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each token, and of each link's label pairs, by loopy message passing."""
        own = self.unary[graph.features].sum(axis=1)
        a, b, kind = graph.links.T
        potential = self.pairs[kind]
        forward, backward = np.zeros((2, len(a), own.shape[1]))
        for _ in range(rounds if len(a) else 0):
            belief = self.gathered(own, a, b, forward, backward)
            to_b = log_sum((belief[a] - backward)[:, :, None] + potential, 1)
            to_a = log_sum((belief[b] - forward)[:, None, :] + potential, 2)
            forward = (forward + to_b - log_sum(to_b, 1)[:, None]) / 2
            backward = (backward + to_a - log_sum(to_a, 1)[:, None]) / 2
        belief = self.gathered(own, a, b, forward, backward)
        joint = (belief[a] - backward)[:, :, None] + (belief[b] - forward)[:, None, :] + potential
        joint = np.exp(joint - joint.max(axis=(1, 2), initial=-np.inf, keepdims=True))
        single = np.exp(belief - log_sum(belief, 1)[:, None])
        return single, joint / joint.sum(axis=(1, 2), keepdims=True)

    @staticmethod
    def gathered(own, a, b, forward, backward) -> np.ndarray:
        columns = [
            np.bincount(b, forward[:, k], len(own)) + np.bincount(a, backward[:, k], len(own)) for k in range(own.shape[1])
        ]
        return own + np.stack(columns, axis=1)


def labelled(graph: Graph, spans: list[list[Span]]) -> np.ndarray:
    """Label of each token: 1 + the kind of a pattern's span that overlaps it, else 0."""
    out = np.zeros(len(graph.text), dtype=np.int64)
    first = np.searchsorted(graph.text, np.arange(len(spans) + 1))
    for number, own in enumerate(spans):
        lo, hi = first[number], first[number + 1]
        for span in own:
            inside = (graph.start[lo:hi] < span.end) & (graph.end[lo:hi] > span.start)
            out[lo:hi][inside] = span.kind + 1
    return out


def fit_field(texts: list[str], steps: int = 60, rate: float = 0.3, decay: float = 1e-3) -> EntityField:
    """Fit the field's weights to the patterns' findings by gradient steps on the likelihood."""
    field, graph = EntityField.blank(), token_graph(texts)
    if not len(graph.text):
        return field
    truth = labelled(graph, [pattern_spans(t) for t in texts])
    a, b, kind = graph.links.T
    seen = np.eye(len(KINDS) + 1)[truth]
    sums = [np.zeros_like(field.unary), np.zeros_like(field.pairs)]
    for _ in range(steps):
        single, joint = field.marginals(graph)
        slope_unary = np.stack(
            [np.bincount(graph.features.ravel(), np.repeat((seen - single)[:, k], graph.features.shape[1]), len(field.unary)) for k in range(seen.shape[1])],
            axis=1,
        )
        joint = -joint
        joint[np.arange(len(a)), truth[a], truth[b]] += 1
        slope_pairs = np.stack([joint[kind == k].sum(axis=0) for k in range(3)])
        for weights, slope, total in ((field.unary, slope_unary, sums[0]), (field.pairs, slope_pairs, sums[1])):
            slope -= decay * len(truth) * weights
            total += slope**2
            weights += rate * slope / (np.sqrt(total) + 1e-9)
    return field


def found_spans(texts: list[str], field: EntityField, sure: float) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and all spans with those the field adds."""
    base = [pattern_spans(t) for t in texts]
    graph = token_graph(texts)
    added: list[list[Span]] = [[] for _ in texts]
    if len(graph.text):
        single, _ = field.marginals(graph)
        kinds = single.argmax(axis=1)
        for i in np.flatnonzero((kinds > 0) & (single.max(axis=1) >= sure)):
            number, start, end, kind = int(graph.text[i]), int(graph.start[i]), int(graph.end[i]), int(kinds[i]) - 1
            own, new = base[number], added[number]
            near = bisect_left(own, (end,))
            if end == start or any(s.end > start for s in own[max(near - len(KINDS), 0) : near]):
                continue
            if new and new[-1].kind == kind and texts[number][new[-1].end : start].isspace():
                start = new.pop().start
            new.append(Span(start, kind, end))
    return [(own, sorted(own + new)) for own, new in zip(base, added, strict=True)]


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def learn_entities(docs: DataFrame, text_col: str = "text", max_rows: int = 2000, max_chars: int = 20_000) -> EntityField:
    """Fit the field on at most ``max_rows`` different texts of up to ``max_chars`` characters that hold a digit or ``@``.

    The texts with the smallest hashes are drawn. A bound on the hash, taken
    from the number of different texts, leaves about twice as many as needed,
    so what the tasks send to the driver does not grow with the documents.
    """
    text = F.col(text_col)
    usable = docs.where(text.rlike("[0-9@]") & (F.length(text) <= max_chars)).select(
        text.alias("text"), F.xxhash64(text).alias("hash")
    )
    different = usable.agg(F.approx_count_distinct("hash")).first()[0]
    if different > 2 * max_rows:
        usable = usable.where(F.col("hash") < int(2**64 * 2 * max_rows / different) - 2**63)
    drawn = usable.dropDuplicates(["hash"]).orderBy("hash").limit(max_rows).collect()
    return fit_field([r.text for r in drawn])


def personal_data(docs: DataFrame, field: EntityField, id_col: str = "doc_id", text_col: str = "text", sure: float = 0.95) -> DataFrame:
    """Counts and places of personal data in each row's whole text (null: empty).

    Returns ``id_col``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``base_sha256`` for what the patterns find; ``spans`` with what the field
    adds at a probability of ``sure`` or more. Spans read ``kind:start:end`` in
    code points, by start and then kind. Repeated rows are each searched.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, out = frame["text"].tolist(), []
            for lo, hi in runs(texts):
                for base, spans in found_spans(texts[lo:hi], field, sure):
                    counts = [sum(s.kind == k for s in base) for k in range(len(KINDS))]
                    out.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
            columns = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            yield pd.concat([frame[["id"]].reset_index(drop=True), pd.DataFrame(out, columns=columns)], axis=1)

    rows = texts_of(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return rows.mapInPandas(search, schema).withColumnRenamed("id", id_col)

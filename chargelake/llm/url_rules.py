"""URL allow and block rules by a sorted sweep over reversed hosts.

A host's labels in reverse order make every rule for a host and its subdomains
an interval of keys, and such intervals nest. Rules and URLs are walked in key
order, keeping the stack of rules whose interval is open. Each batch of URLs is
sorted and swept where it lies, so no URL moves between machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Host part in lower case (ASCII): what follows the first ``://``, up to ``/``, ``?``, ``#`` or the end."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path part: from the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> tuple[str, ...]:
    """Labels from the last to the first: a host's key starts with the key of each parent domain."""
    return tuple(reversed(host.split(".")))


def sweep(rules: list[tuple[tuple[str, ...], list[Rule]]], hosts: list[str], paths: list[str]) -> list[Rule | None]:
    """The rule of each URL: the most specific host, then the longest path.

    ``rules`` are sorted by host key, with the rules of a host by falling path length.
    """
    keys = [host_key(h) for h in hosts]
    out: list[Rule | None] = [None] * len(hosts)
    following, stack = 0, []
    for i in sorted(range(len(keys)), key=keys.__getitem__):
        key = keys[i]
        while following < len(rules) and rules[following][0] <= key:
            opened = rules[following]
            while stack and opened[0][: len(stack[-1][0])] != stack[-1][0]:
                stack.pop()
            stack.append(opened)
            following += 1
        while stack and key[: len(stack[-1][0])] != stack[-1][0]:
            stack.pop()
        out[i] = next((r for _, own in reversed(stack) for r in own if paths[i].startswith(r.path)), None)
    return out


def judge_urls(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` (host and path; null: none fits) and ``verdict`` per row.

    A null URL, or one without ``://``, has an empty host and path. Where no
    rule fits, the verdict is ``otherwise``. Of rules equal in host and path
    the first counts. Repeated rows are each judged.
    """
    by_host: dict[tuple[str, ...], dict[str, Rule]] = {}
    for rule in rules:
        by_host.setdefault(host_key(rule.host.lower()), {}).setdefault(rule.path, rule)
    ordered = [(k, sorted(by_host[k].values(), key=lambda r: -len(r.path))) for k in sorted(by_host)]

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = sweep(ordered, frame["host"].tolist(), frame["path"].tolist())
            frame["rule"] = [r and r.host + r.path for r in found]
            frame["verdict"] = [r.verdict if r else otherwise for r in found]
            yield frame

    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    judged = rows.mapInPandas(judge, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_col)

"""Allow and block rules for URLs, by host and path.

The rules form a trie: first the labels of the host from the last to the
first, then the segments of the path.  A rule fits its host and all
subdomains of it, and every path that starts with the rule's path.  Of the
rules that fit a URL, the longest decides.  A URL that none fits gets the
default verdict, and so does one without a host.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HERE = None  # key under which a node holds the unfinished last segments of its rules


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def rule_trie(rules: Iterable[UrlRule]) -> dict:
    """Nested dicts keyed by ("host", label) and ("path", segment).

    A path's last segment may go on in the URL (`/en/1` fits `/en/12`), so it
    is kept as a prefix beside the node of the segments before it.
    """
    root: dict = {}
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.setdefault(("host", label), {})
        *whole, last = (rule.path or "/").split("/")[1:]
        for segment in whole:
            node = node.setdefault(("path", segment), {})
        node.setdefault(HERE, []).append((last, rule))
    return root


def longest_rule(trie: dict, host: str, path: str) -> UrlRule | None:
    """The longest rule that fits; of equally long ones, the one with the longer host."""
    found: list[UrlRule] = []
    segments = path.split("/")[1:]

    def along_path(node: dict) -> None:
        for segment in segments:
            found.extend(rule for last, rule in node.get(HERE, ()) if segment.startswith(last))
            node = node.get(("path", segment))
            if node is None:
                return

    node = trie
    for label in reversed(host.split(".")):
        node = node.get(("host", label))
        if node is None:
            break
        along_path(node)
    return max(found, key=lambda rule: (len(rule.name), len(rule.host)), default=None)


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(rows: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule (null if none fits) and verdict to `rows`.

    Columns of those names are replaced.  The rules are a list held by the
    caller, so the trie sent to the tasks is as small as that list.
    """
    trie = rows.sparkSession.sparkContext.broadcast(rule_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        best = [longest_rule(trie.value, host, path) for host, path in zip(hosts, paths)]
        return pd.DataFrame({"rule": [rule and rule.name for rule in best],
                             "verdict": [("allow" if rule.allow else "block") if rule else default for rule in best]})

    parts = rows.withColumns({"host": url_host(rows[url]), "path": url_path(rows[url])})
    kept = [parts[c] for c in parts.columns if c not in ("rule", "verdict")]
    return parts.select(*kept, decide("host", "path").alias("judged_url")).select(
        *(c for c in parts.columns if c not in ("rule", "verdict")), "judged_url.*")

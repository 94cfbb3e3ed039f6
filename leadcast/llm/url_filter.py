"""Allow and block lists for web addresses, matched with one trie.

A rule is a host and a path prefix. The trie's first levels are host labels read from
the right (``com``, ``example``, ``www``), so one walk meets every rule whose host covers
the address. Each host node holds a second trie over path segments. The longest matching
rule decides, whether it allows or blocks; if equally long rules disagree, block wins.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Host, path prefix and verdict of the filter that the page query applies.
PAGE_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

RESULT = "struct<host:string,path:string,rule:string,verdict:string>"
_SEGMENT = re.compile(r"[^/]*/|[^/]+")
_HOST_END = re.compile(r"[/?#]")
_PATH_END = re.compile(r"[?#]")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = _HOST_END.search(rest)
    cut = end.start() if end else len(rest)
    host = rest[:cut].encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return host, _PATH_END.split(rest[cut:], maxsplit=1)[0]


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None  # on host nodes: the trie of their path rules
    verdict: str | None = None  # on path nodes: the rule that ends here
    partial: dict[str, str] = field(default_factory=dict)  # rules that end inside a segment


class UrlTrie:
    """Longest-match lookup over (host, path prefix, verdict) rules."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = _Node()
        for host, path, verdict in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"unknown verdict {verdict!r} of rule {host}{path}")
            node = self.root
            for label in reversed(host.lower().split(".")) if host else ():
                node = node.children.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            self._add_path(node.paths, path, verdict)

    @staticmethod
    def _add_path(node: _Node, path: str, verdict: str) -> None:
        for segment in _SEGMENT.findall(path):
            if not segment.endswith("/"):
                if node.partial.get(segment) != BLOCK:
                    node.partial[segment] = verdict
                return
            node = node.children.setdefault(segment, _Node())
        if node.verdict != BLOCK:
            node.verdict = verdict

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule (as host plus path) that fits, with its verdict."""
        best: tuple[int, bool, str, str] | None = None
        labels = host.split(".") if host else []
        segments = _SEGMENT.findall(path)
        node = self.root
        for depth in range(len(labels) + 1):
            if node.paths:
                name = ".".join(labels[len(labels) - depth:])
                for prefix, verdict in self._path_matches(node.paths, segments):
                    rule = name + prefix
                    found = (len(rule), verdict == BLOCK, rule, verdict)
                    best = max(best, found) if best else found
            if depth == len(labels) or not (node := node.children.get(labels[-1 - depth])):
                break
        return (best[2], best[3]) if best else None

    @staticmethod
    def _path_matches(node: _Node, segments: list[str]) -> Iterable[tuple[str, str]]:
        prefix = ""
        for i in range(len(segments) + 1):
            if node.verdict:
                yield prefix, node.verdict
            if i == len(segments):
                return
            for part, verdict in node.partial.items():
                if segments[i].startswith(part):
                    yield prefix + part, verdict
            if not (node := node.children.get(segments[i])):
                return
            prefix += segments[i]


def url_verdict(spark: SparkSession, url: Column, rules: Iterable[tuple[str, str, str]], default: str = ALLOW,
                max_trie_mb: int = 200) -> Column:
    """Struct of host, path, deciding rule and verdict for an address column.

    Addresses that no rule fits get ``default`` and a null rule. So do nulls and strings
    without ``://``, whose host and path are empty. The trie is broadcast; a rule list
    whose trie is over ``max_trie_mb`` is refused. Apply such a list in parts: judge by
    each part and keep the longest rule.
    """
    trie = UrlTrie(rules)
    if len(pickle.dumps(trie)) > max_trie_mb << 20:
        raise ValueError(f"the rule trie is over {max_trie_mb} MB; apply the rules in parts")
    shared = spark.sparkContext.broadcast(trie)

    @F.arrow_udf(RESULT)
    def judge(urls: pa.Array) -> pa.Array:
        match, rows = shared.value.match, []
        for url in urls.to_pylist():
            host, path = split_url(url)
            rule, verdict = match(host, path) or (None, default)
            rows.append((host, path, rule, verdict))
        columns = zip(*rows) if rows else ([], [], [], [])
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns],
                                          ["host", "path", "rule", "verdict"])

    return judge(url)


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every crawled page, by :data:`PAGE_RULES`."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    judged = pages.select("page_id", url_verdict(spark, F.col("url"), PAGE_RULES).alias("judged"))
    return judged.select("page_id", "judged.*")

"""Allowing and blocking urls by host and path.

Rules are kept in a trie: first the labels of the host from the right, then the segments of the
path. Walking it with a url finds every rule that fits, and the longest one decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Every task holds the rules; above this many, join the urls with a table of rules instead.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    """``verdict`` is "allow" or "block"; the rule fits ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: The crawl's own list.
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


class RuleTrie:
    """Nested dictionaries; a node's key ``None`` leads to the paths of the host that ends there.

    In a path trie, whole segments lead on, and ``None`` holds rules by the start of their last segment.
    Of two rules with the same host and path the blocking one holds.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in sorted(rules, reverse=True):
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(None, {})
            *segments, last = rule.path.split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            node.setdefault(None, {}).setdefault(last, rule)

    def find(self, host: str, path: str) -> Rule | None:
        """The rule with the longest host that fits, and of those the one with the longest path."""
        node, found = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                found = self._longest_path(node[None], path.split("/")) or found
        return found

    @staticmethod
    def _longest_path(node: dict, segments: list[str]) -> Rule | None:
        found = None
        for segment in segments:
            ends = node.get(None, {})
            fitting = [end for end in ends if segment.startswith(end)]
            if fitting:
                found = ends[max(fitting, key=len)]
            node = node.get(segment)
            if node is None:
                break
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = RULES, default: str = "allow") -> DataFrame:
    """Verdict on the url of every row of ``pages`` (page_id, url), with no shuffle.

    Returns page_id, host, path, rule (host and path of the rule that decided, null if none fits) and
    verdict ("allow" or "block"; ``default`` where no rule fits, as for null, empty and malformed urls).
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are too many to hold in every task")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.find(h, p) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r and r.host + r.path for r in found], pa.string()),
                 pa.array([r.verdict if r else default for r in found], pa.string())],
                names=[*batch.schema.names, "rule", "verdict"])

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    kind = urls.schema["page_id"].dataType.simpleString()
    return urls.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on every url of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))

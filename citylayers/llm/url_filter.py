"""URL allow and block rules, looked up in one trie of reversed host labels and path segments.

The deepest rule on a URL's way through the trie decides, so an allow entry for part of a
blocked domain wins over the block entry and the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.llm.text import ascii_lower

#: Rules are sent to every executor; a longer list belongs in a table joined by host.
MAX_RULES = 1_000_000


class RuleTrie:
    """Longest-match look-up of (host, path) rules.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path.
    More host labels win over fewer, then the longer path; of two entries for the same place the
    later one counts.
    """

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.lower().split(".")) if host else ():
                node = node.setdefault(label, {})
            *whole, rest = path.split("/")
            node = node.setdefault("/", {})  # no host label holds a slash
            for segment in whole:
                node = node.setdefault(segment, {})
            # what follows the last slash may be the start of a longer segment
            node.setdefault("*/", {})[rest] = (host + path, verdict)

    @staticmethod
    def _in_paths(node: dict, path: str) -> tuple[str, str] | None:
        found, segments = None, path.split("/")
        for k, segment in enumerate(segments):
            ends = node.get("*/", {})
            fits = [end for end in ends if segment.startswith(end)]
            if fits:
                found = ends[max(fits, key=len)]
            if k == len(segments) - 1 or segment not in node:
                break
            node = node[segment]
        return found

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that fits, or None."""
        node, found = self.root, None
        if "/" in node:
            found = self._in_paths(node["/"], path)
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                found = self._in_paths(node["/"], path) or found
        return found


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add columns ``host``, ``path``, ``rule`` and ``verdict`` to the pages; existing ones are replaced.

    ``rules`` holds (host, path, verdict) entries.  The host is what follows the first ``://`` up
    to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; the path goes on to ``?``, ``#`` or the
    end.  Null URLs and those without ``://`` have an empty host and path.  A URL that no rule
    fits has a null rule and the default verdict.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are too many to send to every executor; the limit is {MAX_RULES}")
    spark = pages.sparkSession
    shared = spark.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("struct<rule string, verdict string>")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = shared.value
        for hosts, paths in parts:
            found = [trie.find(h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype="object")

    url = F.col(f"`{url_column}`")
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    host = ascii_lower(host)
    split = pages.withColumns({"host": host, "path": path})
    return split.withColumn("_judged", judged("host", "path")).withColumns(
        {"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}
    ).drop("_judged")

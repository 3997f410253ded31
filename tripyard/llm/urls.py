"""Allow and block rules for URLs, by host and path.

Hosts are written backwards by label (`org.example.www.`), so that a host and all its
subdomains are one interval of sorted keys. URLs are dealt out by ranges of their keys and
sorted; a sweep over URLs and sorted rules together keeps the stack of rules whose intervals
are open. Ranges can end between URLs of one host, so a frequent host fills many tasks.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.decontamination import CAPITALS, SMALL

BLOCKED_WORDS = ("adult", "bet", "bets", "casino", "poker", "porn", "pills", "viagra", "xxx")
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def host_of(url: Column) -> Column:
    """The part between `://` and the next `/`, `?`, `#` or the end, A-Z in lower case; empty without `://`."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """The part behind the host up to `?`, `#` or the end; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """A host's labels in reverse order, each with a dot behind it, so that a subdomain's key begins with its parent's."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class Rules:
    """Sorted rules and the stack of those whose host intervals hold the key reached last."""

    def __init__(self, rules: list[tuple[str, str, str, str]]):
        self.hosts: dict[str, dict[str, tuple[str, str]]] = {}
        for key, path, rule, verdict in rules:
            self.hosts.setdefault(key, {})[path] = (rule, verdict)
        self.keys = sorted(self.hosts)
        self.next = 0
        self.open: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def move_to(self, key: str) -> None:
        """Open and close intervals up to `key`; keys must come in order."""
        while self.next < len(self.keys) and self.keys[self.next] <= key:
            host = self.keys[self.next]
            self.close_for(host)
            paths = self.hosts[host]
            self.open.append((host, paths, sorted({len(p) for p in paths})))
            self.next += 1
        self.close_for(key)

    def close_for(self, key: str) -> None:
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()

    def longest(self, path: str) -> tuple[str | None, str | None]:
        """The open rule with the most characters whose path begins `path`."""
        fits = [(len(host) + n, len(host), paths[path[:n]]) for host, paths, sizes in self.open for n in sizes if path[:n] in paths]
        return max(fits)[2] if fits else (None, None)


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_words: tuple[str, ...] = BLOCKED_WORDS, block: int = 500_000) -> DataFrame:
    """Per row of `pages` (page_id, url): page_id, host, path, rule and verdict.

    `rules` has rule (host and beginning of the path, such as `example.org/en/`) and verdict.
    A rule fits its host and all subdomains where the path begins with the rule's; the
    longest one wins, of equally long ones that with the longer host. Without a rule, a host
    that has one of `blocked_words` between dots and hyphens is blocked, any other allowed.
    Null URLs have an empty host and path. Other columns of `pages` are ignored. At most
    `block` rules are broadcast at once; more take further sweeps over the sorted URLs.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    none = F.lit(None).cast("string")
    judged = (
        urls.withColumns({"key": host_key(F.col("host")), "rule": none, "verdict": none})
        .repartitionByRange("key", "path", "page_id")
        .sortWithinPartitions("key", "path", "page_id")
    )
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    keyed = rules.where("rule is not null").select(host_key(host), path, "rule", "verdict").distinct().toLocalIterator()
    while some := list(islice(keyed, block)):
        judged = judged.mapInPandas(_sweep(spark.sparkContext.broadcast([tuple(r) for r in some])), judged.schema)
    words = F.split("host", r"[.-]")
    otherwise = F.when(F.arrays_overlap(words, F.array(*map(F.lit, blocked_words))), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", otherwise).alias("verdict"))


def _sweep(shared: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def swept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules = Rules(shared.value)
        for batch in batches:
            found = []
            for key, path, rule, verdict in zip(batch["key"], batch["path"], batch["rule"], batch["verdict"], strict=True):
                rules.move_to(key)
                here = rules.longest(path)
                better = here[0] is not None and (rule is None or (len(here[0]), here[0].index("/")) > (len(rule), rule.index("/")))
                found.append(here if better else (rule, verdict))
            yield batch.assign(rule=[r for r, _ in found], verdict=[v for _, v in found])

    return swept

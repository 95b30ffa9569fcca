"""Filtering of web pages by host rules and by trust that flows along links.

Rules decide the pages they fit.  For all others the host decides: pages
that rules allow send trust forwards along links, pages that rules block send
distrust backwards to the hosts that link to them, and a host whose distrust
outweighs the visits a random surfer would pay it is blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from corpusforge.session import checkpoint_root


class Rule(NamedTuple):
    """Allow or block a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a url without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def _rank(hosts: DataFrame, links: DataFrame, start: str, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank from the page counts in ``start`` until all later moves together stay within ``tolerance`` pages.

    ``links`` holds ``origin, target, share``, the shares of an origin adding
    up to 1.  Weight at hosts without links goes nowhere, so only weight that
    can still move costs further steps.
    """
    rank = hosts.select("host", F.col(start).alias("rank"), F.col(start).alias("moving"))
    while True:
        flow = (
            links.join(rank.select(F.col("host").alias("origin"), "moving"), "origin")
            .groupBy(F.col("target").alias("host"))
            .agg((damping * F.sum(F.col("share") * F.col("moving"))).alias("moved"))
        )
        step = Observation()
        moved = F.coalesce(F.col("moved"), F.lit(0.0))
        rank = (
            rank.join(flow, "host", "left")
            .select("host", (F.col("rank") + moved).alias("rank"), moved.alias("moving"))
            .observe(step, F.sum("moving").alias("moved"))
            .checkpoint()
        )
        # Each step moves at most ``damping`` of the one before, which bounds the sum of all to come.
        if damping * (step.get["moved"] or 0.0) <= (1 - damping) * tolerance:
            return rank.select("host", F.col("rank").alias(start))


def judge_pages(
    pages: DataFrame, rules: Sequence[Rule], damping: float = 0.85, threshold: float = 0.5, tolerance: float = 1e-4
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages`` (``url, html``).

    A page takes the longest rule that fits; the rule's text is its host and
    path.  For a page that no rule fits, its host is compared with three
    ranks over the host links of all pages: visits (from every page), trust
    (from allowed pages) and distrust (from blocked pages, links reversed).
    The host is blocked when its distrust less its trust exceeds
    ``threshold`` of its visits, so a few blocked pages do not condemn a large host.
    Ranks are exact to ``tolerance`` pages, however many other pages there are.

    Null or broken urls have an empty host and path, which no rule fits, and
    are allowed unless blocked pages link back to them.  Null html has no
    links.  Repeated rows count as often as they occur and get one verdict.
    Columns named like the four new ones are replaced.
    """
    checkpoint_root(pages.sparkSession)
    host, path = F.col("host"), F.col("path")
    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule = F.when(_fits(r, host, path), r.host + r.path).otherwise(rule)
        ruled = F.when(_fits(r, host, path), r.verdict).otherwise(ruled)
    judged = judged.withColumns({"rule": rule, "verdict": ruled})

    # One row for each host and linked host: a hot host is summed up before anything is shuffled.
    targets = F.regexp_extract_all(
        F.coalesce(F.col("html"), F.lit("")), F.lit("(?i)\\bhref\\s*=\\s*[\"']?\\s*(?:https?:)?//([^/?#\"'\\s>]+)"), 1
    )
    edges = (
        judged.select("host", "verdict", F.explode_outer(F.concat(F.array(F.lit(None)), targets)).alias("target"))
        .groupBy("host", F.translate("target", string.ascii_uppercase, string.ascii_lowercase).alias("target"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("verdict") == "allow").alias("allowed"),
            F.count_if(F.col("verdict") == "block").alias("blocked"),
        )
        .checkpoint()
    )
    own = edges.where(F.col("target").isNull())
    weight = {name: F.coalesce(F.col(c), F.lit(0)).cast("double") for name, c in (("visits", "n"), ("trust", "allowed"), ("distrust", "blocked"))}
    links = edges.where(F.col("target").isNotNull() & (F.col("target") != F.col("host")))
    hosts = (
        own.select("host", "n", "allowed", "blocked")
        .join(links.select(F.col("target").alias("host")).distinct(), "host", "full")
        .select("host", *(w.alias(name) for name, w in weight.items()))
        .checkpoint()
    )

    def shares(origin: str, target: str) -> DataFrame:
        total = links.groupBy(F.col(origin).alias("origin")).agg(F.sum("n").alias("total"))
        return (
            links.select(F.col(origin).alias("origin"), F.col(target).alias("target"), "n")
            .join(total, "origin")
            .select("origin", "target", (F.col("n") / F.col("total")).alias("share"))
        )

    forwards, backwards = shares("host", "target").checkpoint(), shares("target", "host").checkpoint()
    ranks = (
        _rank(hosts, forwards, "visits", damping, tolerance)
        .join(_rank(hosts, forwards, "trust", damping, tolerance), "host")
        .join(_rank(hosts, backwards, "distrust", damping, tolerance), "host")
    )
    blocked = (
        ranks.where(F.col("distrust") - F.col("trust") > threshold * F.col("visits"))
        .select(F.col("host").alias("_blocked_host"))
        .checkpoint()  # so that the many pages of a common host can be dealt out in the join
    )
    by_host = F.when(F.col("_blocked_host").isNotNull(), "block").otherwise("allow")
    return (
        judged.join(blocked, F.col("host") == F.col("_blocked_host"), "left")
        .withColumn("verdict", F.coalesce(F.col("verdict"), by_host))
        .drop("_blocked_host")
    )

"""Filters web pages by URL rules and, where no rule fits, by what their host is linked with.

Hosts whose pages the rules allow are trusted, hosts whose pages they block are
distrusted. Trust flows along links, as a personalised PageRank: a site that good
sites point at is likely good. Distrust flows against them: a site that points at
bad ones is likely bad. A host with clearly more distrust than trust is blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.llm.store import written

RULES = "host string, path string, allowed boolean"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The host of a link to another site. Possessive, so that no run of spaces is read twice.
LINKED_HOST = r"""(?i)\shref\s*+=\s*+["']?+\s*+(?:https?:)?+//([^/?#"'\s>]++)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a slash, query or fragment, with A-Z
    lower-cased, and the path after it; both empty without a ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*+", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1), F.lit(""))


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, url, host, path, and the longest fitting rule with its ``allowed``; null if none fits.

    ``rules`` has host, path and allowed. A rule fits the pages of its host and
    of all subdomains whose path starts with the rule's. Of equal rules an
    allowing one wins.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    labels = F.size(F.split("host", r"\."))
    deepest = rules.agg(F.max(labels)).first()[0] or 0
    # The rules are looked up once for each host, not for each page.
    parents = F.transform(
        F.sequence(F.lit(1), F.least(labels, F.lit(deepest))),
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    ) if deepest else F.array().cast("array<string>")
    text = F.concat("host", "path")
    listed = rules.select(
        F.col("host").alias("__parent"),
        F.struct(F.length(text).alias("length"), text.alias("rule"), "allowed", "path").alias("__rule"),
    )
    by_host = (
        placed.select("host").distinct()
        .select("host", F.explode(parents).alias("__parent"))
        .join(listed, "__parent")
        .groupBy("host").agg(F.collect_list("__rule").alias("__rules"))
    )
    fitting = F.filter("__rules", lambda r: F.startswith(F.col("path"), r["path"]))
    return placed.join(by_host, "host", "left").withColumn("__best", F.array_max(fitting)).select(
        *placed.columns, "__best.rule", "__best.allowed"
    )


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and n: how many links the pages of one host have to another host."""
    # One piece per anchor tag, cut at its end, so that each character is read once.
    pieces = F.split("html", r"(?i)<a(?=\s)")
    tags = F.slice(pieces, F.lit(2), F.size(pieces))
    linked = F.transform(tags, lambda tag: F.regexp_extract(F.substring_index(tag, ">", 1), LINKED_HOST, 1))
    source, _ = host_and_path(F.col("url"))
    links = pages.select(source.alias("source"), F.explode(linked).alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER))
    return links.filter((F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target"))).groupBy(
        "source", "target"
    ).agg(F.count(F.lit(1)).alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """trust and distrust of every host that any of it reaches.

    ``links`` has source, target and n; ``seeds`` has host, trust and distrust.
    In each round a host passes what it got last to its neighbours, in
    proportion to the links: trust to those it links to, distrust to those that
    link to it. Every round passes on at most ``damping`` of the one before; the
    rounds end when less than ``tolerance`` of the seeds is on its way, so their
    number doesn't depend on the size of the graph.
    """
    links = written(links, "host-links")

    def shares(sender: str, receiver: str, kind: str) -> DataFrame:
        total = links.groupBy(sender).agg(F.sum("n").alias("__total"))
        return links.join(total, sender).select(
            F.col(sender).alias("host"), F.col(receiver).alias("to"), F.lit(kind).alias("kind"),
            (F.col("n") / F.col("__total")).alias("share"),
        )

    flow = written(shares("source", "target", "trust").unionByName(shares("target", "source", "distrust")), "flow")
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), (F.col(k) * (1 - damping)).alias("score"))
                      for k in ("trust", "distrust")])
    moving = written(seeds.select("host", F.inline(kinds)).filter("score > 0"), "trust-round")
    rounds, start = [moving], moving.agg(F.sum("score")).first()[0] or 0.0
    left = start
    while left > tolerance * start:
        passed = moving.join(flow, ["host", "kind"]).groupBy(F.col("to").alias("host"), "kind").agg(
            F.sum(damping * F.col("share") * F.col("score")).alias("score")
        )
        moving = written(passed, "trust-round")
        rounds.append(moving)
        left = moving.agg(F.sum("score")).first()[0] or 0.0

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)

    return reduce(DataFrame.unionByName, rounds).groupBy("host").agg(total("trust"), total("distrust"))


def judge(pages: DataFrame, rules: DataFrame, bar: float = 2.0) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    ``pages`` has page_id, url and html; see :func:`apply_rules` for ``rules``.
    Where no rule fits, a page is blocked if its host has over ``bar`` times as
    much distrust as trust. A host starts with the shares of its pages that rules
    allow and block. Hosts that nothing is known of, and pages without a URL, are
    allowed. Repeated rows are judged alike and all returned.
    """
    ruled = written(apply_rules(pages, rules), "ruled-pages")
    seeds = ruled.groupBy("host").agg(
        F.avg(F.coalesce(F.col("allowed").cast("int"), F.lit(0))).alias("trust"),
        F.avg(F.coalesce((~F.col("allowed")).cast("int"), F.lit(0))).alias("distrust"),
    ).filter(F.col("host") != "")
    known = propagate(host_links(pages), seeds)
    blocked = written(known.filter(F.col("distrust") > bar * F.col("trust")).select("host", F.lit(True).alias("__bad")),
                      "blocked-hosts")
    allowed = F.coalesce("allowed", F.col("__bad").isNull())
    return ruled.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict")
    )

"""URL filtering by rules and by the company that hosts keep.

Rules allow or block parts of hosts.  Where none fits, the link graph decides:
trust starts at hosts whose pages are allowed and follows links forwards, as in
personalised PageRank; distrust starts at blocked pages and follows links
backwards, since who links to bad hosts is suspect.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.storage import read, stored


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
#: Share of a score that follows links; the rest stays with the seeds.
DAMPING = 0.85
#: The propagation ends when no host's score changes by more.  As damping shrinks every change, it always does.
TOLERANCE = 0.001
#: A host with at least this distrust, and more distrust than trust, is blocked.
LIMIT = 0.5
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z
    lower-cased; empty if there is no :// or the url is null."""
    host = F.regexp_extract(url, ADDRESS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct; null if none does.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  The list becomes part of the query, so it suits up to some
    hundred rules.
    """
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, value).otherwise(chosen)
    return chosen


def host_scores(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Trust and distrust, 0 to 1, of every host that has pages or is linked.

    ``pages`` has host, html and verdict (allow, block or null).  A host's
    seeds are the shares of its pages that rules allow and block; for a host
    without pages, the addresses that links give stand for them.  Relative
    links count as links to the page's own host, which therefore keeps the
    part of its score that does not lead elsewhere.
    """
    targets = F.transform(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(HREF), F.lit(1)),
        lambda u: F.when(u.rlike("(?i)^(https?:)?//"), F.concat(F.lit("x:"), F.regexp_replace(u, "(?i)^https?:", ""))),
    )
    outside = pages.select("host", F.explode(F.concat(F.array(F.lit(None).cast("string")), targets)).alias("url"))
    addresses = stored(
        outside.select("host", host_of(F.col("url")).alias("target"), path_of(F.col("url")).alias("path")).groupBy("host", "target", "path").count(),
        "host-addresses",
    )
    shares = [F.avg((F.coalesce("verdict", F.lit("")) == v).cast("double")).alias(kind) for v, kind in (("allow", "trust"), ("block", "distrust"))]
    crawled = stored(pages.groupBy("host").agg(*shares), "host-pages")
    linked = addresses.filter("target <> ''").select(F.col("target").alias("host"), "path").distinct().join(crawled, "host", "left_anti")
    unseen = stored(
        linked.select("host", matching_rule(F.col("host"), F.col("path"), rules)["verdict"].alias("verdict")).groupBy("host").agg(*shares),
        "host-unseen",
    )
    seeds = crawled.unionByName(unseen)
    links = addresses.select("host", F.when(F.col("target") != "", F.col("target")).otherwise(F.col("host")).alias("target"), "count")
    # A host without pages links to itself, as every page does, and so keeps its score.
    links = links.unionByName(unseen.select("host", F.col("host").alias("target"), F.lit(1).cast("long").alias("count")))
    counted = stored(links.groupBy("host", "target").agg(F.sum("count").alias("count")), "host-links")
    sent = counted.groupBy("host").agg(F.sum("count").alias("sent"))
    edges = stored(counted.join(sent, "host").select("host", "target", (F.col("count") / F.col("sent")).alias("part")), "host-edges")
    # One table for both ways: a score moves from a node to another by a part.
    ways = stored(
        edges.select(F.lit("trust").alias("kind"), F.col("host").alias("node"), F.col("target").alias("to"), "part").unionByName(
            edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("node"), F.col("host").alias("to"), "part")
        ),
        "host-ways",
    )
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed"))
    start = stored(start, "host-start")
    scores = start.select(F.col("host").alias("node"), "kind", F.col("seed").alias("score"))
    while True:
        moved = ways.join(scores, ["kind", "node"]).groupBy("kind", F.col("to").alias("host")).agg(F.sum(F.col("part") * F.col("score")).alias("moved"))
        next_scores = stored(
            start.join(moved, ["kind", "host"], "left").select(
                F.col("host").alias("node"), "kind", ((1 - DAMPING) * F.col("seed") + DAMPING * F.coalesce("moved", F.lit(0.0))).alias("score")
            ),
            "host-scores",
        )
        change = next_scores.join(scores.withColumnRenamed("score", "old"), ["kind", "node"]).agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0]
        scores = next_scores
        if not change or change <= TOLERANCE:  # none at all without hosts
            break
    of = lambda kind: F.max(F.when(F.col("kind") == kind, F.least("score", F.lit(1.0)))).alias(kind)
    return scores.groupBy(F.col("node").alias("host")).agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, limit: float = LIMIT) -> DataFrame:
    """Columns page_id, host, path, rule, verdict, trust and distrust, one row
    per row of ``pages`` (page_id, url, html).

    The longest fitting rule gives the verdict; elsewhere a page is blocked if
    its host's distrust reaches ``limit`` and exceeds its trust.  Pages
    without a host, null urls included, are allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn(
        "fits", matching_rule(F.col("host"), F.col("path"), rules)
    )
    scores = stored(host_scores(placed.filter("host <> ''").select("host", "html", "fits.verdict"), rules), "hosts")
    suspect = (F.col("distrust") >= limit) & (F.col("distrust") > F.col("trust"))
    return placed.drop("html").join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        "fits.rule",
        F.coalesce("fits.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        "trust",
        "distrust",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its url."""
    return judge_urls(read(spark, data_dir, "pages"))

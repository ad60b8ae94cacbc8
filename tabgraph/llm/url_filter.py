"""URL filtering by rules and, where no rule fits, by trust that spreads over the host graph.

Rules allow or block a host with all its subdomains, and the longest fitting
rule decides.  Other pages get the verdict of their host.  Hosts are linked
where a page of one links to the other; names that look alike link nothing, so
neighbours under a public suffix don't judge each other.

Trust is a personalised PageRank: it starts at hosts whose pages the rules allow, and
each host passes it on along its outward links, in equal parts.  Distrust goes against the links from
hosts whose pages the rules block.  It is the damped chance that a host's links
lead to a blocked page: each link adds its part of the host's own links, so a
blocked host condemns all who link to it much, however many they are.  Linked hosts
without pages are judged by the rule for their root.  Links within a host don't count, and a rule for a small part of a host doesn't condemn the
rest.  Scores are final when a round changes none by more than ``TOLERANCE``.  A host
is blocked when its distrust exceeds its trust by ``threshold``.

The graph has one weighted row per pair of hosts, made with partial sums, so a
host with a third of all pages is no heavier than others.  Only hosts that links
reach have scores; their table is joined by its measured size, and adaptive
execution splits a host with very many pages.

Defined results: a URL that is null or has no ``://`` has an empty host and path
and is allowed; a page without HTML has no links; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.session import read_table, stored

#: Host, path and verdict.  A rule fits its host and all subdomains when the URL's path starts with the rule's.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
DAMPING = 0.85
TOLERANCE = 1e-4
THRESHOLD = 0.5


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(src, dst, n)``: how often pages of one host link to another, from ``pages(host, html)``."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)"""), 1)
    absolute = F.filter(targets, lambda x: x.rlike("^(?i:https?:)?//"))
    hosts = F.transform(absolute, lambda x: host_of(F.when(x.startswith("//"), F.concat(F.lit("http:"), x)).otherwise(x)))
    links = pages.select(F.col("host").alias("src"), F.explode(hosts).alias("dst")).where("src != '' AND dst != '' AND src != dst")
    return links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(host, trust, distrust)`` as the links bring them from ``seeds(host, trusted, blocked)``.

    The judged share of a seed's pages passes on its verdict in full, the rest what its own links bring.
    """
    out = links.groupBy("src").agg((F.sum("n") / damping).alias("total"))
    links = links.join(out, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))
    ways = links.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"), "share").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"), "share")
    )
    open_part = seeds.select(F.col("host").alias("to"), (1 - F.col("trusted") - F.col("blocked")).alias("open"))
    ways = stored(ways.join(open_part, "to", "left").withColumn("open", F.coalesce("open", F.lit(1.0))), "ways")
    start = seeds.select("host", F.expr("stack(2, 'trust', trusted, 'distrust', blocked) AS (kind, score)")).where("score > 0")
    start = stored(start.select("kind", "host", F.col("score").cast("double").alias("score")), "seeds")

    def moved(scores: DataFrame, share: Column) -> DataFrame:
        return scores.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * share).alias("score"))

    scores, change = start, 1.0
    while change > tolerance:
        own = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("old"))
        parts = moved(scores, F.col("share") * F.col("open")).unionByName(start).unionByName(own, allowMissingColumns=True)
        now = stored(parts.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.coalesce(F.sum("old"), F.lit(0.0)).alias("old")), "trust")
        change = now.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0
        scores = now.drop("old")
    return moved(scores, F.col("share")).groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for each row of ``pages(page_id, url, html)``."""
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    links = stored(host_links(pages.select(host_of(F.col("url")).alias("host"), "html")), "host-links")
    share = [F.avg((F.coalesce(F.col("found.verdict"), F.lit("")) == v).cast("double")).alias(k) for v, k in (("allow", "trusted"), ("block", "blocked"))]
    seeds = judged.where("host != ''").groupBy("host").agg(*share)
    unseen = links.select(F.col("dst").alias("host")).distinct().join(seeds, "host", "left_anti")
    unseen = unseen.withColumn("found", fitting_rule(F.col("host"), F.lit("/"), rules)).groupBy("host").agg(*share)
    scores = stored(spread(links, seeds.unionByName(unseen)), "host-scores")
    by_host = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "trust", "distrust"
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page, with the rule or the trust that it rests on."""
    return judge_urls(read_table(spark, data_dir, "pages"))

"""URL filtering: a short rule list first, then trust and distrust spread over links between hosts.

Rules name a host and a path prefix and hold for the host and its subdomains; the
longest fitting rule decides. For urls without a rule, hosts are judged by their place
in the link graph. Trust starts at hosts whose pages the rules mostly allow and flows
along links; distrust starts at hosts whose pages they mostly block and flows against
the links, since linking to a bad host is a bad sign. Both are personalised PageRank
over the table of host edges, one join and one aggregation a step. A host is blocked
when its distrust reaches ``threshold`` times an even share and exceeds its trust.

A null url, or one without ``://``, has an empty host and path and is allowed, unless a rule
fits. Null pages have no links. Repeated pages count once each. Without links or
seeds every host keeps its start value, so unknown hosts are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsieve.llm.common import stored, table


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    """A-Z in lower case, other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule] = RULES) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: (src, dst)."""
    links = pages.where(F.col("html").contains("//")).select(
        host_of(F.col("url")).alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("dst")
    )
    return links.select("src", _lower(F.col("dst")).alias("dst")).where("src <> '' AND src <> dst").distinct()


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``edges`` (kind, src, dst) and ``seeds`` (kind, host, seed) with seeds of a kind
    adding up to 1 give (kind, host, rank). Mass at hosts without links is not passed
    on. Stops after ``steps``, or when a step moves less than ``tolerance`` in total.
    """
    out = edges.groupBy("kind", "src").agg(F.count("*").alias("links"))
    edges = stored(edges.join(out, ["kind", "src"]), "link-edges")
    ranks = seeds.select("kind", "host", F.col("seed").alias("rank"))
    if edges.isEmpty():
        return ranks
    for _ in range(steps):
        passed = edges.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"]).select(
            "kind", F.col("dst").alias("host"), (F.col("rank") / F.col("links") * damping).alias("rank"), F.lit(0.0).alias("old")
        )
        start = seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("rank"), F.lit(0.0).alias("old"))
        old = ranks.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("old"))
        step = stored(
            passed.unionByName(start).unionByName(old).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old")),
            "link-ranks",
        )
        moved = step.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0] or 0.0
        ranks = step.select("kind", "host", "rank")
        if moved < tolerance:
            break
    return ranks


def judge_hosts(pages: DataFrame, rules: Sequence[UrlRule] = RULES, threshold: float = 0.25) -> DataFrame:
    """Per host of ``pages`` or of their links: trust, distrust and whether it is blocked."""
    host = host_of(F.col("url"))
    ruled = fitting_rule(host, path_of(F.col("url")), rules)["verdict"]
    counts = pages.select(host.alias("host"), ruled.alias("ruled")).groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("ruled") == "allow").alias("allow"), F.count_if(F.col("ruled") == "block").alias("block")
    )
    hosts = stored(counts.where("host <> ''"), "link-hosts")
    seeds = [
        hosts.where(F.col(verdict) * 2 > F.col("pages")).select(F.lit(kind).alias("kind"), "host")
        for kind, verdict in (("trust", "allow"), ("distrust", "block"))
    ]
    seeds = seeds[0].unionByName(seeds[1])
    totals = seeds.groupBy("kind").agg((1 / F.count("*")).alias("seed"))
    seeds = stored(seeds.join(F.broadcast(totals), "kind"), "link-seeds")  # two totals
    links = host_edges(pages)
    edges = links.select(F.lit("trust").alias("kind"), "src", "dst").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    ranks = spread(edges, seeds)
    n_hosts = hosts.count()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)) * n_hosts
    return ranks.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust")).withColumn(
        "blocked", (F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, threshold: float = 0.25) -> DataFrame:
    """Per page: host, path, the rule that decided (else null), the verdict and the host's standing."""
    hosts = stored(judge_hosts(pages, rules, threshold), "link-verdicts")
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).join(hosts, "host", "left")
    by_links = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_links).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url of every page may be used."""
    return judge_urls(table(spark, root, "pages"))

"""URL filtering: host and path rules, and link-graph propagation where no rule fits.

A rule fits its host and all subdomains if the path starts with the rule's; the longest rule wins.
Hosts whose pages the rules allow or block are the seeds. Trust follows links from the allowed ones
(a personalised PageRank). Distrust is how much of a host's own links leads to blocked hosts, or to
hosts that link to them, so it does not depend on how many others do the same. A host is blocked
where its distrust reaches a threshold and exceeds its trust. Pages without links to elsewhere leave
a host with its own seed.

Trust counts as the share of a host's whole rank that comes from allowed hosts, so it has the scale of
distrust however many hosts link to it. What the rules say of a host's own pages comes first: links from
elsewhere make up for the part of them that is not blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.staging import staged
from courtside.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LINKED_HOST = r"(?i)\bhref\s*+=\s*+[\"']?+\s*+(?:https?:)?+//([^/?#\"'\s>]++)"

#: (verdict, host, path)
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_standing(seeds: DataFrame, links: DataFrame, damping: float = 0.85, precision: float = 1e-3) -> DataFrame:
    """(host, trust, distrust, rank); distrust is from 0 to 1 and never below its seed.

    ``seeds`` has ``host, trust, distrust``, one row per host; ``links`` has ``source, target, n``,
    where a null target stands for hosts that nothing is known of. Each source deals its trust out
    by its links to known hosts, and takes the mean distrust of all it links to. ``rank`` is what trust
    would be if every host were a full seed. Every round is stored; rounds end when no host moves by more
    than ``precision``.
    """
    total = links.groupBy("source").agg(F.sum("n").alias("all"), F.sum(F.when(F.col("target").isNotNull(), F.col("n"))).alias("known"))
    shares = links.filter("target is not null").join(total, "source").select("source", "target", F.explode(F.create_map(
        F.lit("trust"), F.col("n") / F.col("known"), F.lit("rank"), F.col("n") / F.col("known"),
        F.lit("distrust"), F.col("n") / F.col("all"))).alias("kind", "share"))
    trusting = F.col("kind") != "distrust"
    dealt = staged(shares.select("kind", F.when(trusting, F.col("source")).otherwise(F.col("target")).alias("from"),
                                 F.when(trusting, F.col("target")).otherwise(F.col("source")).alias("to"), "share"), "host-links")
    seed = staged(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust", F.lit("rank"), F.lit(1.0))).alias("kind", "seed")),
                  "host-seeds")
    standing = seed.withColumn("value", F.col("seed"))
    while True:
        received = (dealt.join(standing.filter("value > 0").select("kind", F.col("host").alias("from"), "value"), ["kind", "from"])
                    .groupBy("kind", F.col("to").alias("host")).agg(F.sum(F.col("share") * F.col("value")).alias("got")))
        moved = standing.join(received, ["kind", "host"], "left").select(
            "kind", "host", "seed", F.col("value").alias("before"),
            ((1 - damping) * F.col("seed") + damping * F.coalesce("got", F.lit(0.0))).alias("value"))
        moved = moved.withColumn("value", F.when(F.col("kind") == "distrust", F.greatest("seed", "value")).otherwise(F.col("value")))
        standing = staged(moved, "host-standing")
        change = standing.agg(F.max(F.abs(F.col("value") - F.col("before")))).first()[0]
        if change is None or change <= precision:
            return standing.groupBy("host").agg(*[F.max(F.when(F.col("kind") == kind, F.col("value"))).alias(kind)
                                                  for kind in ("trust", "distrust", "rank")])


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               rules: Sequence[tuple[str, str, str]] = RULES, least_distrust: float = 0.5) -> DataFrame:
    """``id_col``, host, path, rule and verdict (allow or block) for every row of ``pages``.

    A host's seeds are the shares of its pages that the rules allow and block. Links come from the
    pages' HTML (null: none); pages of one host count as linked with each other. A null URL or one
    without ``://`` has an empty host and path, and is allowed. Repeated rows are judged alike.
    """
    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                        F.col(html_col).alias("html"))
    rows = rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    linked = F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))
    outside = (rows.filter("host <> ''").select(F.col("host").alias("source"), F.explode(linked).alias("target"))
               .withColumn("target", F.translate("target", UPPER, UPPER.lower())).filter("target <> source")
               .groupBy("source", "target").agg(F.count("*").alias("n")))
    shares = rows.filter("host <> ''").groupBy("host").agg(
        F.count("*").alias("n"), *[F.avg((F.coalesce(F.col("match.verdict"), F.lit("")) == verdict).cast("double")).alias(name)
                                   for name, verdict in (("trust", "allow"), ("distrust", "block"))])
    shares = staged(shares, "hosts")
    known = shares.select(F.col("host").alias("target"), F.col("host").alias("known"))
    links = outside.join(known, "target", "left").groupBy("source", F.col("known").alias("target")).agg(F.sum("n").alias("n")).unionByName(
        shares.select(F.col("host").alias("source"), F.col("host").alias("target"), "n"))
    trusted = F.col("trust") / F.col("rank") * (1 - F.col("own"))
    blocked = (host_standing(shares.select("host", "trust", "distrust"), links).join(shares.select("host", F.col("distrust").alias("own")), "host")
               .filter((F.col("distrust") >= least_distrust) & (F.col("distrust") > trusted)).select("host", F.lit("block").alias("by_links")))
    return rows.drop("html").join(blocked, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "match.rule", F.coalesce("match.verdict", "by_links", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every URL of the whole ``pages`` table."""
    return judge_urls(read_table(spark, root, "pages"))

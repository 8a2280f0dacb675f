"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.staging import staged


def _lead_larger(links: DataFrame) -> DataFrame:
    """Every node points its larger neighbours to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("lead").alias("node"), F.col("node").alias("lead")))
    lowest = staged(both.groupBy("node").agg(F.min("lead").alias("low")).withColumn("low", F.least("low", "node")), "lowest")
    return both.filter("lead > node").join(lowest, "node").select(F.col("lead").alias("node"), F.col("low").alias("lead"))


def _lead_smaller(links: DataFrame) -> DataFrame:
    """Every node points itself and its smaller neighbours to the smallest of them."""
    lowest = staged(links.groupBy("node").agg(F.min("lead").alias("low")), "lowest")
    others = links.join(lowest, "node").filter("lead <> low").select(F.col("lead").alias("node"), F.col("low").alias("lead"))
    return others.unionByName(lowest.select("node", F.col("low").alias("lead")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, lead) for each linked node but the smallest of its component, which is its lead.

    ``links`` has the columns ``node`` and ``lead``, in any direction. The rounds grow with the
    logarithm of the longest path. Each round is stored, so a lost executor costs one round at most.
    A hot node's neighbours stay separate rows: its minimum is a partial aggregate, stored before the
    join that follows, so that Spark can split this.
    """
    links = staged(links.select(F.greatest("node", "lead").alias("node"), F.least("node", "lead").alias("lead"))
                   .filter("node <> lead").distinct(), "links")
    state = None
    while True:
        row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "lead").cast("decimal(38,0)")).alias("sum")).first()
        if (row["n"], row["sum"]) == state or not row["n"]:
            return links
        state = (row["n"], row["sum"])
        links = staged(_lead_smaller(_lead_larger(links).distinct()).distinct(), "links")

"""Positions and running totals over a total order, without moving every row into one partition.

``Window.orderBy`` with no partition sends all rows to one task. Here the rows are range-partitioned
and sorted within partitions, numbered within each, and checkpointed. Range boundaries come from a
sample and can differ between two runs of one plan, so the counts that give each partition its
offset are taken from those stored rows, never from a second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order`` (which must be a total order)."""
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))).alias("_local"),
    ).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), "_pid")
    return positioned.select(
        *df.columns, (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(name)
    )


def with_running_totals(df: DataFrame, group: str, order: str, totals: Sequence[str]) -> DataFrame:
    """Replace each of ``totals`` by its sum over the rows of ``group`` up to here in ``order``.

    ``(group, order)`` tells all rows apart. A large group lies in several partitions, whose sums follow
    from those before.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(group, order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    parts = ranged.groupBy(group, "_pid").agg(*[F.sum(t).alias(t) for t in totals])
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(group, "_pid", *[F.coalesce(F.sum(t).over(before), F.lit(0)).alias(f"_{t}") for t in totals])
    here = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(F.broadcast(offsets), [group, "_pid"])  # a row per partition, and one more per group at most
    others = [c for c in df.columns if c not in totals]
    return joined.select(*others, *[(F.sum(t).over(here) + F.col(f"_{t}")).alias(t) for t in totals])

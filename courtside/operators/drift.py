"""How far features have moved between two groups of rows: the greatest gap between their distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.ordering import with_running_totals


def feature_drift(rows: DataFrame, features: Sequence[str], train: Column, current: Column) -> DataFrame:
    """Rows, mean and distance of each feature in the two groups that the conditions select.

    The distance is the largest difference, over all numbers, between the groups' shares of rows with a
    value up to it. Equal values are counted together first, so what is sorted is each feature's distinct
    values. Means and distance are null where a group they need is empty.
    """
    groups = rows.select(train.cast("bigint").alias("train"), current.cast("bigint").alias("current"), *[F.col(f).cast("double") for f in features])
    values = (groups.where("train = 1 or current = 1").unpivot(["train", "current"], list(features), "feature", "value")
              .groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("current").alias("current")))
    sizes = groups.agg(F.coalesce(F.sum("train"), F.lit(0)).alias("train_rows"), F.coalesce(F.sum("current"), F.lit(0)).alias("current_rows"),
                       *[F.avg(F.when(F.col(group) == 1, F.col(f))).alias(f"{group} {f}") for f in features for group in ("train", "current")])
    means = sizes.select("train_rows", "current_rows", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"train {f}").alias("train_mean"), F.col(f"current {f}").alias("current_mean")) for f in features])))
    share = with_running_totals(values, "feature", "value", ["train", "current"]).join(F.broadcast(means), "feature")
    gaps = share.groupBy("feature").agg(F.max(F.abs(F.try_divide("train", "train_rows") - F.try_divide("current", "current_rows"))).alias("distance"))
    return means.join(gaps, "feature", "left").select("feature", "train_rows", "current_rows", "train_mean", "current_mean", "distance")

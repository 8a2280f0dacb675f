"""Scoring probabilities against outcomes: log loss, accuracy, Brier score, ROC area, bins.

All metrics are aggregates over ``(label, probability)`` rows with optional group columns, so
they run as partial and final hash aggregates. The exact ROC area per group counts, for each
distinct probability, the negatives strictly below it; its window is keyed by the group and
holds one row per distinct probability of that group. The pooled area uses MLlib's exact
(unbinned) binary metrics, which sort scores across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import clip, seed_gap_probability

LN2 = math.log(2.0)


def log_loss_term(y: Column, p: Column) -> Column:
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def metric_columns(p: str, y: str, eps: float, clip_brier: bool = False) -> list[Column]:
    """Aggregate columns ``log_loss``, ``accuracy`` and ``brier`` of probability ``p`` against ``y``.

    Log loss clips ``p`` to ``[eps, 1 - eps]``; accuracy compares ``p >= 0.5`` with the label;
    Brier uses the unclipped ``p`` unless ``clip_brier``.
    """
    prob = F.col(p).cast("double")
    label = F.col(y).cast("double")
    clipped = clip(prob, eps)
    brier_p = clipped if clip_brier else prob
    return [
        F.avg(log_loss_term(label, clipped)).alias("log_loss"),
        F.avg(((prob >= 0.5).cast("int") == F.col(y).cast("int")).cast("double")).alias("accuracy"),
        F.avg(F.pow(brier_p - label, 2)).alias("brier"),
    ]


def grouped_auc(df: DataFrame, p: str, y: str, group: Sequence[str]) -> DataFrame:
    """Exact ROC area per group (ties count half); null when a group lacks either class."""
    counts = df.groupBy(*group, F.col(p).alias("_p")).agg(
        F.sum(F.col(y).cast("long")).alias("_pos"),
        F.sum((1 - F.col(y)).cast("long")).alias("_neg"),
    )
    below = Window.partitionBy(*group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    with_below = counts.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    summed = with_below.groupBy(*group).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_wins") / (F.col("_P") * F.col("_N")))
    return summed.select(*group, auc.alias("auc"))


def pooled_auc(df: DataFrame, p: str, y: str) -> float | None:
    """Exact ROC area over all rows, via MLlib's unbinned binary metrics; None without both classes."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    classes = df.agg(F.sum(F.col(y)).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    if classes is None or not classes["n"] or classes["pos"] in (None, 0) or classes["pos"] == classes["n"]:
        return None
    scored = df.select(F.col(p).cast("double").alias("_score"), F.col(y).cast("double").alias("_label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored))


def prediction_scores(df: DataFrame, p: str, y: str, group: Sequence[str], eps: float = 0.001) -> DataFrame:
    """Games, log loss, accuracy, Brier score and exact ROC area per group."""
    base = df.groupBy(*group).agg(F.count(F.lit(1)).alias("games"), *metric_columns(p, y, eps))
    return base.join(grouped_auc(df, p, y, group), list(group), "left").select(
        *group, "games", "log_loss", "accuracy", "brier", "auc"
    )


def seed_baseline_probabilities(matchups: DataFrame, parsed_seeds: DataFrame, default_seed: int = 8,
                                slope: float = 0.15) -> DataFrame:
    """Seed-gap probability that ``team_a`` wins each game; an unseeded team counts as ``default_seed``."""
    seeds = parsed_seeds.select("league_id", "season", "team_id", "seed_num")
    a = seeds.select("league_id", "season", F.col("team_id").alias("team_a"), F.col("seed_num").alias("_sa"))
    b = seeds.select("league_id", "season", F.col("team_id").alias("team_b"), F.col("seed_num").alias("_sb"))
    joined = (
        matchups.join(a, ["league_id", "season", "team_a"], "left")
        .join(b, ["league_id", "season", "team_b"], "left")
    )
    seed_a = F.coalesce("_sa", F.lit(default_seed)).cast("int")
    seed_b = F.coalesce("_sb", F.lit(default_seed)).cast("int")
    return joined.select(
        "game_id", "league_id", "season", "team_a", "team_b", "team1_won",
        seed_a.alias("seed_a"), seed_b.alias("seed_b"),
        seed_gap_probability(seed_a, seed_b, slope).alias("p"),
    )


def constant_baseline_scores(rows: DataFrame, label: str = "team1_won") -> DataFrame:
    """Scores of the constant one-half prediction; its accuracy and ROC area are fixed at 0.5."""
    half = F.lit(0.5)
    y = F.col(label).cast("double")
    return rows.agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(log_loss_term(y, half)).alias("log_loss"),
        F.lit(0.5).alias("accuracy"),
        F.avg(F.pow(half - y, 2)).alias("brier"),
        F.lit(0.5).alias("auc"),
    )


def prediction_histogram(df: DataFrame, p: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over the observed range of ``p``, empty bins kept, the last one closed.

    A zero-width range becomes ``[p - 0.5, p + 0.5]``. Bin ``k`` covers
    ``[lo + k w, lo + (k + 1) w)``. The range enters the per-row bin expression as two scalar
    subqueries, evaluated once, so the rows are binned in one pass without a join.
    """
    values = df.where(F.col(p).isNotNull())
    stats = values.agg(F.min(p).alias("_min"), F.max(p).alias("_max"))
    lo_expr = F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi_expr = F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max"))
    lo = stats.select(lo_expr).scalar()
    hi = stats.select(hi_expr).scalar()
    width = (hi - lo) / F.lit(bins)
    raw = F.least(F.floor((F.col(p) - lo) / width).cast("int"), F.lit(bins - 1))
    fixed = (
        F.when(F.col(p) < lo + raw * width, raw - 1)
        .when((F.col(p) >= lo + (raw + 1) * width) & (raw < bins - 1), raw + 1)
        .otherwise(raw)
    )
    counts = values.groupBy(F.greatest(fixed, F.lit(0)).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = stats.where(F.col("_min").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), lo_expr.alias("_lo"), hi_expr.alias("_hi")
    )
    bin_width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * bin_width).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * bin_width).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


#: Inner edges of ten equal bins on [0, 1].
CALIBRATION_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def calibration_curve(df: DataFrame, p: str, y: str, edges: Sequence[float] = CALIBRATION_EDGES) -> DataFrame:
    """Mean prediction against observed rate per bin; a bin is the number of edges strictly below ``p``."""
    bin_no = sum((F.col(p) > F.lit(e)).cast("int") for e in edges)
    return (
        df.where(F.col(p).isNotNull())
        .groupBy(bin_no.alias("bin"))
        .agg(F.avg(p).alias("prob_pred"), F.avg(F.col(y).cast("double")).alias("prob_true"),
             F.count(F.lit(1)).alias("n"))
        .select(F.col("bin").cast("int").alias("bin"), "prob_pred", "prob_true", "n")
    )

"""Ordered pairs of teams: knockout games as labelled pairs, template pairs, and model inputs.

A pair is ``(season, team_a, team_b)`` with ``team_a < team_b``; its text id is
``season_teamA_teamB``. Model inputs attach each side's season features as ``a_*`` and ``b_*``
and their differences as ``diff_*``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import matchup_id, matchup_part
from courtside.operators.features import FEATURE_COLUMNS

#: Model inputs in signature order: 26 ``a_``, 26 ``b_`` and 26 ``diff_`` columns.
INPUT_COLUMNS = tuple(
    [f"a_{c}" for c in FEATURE_COLUMNS] + [f"b_{c}" for c in FEATURE_COLUMNS] + [f"diff_{c}" for c in FEATURE_COLUMNS]
)

#: Time-based split of the labelled pairs.
TRAIN_SEASONS = (2003, 2022)
VALIDATE_SEASONS = (2023, 2024)
HOLDOUT_SEASON = 2025


def canonical_matchups(knockout: DataFrame) -> DataFrame:
    """One labelled pair per knockout game; the label is 1 when the lower id won."""
    games = knockout.dropDuplicates(["game_id"])
    team_a = F.least("w_team_id", "l_team_id")
    team_b = F.greatest("w_team_id", "l_team_id")
    return games.select(
        "game_id", "league_id", "season",
        team_a.alias("team_a"), team_b.alias("team_b"),
        (F.col("w_team_id") < F.col("l_team_id")).cast("int").alias("team1_won"),
        matchup_id(F.col("season"), team_a, team_b).alias("matchup_id"),
    )


def parse_matchup_ids(template: DataFrame) -> DataFrame:
    """Season and both team ids from ``season_teamA_teamB``; bad parts become null."""
    mid = F.col("matchup_id")
    return template.select(
        "matchup_id",
        matchup_part(mid, 0, "int").alias("season"),
        matchup_part(mid, 1, "bigint").alias("team_a"),
        matchup_part(mid, 2, "bigint").alias("team_b"),
    )


def _side(features: DataFrame, prefix: str, team_col: str) -> DataFrame:
    return features.select(
        F.col("season"), F.col("team_id").alias(team_col),
        *[F.col(c).alias(f"{prefix}{c}") for c in FEATURE_COLUMNS],
    )


def attach_pair_features(pairs: DataFrame, features: DataFrame, keep: Sequence[str], fill: bool = True) -> DataFrame:
    """Left-join both sides' season features and add the differences.

    A difference treats a missing side as 0. With ``fill``, remaining nulls in the inputs become
    0 as well; without it they stay, for auditing.
    """
    joined = (
        pairs.join(_side(features, "a_", "team_a"), ["season", "team_a"], "left")
        .join(_side(features, "b_", "team_b"), ["season", "team_b"], "left")
    )
    diffs = [
        (F.coalesce(F.col(f"a_{c}"), F.lit(0)) - F.coalesce(F.col(f"b_{c}"), F.lit(0))).alias(f"diff_{c}")
        for c in FEATURE_COLUMNS
    ]
    out = joined.select(*keep, *[f"a_{c}" for c in FEATURE_COLUMNS], *[f"b_{c}" for c in FEATURE_COLUMNS], *diffs)
    return out.fillna(0, subset=list(INPUT_COLUMNS)) if fill else out


def training_features(knockout: DataFrame, features: DataFrame, first_season: int = 2003, fill: bool = True) -> DataFrame:
    """Labelled knockout pairs from ``first_season`` on, with both sides' features."""
    pairs = canonical_matchups(knockout).where(F.col("season") >= first_season)
    keep = ("game_id", "league_id", "season", "team_a", "team_b", "team1_won")
    return attach_pair_features(pairs, features, keep, fill=fill)


def template_pairs(template: DataFrame, teams: DataFrame) -> DataFrame:
    """Parsed template pairs with the league of ``team_a``."""
    leagues = teams.select(F.col("team_id").alias("team_a"), "league_id")
    return parse_matchup_ids(template).join(leagues, "team_a", "left")


def scoring_features(template: DataFrame, teams: DataFrame, features: DataFrame) -> DataFrame:
    """Unlabelled template pairs with both sides' features, joined on season and team."""
    pairs = template_pairs(template, teams)
    keep = ("matchup_id", "league_id", "season", "team_a", "team_b")
    return attach_pair_features(pairs, features, keep, fill=True)


def possible_pairs(teams: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Matchup ids of every pair of teams of one league that were both active in a season."""
    season = F.explode(F.array(*map(F.lit, seasons))).alias("season")
    active = teams.select("league_id", "team_id", "first_season", "last_season", season).where(
        "season between first_season and last_season").select("league_id", "season", "team_id")
    other = active.withColumnRenamed("team_id", "team_b")
    pairs = active.withColumnRenamed("team_id", "team_a").join(other, ["league_id", "season"]).where("team_a < team_b")
    return pairs.select(matchup_id(F.col("season"), F.col("team_a"), F.col("team_b")).alias("matchup_id"))


def season_split(df: DataFrame) -> DataFrame:
    """Label rows by season: train, validate or holdout; other seasons are dropped."""
    split = (
        F.when(F.col("season").between(*TRAIN_SEASONS), F.lit("train"))
        .when(F.col("season").between(*VALIDATE_SEASONS), F.lit("validate"))
        .when(F.col("season") == HOLDOUT_SEASON, F.lit("holdout"))
    )
    return df.withColumn("split", split).where(F.col("split").isNotNull())


def template_field_sizes(template: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct teams and pairs per league of the template; a pair belongs to team_a's league."""
    pairs = template_pairs(template, teams).where(F.col("league_id").isNotNull())
    per_league = pairs.groupBy("league_id").agg(F.count(F.lit(1)).alias("pairs"))
    sides = pairs.select("league_id", F.explode(F.array("team_a", "team_b")).alias("team_id"))
    teams_per_league = sides.where(F.col("team_id").isNotNull()).groupBy("league_id").agg(
        F.count_distinct("team_id").alias("teams")
    )
    return teams_per_league.join(per_league, "league_id", "right").select(
        "league_id", F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"), "pairs"
    )

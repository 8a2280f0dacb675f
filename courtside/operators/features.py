"""Per-team season features from valid games, box scores, seeds and ranking snapshots.

Every aggregate groups by ``(league_id, season, team_id)`` in that order. A team belongs to one
league, so the league adds no groups, but the shared key order lets Spark join the aggregates
to each other on their existing hash partitioning, without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import seed_number, seed_play_in, seed_region

TEAM_SEASON = ("league_id", "season", "team_id")

#: Box-score counts, in output order.
BOX_STATS = ("fgm", "fga", "fgm3", "fga3", "ftm", "fta", "or", "dr", "ast", "to", "stl", "blk", "pf")

#: The 26 per-team features that feed the pairwise model inputs, in order.
FEATURE_COLUMNS = (
    "wins", "losses", "games", "win_pct", "avg_pts_scored", "avg_pts_allowed", "avg_margin",
    "away_win_pct",
    "fg_pct", "fg3_pct", "ft_pct", "avg_or", "avg_dr", "total_rebounds", "avg_ast", "avg_to",
    "ast_to_ratio", "avg_stl", "avg_blk", "avg_pf",
    "elo_rating", "last10_win_pct", "seed_num",
    "avg_ordinal_rank", "best_ordinal_rank", "ordinal_count",
)

#: Columns of the stored team-season feature table, in order.
TEAM_SEASON_FEATURE_COLUMNS = ("league_id", "season", "team_id", "seed", "seed_region") + FEATURE_COLUMNS


def season_records(team_games: DataFrame) -> DataFrame:
    """Wins, losses, games, win share and mean points for, against and margin per team-season."""
    return (
        team_games.groupBy(*TEAM_SEASON)
        .agg(
            F.sum("won").cast("bigint").alias("wins"),
            F.count(F.lit(1)).alias("games"),
            F.avg("points_for").alias("avg_pts_scored"),
            F.avg("points_against").alias("avg_pts_allowed"),
            F.avg(F.col("points_for") - F.col("points_against")).alias("avg_margin"),
        )
        .select(
            *TEAM_SEASON,
            "wins",
            (F.col("games") - F.col("wins")).alias("losses"),
            "games",
            (F.col("wins") / F.col("games")).alias("win_pct"),
            "avg_pts_scored", "avg_pts_allowed", "avg_margin",
        )
    )


def away_records(team_games: DataFrame) -> DataFrame:
    """Share of away games won; only teams with an away game get a row."""
    return (
        team_games.where(F.col("is_away"))
        .groupBy(*TEAM_SEASON)
        .agg(F.count(F.lit(1)).alias("away_games"), F.sum("won").cast("bigint").alias("away_wins"))
        .withColumn("away_win_pct", F.col("away_wins") / F.col("away_games"))
    )


def _ratio(num: str, den: str, otherwise: float):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(otherwise))


def box_score_features(box_scores: DataFrame, valid_games: DataFrame) -> DataFrame:
    """Mean box-score counts and the shooting, rebound and assist ratios per team-season.

    Exact repeats count once; only games that settled as valid contribute. Each game gives the
    winner its ``w_`` line and the loser its ``l_`` line; means skip null stats.
    """
    lines = box_scores.dropDuplicates(["game_id"])
    kept = lines.join(valid_games.select("game_id"), "game_id", "left_semi")

    def side(prefix: str, team: str):
        return F.struct(F.col(team).alias("team_id"), *[F.col(f"{prefix}{s}").alias(s) for s in BOX_STATS])

    per_team = kept.select("league_id", "season", F.inline(F.array(side("w_", "w_team_id"), side("l_", "l_team_id"))))
    means = per_team.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("box_games"), *[F.avg(s).alias(f"avg_{s}") for s in BOX_STATS]
    )
    return means.select(
        *TEAM_SEASON, "box_games", *[f"avg_{s}" for s in BOX_STATS],
        _ratio("avg_fgm", "avg_fga", 0.0).alias("fg_pct"),
        _ratio("avg_fgm3", "avg_fga3", 0.0).alias("fg3_pct"),
        _ratio("avg_ftm", "avg_fta", 0.0).alias("ft_pct"),
        (F.col("avg_or") + F.col("avg_dr")).alias("total_rebounds"),
        _ratio("avg_ast", "avg_to", 1.0).alias("ast_to_ratio"),
    )


def ordinal_consensus(rank_snapshots: DataFrame) -> DataFrame:
    """Mean rank, best rank and number of ranking rows per team-season, repeats counted once.

    Partitioned by season and team, the rows move once for both steps.
    """
    rows = rank_snapshots.select(*TEAM_SEASON, "ranking_day", "system_name", "ordinal_rank").repartition("season", "team_id")
    distinct_rows = rows.dropDuplicates(["season", "ranking_day", "system_name", "team_id"])
    return distinct_rows.groupBy(*TEAM_SEASON).agg(
        F.avg("ordinal_rank").alias("avg_ordinal_rank"),
        F.min("ordinal_rank").alias("best_ordinal_rank"),
        F.count(F.lit(1)).alias("ordinal_count"),
    )


def rolling_form(team_games: DataFrame, n: int = 10) -> DataFrame:
    """Win share over each game and up to ``n - 1`` earlier games of the team's season."""
    frame = (
        Window.partitionBy(*TEAM_SEASON).orderBy("day_num", "game_id").rowsBetween(-(n - 1), Window.currentRow)
    )
    wins = F.sum("won").over(frame).cast("int")
    games = F.count(F.lit(1)).over(frame).cast("int")
    return team_games.select(
        "game_id", "team_id", "league_id", "season", "day_num",
        games.alias("recent_games"), wins.alias("recent_wins"),
    ).withColumn("recent_form", F.col("recent_wins") / F.col("recent_games"))


def last10_form(rolling: DataFrame) -> DataFrame:
    """Form at the team's last game of the season, ordered by (day_num, game_id)."""
    return rolling.groupBy(*TEAM_SEASON).agg(
        F.max_by("recent_form", F.struct("day_num", "game_id")).alias("last10_win_pct")
    )


def parse_seeds(seeds: DataFrame) -> DataFrame:
    """Region letter, seed number and play-in marker of every seed row."""
    seed = F.col("seed")
    return seeds.select(
        "league_id", "season", "team_id", "seed",
        seed_region(seed).alias("seed_region"),
        seed_number(seed).alias("seed_num"),
        seed_play_in(seed).alias("play_in"),
    )


def assemble_team_features(
    records: DataFrame,
    away: DataFrame,
    box: DataFrame,
    elo: DataFrame,
    last10: DataFrame,
    seeds: DataFrame,
    ordinals: DataFrame | None,
    fill: bool = True,
) -> DataFrame:
    """Left-join every feature source onto the season records, then fill numeric nulls with 0.

    Only teams that played in a season have a row. After the fill, unseeded or unranked teams
    have seed number and ranks 0, and a team without box scores has ``ast_to_ratio`` 0; the seed
    text and region stay null.
    """
    joined = (
        records
        .join(away.select(*TEAM_SEASON, "away_win_pct"), list(TEAM_SEASON), "left")
        .join(box.select(*TEAM_SEASON, "fg_pct", "fg3_pct", "ft_pct", "avg_or", "avg_dr", "total_rebounds",
                         "avg_ast", "avg_to", "ast_to_ratio", "avg_stl", "avg_blk", "avg_pf"),
              list(TEAM_SEASON), "left")
        .join(elo.select(*TEAM_SEASON, "elo_rating"), list(TEAM_SEASON), "left")
        .join(last10.select(*TEAM_SEASON, "last10_win_pct"), list(TEAM_SEASON), "left")
        .join(seeds.select(*TEAM_SEASON, "seed", "seed_region", "seed_num"), list(TEAM_SEASON), "left")
    )
    if ordinals is not None:
        joined = joined.join(
            ordinals.select(*TEAM_SEASON, "avg_ordinal_rank", "best_ordinal_rank", "ordinal_count"),
            list(TEAM_SEASON), "left",
        )
    else:
        joined = joined.select(
            "*",
            F.lit(None).cast("double").alias("avg_ordinal_rank"),
            F.lit(None).cast("int").alias("best_ordinal_rank"),
            F.lit(None).cast("bigint").alias("ordinal_count"),
        )
    out = joined.select(*TEAM_SEASON_FEATURE_COLUMNS)
    return fill_numeric(out) if fill else out


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace nulls in numeric columns with ``value``; text columns keep their nulls."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "byte", "decimal")]
    return df.fillna(value, subset=numeric)

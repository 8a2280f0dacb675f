"""Settling fed game results into valid games, and the per-team view of each game.

Fed results arrive more than once: exact re-deliveries, later corrections, and bad rows. Settling
keeps, per ``game_id``, the version with the greatest ``loaded_at`` (one hash aggregate with
map-side partial aggregation, so a hot league or game never gathers into one task), normalises the
venue, and checks the latest version. Rejected games go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import VENUES, normalize_venue, opposite_venue

#: Columns of a settled game row, in output order.
GAME_COLUMNS = (
    "game_id", "league_id", "season", "day_num", "w_team_id", "w_score",
    "l_team_id", "l_score", "w_loc", "num_ot", "loaded_at",
)


def latest_versions(games: DataFrame, version_col: str = "loaded_at") -> DataFrame:
    """One row per ``game_id``: the version with the greatest ``version_col``, its venue normalised.

    Rows equal in (game_id, version) are copies, so the choice never depends on row order, nor on
    the columns being chosen one by one. Every column has a fixed width, the venue as its number, so
    Spark aggregates by hash and sorts nothing.
    """
    venues = F.array(*map(F.lit, VENUES))
    coded = games.withColumn("w_loc", F.array_position(venues, normalize_venue(F.col("w_loc"))))
    cols = [c for c in games.columns if c != "game_id"]
    latest = coded.groupBy("game_id").agg(*[F.max_by(c, version_col).alias(c) for c in cols])
    return latest.withColumn("w_loc", F.get(venues, (F.col("w_loc") - 1).cast("int")))


def _team_leagues(teams: DataFrame) -> DataFrame:
    return teams.select("team_id", "league_id").dropDuplicates(["team_id"])


def flag_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Latest version of every game with a normalised venue and a ``reason`` (null when valid)."""
    latest = latest_versions(games.select(*GAME_COLUMNS))
    leagues = _team_leagues(teams)
    w_league = leagues.select(F.col("team_id").alias("w_team_id"), F.col("league_id").alias("_w_league"))
    l_league = leagues.select(F.col("team_id").alias("l_team_id"), F.col("league_id").alias("_l_league"))
    joined = latest.join(w_league, "w_team_id", "left").join(l_league, "l_team_id", "left")
    reason = (
        F.when(F.col("day_num").isNull(), F.lit("missing day_num"))
        .when(~(F.col("w_score") > F.col("l_score")), F.lit("winner score not above loser score"))
        .when(F.col("w_team_id") == F.col("l_team_id"), F.lit("team plays itself"))
        .when(F.col("_w_league").isNull() | (F.col("_w_league") != F.col("league_id")),
              F.lit("winner not a team of the league"))
        .when(F.col("_l_league").isNull() | (F.col("_l_league") != F.col("league_id")),
              F.lit("loser not a team of the league"))
    )
    return joined.select(*GAME_COLUMNS, reason.alias("reason"))


def clean_game_results(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Valid games: one row per game, the latest delivery, passing every check."""
    return flag_games(games, teams).where(F.col("reason").isNull()).select(*GAME_COLUMNS)


def quarantined_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Latest versions of rejected games, with the reason of the first failed check."""
    return flag_games(games, teams).where(F.col("reason").isNotNull())


def team_games(valid: DataFrame) -> DataFrame:
    """Two rows per game, the winner's and the loser's, each from that team's point of view."""
    winner = F.struct(
        F.col("w_team_id").alias("team_id"),
        F.col("l_team_id").alias("opponent_id"),
        F.lit(1).alias("won"),
        F.col("w_score").alias("points_for"),
        F.col("l_score").alias("points_against"),
        F.col("w_loc").alias("venue"),
    )
    loser = F.struct(
        F.col("l_team_id").alias("team_id"),
        F.col("w_team_id").alias("opponent_id"),
        F.lit(0).alias("won"),
        F.col("l_score").alias("points_for"),
        F.col("w_score").alias("points_against"),
        opposite_venue(F.col("w_loc")).alias("venue"),
    )
    sides = valid.select(
        "game_id", "league_id", "season", "day_num", "num_ot", F.inline(F.array(winner, loser))
    )
    return sides.select(
        "game_id", "team_id", "league_id", "season", "day_num", "opponent_id", "won",
        "points_for", "points_against", "venue",
        F.coalesce(F.col("venue") == "A", F.lit(False)).alias("is_away"),
        "num_ot",
    )


#: Columns of the merged valid-games table: game columns, the winning source and its version time.
MERGED_COLUMNS = (
    "game_id", "league_id", "season", "day_num", "w_team_id", "w_score", "l_team_id", "l_score",
    "w_loc", "num_ot", "source", "version_at",
)

#: Stored form: the merged columns plus the drop line that supplied the version, if any.
STORED_MERGED_COLUMNS = MERGED_COLUMNS + ("source_file", "source_line")

_CANDIDATE_ORDER = ("version_at", "_source_rank", "source_file", "source_line")


def result_candidates(valid: DataFrame) -> DataFrame:
    """Settled games as merge candidates, versioned by ``loaded_at``."""
    return valid.select(
        *GAME_COLUMNS[:-1], F.lit("results").alias("source"), F.col("loaded_at").alias("version_at"),
        F.lit(0).alias("_source_rank"), F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("int").alias("source_line"),
    )


def drop_candidates(valid_lines: DataFrame) -> DataFrame:
    """Valid raw result lines as merge candidates, versioned by ``landed_at``."""
    return valid_lines.select(
        *GAME_COLUMNS[:-1], F.lit("drop").alias("source"), F.col("landed_at").alias("version_at"),
        F.lit(1).alias("_source_rank"), F.col("drop_file").alias("source_file"), F.col("line_no").alias("source_line"),
    )


def stored_candidates(merged: DataFrame) -> DataFrame:
    """Rows of a merged valid-games table as candidates again, keeping their source rank."""
    return merged.select(
        *MERGED_COLUMNS,
        F.when(F.col("source") == "drop", F.lit(1)).otherwise(F.lit(0)).alias("_source_rank"),
        "source_file", "source_line",
    )


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per game: the candidate with the latest version; on a tie a drop line wins.

    Identical re-deliveries tie on every ordering field and carry the same game, so applying
    the same drops again leaves the result unchanged.
    """
    payload = [c for c in STORED_MERGED_COLUMNS if c != "game_id"]
    return (
        candidates.groupBy("game_id")
        .agg(F.max_by(F.struct(*payload), F.struct(*_CANDIDATE_ORDER)).alias("_v"))
        .select("game_id", "_v.*")
        .select(*STORED_MERGED_COLUMNS)
    )

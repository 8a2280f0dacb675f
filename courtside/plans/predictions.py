"""Baseline, prediction and bracket jobs over a source folder.

The stored predictions these jobs read are the seed-gap baseline of the current season's
template, built here from the tables; a model's predictions have the same shape and can be
passed to the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import bracket as br
from courtside.operators import evaluation as ev
from courtside.operators import predictions as pr
from courtside.operators.matchups import HOLDOUT_SEASON, canonical_matchups, season_split
from courtside.plans.context import LeagueData
from courtside.session import checkpoint_root


def _seed_games(data: LeagueData) -> DataFrame:
    return ev.seed_baseline_probabilities(canonical_matchups(data.src.bracket_results), data.parsed_seeds)


def seed_baseline_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return _seed_games(LeagueData(spark, root))


def prediction_scores(spark: SparkSession, root: str) -> DataFrame:
    """Seed-baseline scores per league and season of knockout games."""
    return ev.prediction_scores(_seed_games(LeagueData(spark, root)), "p", "team1_won", ["league_id", "season"])


def constant_baseline_scores(spark: SparkSession, root: str) -> DataFrame:
    rows = season_split(LeagueData(spark, root).training_features()).where(F.col("split") == "holdout")
    return ev.constant_baseline_scores(rows)


def prediction_histogram(spark: SparkSession, root: str) -> DataFrame:
    games = _seed_games(LeagueData(spark, root)).where(F.col("season") == HOLDOUT_SEASON)
    return ev.prediction_histogram(games, "p")


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    from courtside.functions.columns import clip

    games = _seed_games(LeagueData(spark, root)).where(F.col("season") == HOLDOUT_SEASON)
    return ev.calibration_curve(games.withColumn("p", clip(F.col("p"), 0.001)), "p", "team1_won")


def _stored_predictions(data: LeagueData) -> DataFrame:
    return pr.seed_baseline_predictions(data.src.matchup_template, data.src.league_teams, data.current_seeds())


def seed_baseline_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _stored_predictions(LeagueData(spark, root))


def prediction_stats(spark: SparkSession, root: str) -> DataFrame:
    return pr.prediction_stats(_stored_predictions(LeagueData(spark, root)))


def enrich_predictions(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData(spark, root)
    return pr.enrich_predictions(_stored_predictions(data), data.src.league_teams, data.current_seeds())


def list_predictions(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData(spark, root)
    return pr.list_predictions(_stored_predictions(data).select("id", "pred"), data.src.league_teams,
                               data.current_seeds())


def matchup_lookup(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData(spark, root)
    preds = _stored_predictions(data)
    return pr.matchup_lookup(pr.lookup_requests(preds), preds, data.src.league_teams)


def prediction_preview(spark: SparkSession, root: str) -> DataFrame:
    return pr.prediction_preview(_stored_predictions(LeagueData(spark, root)))


def first_round_preview(spark: SparkSession, root: str) -> DataFrame:
    """Write the first-round table of the seed baseline and return it."""
    data = LeagueData(spark, root)
    preds = _stored_predictions(data)
    enriched = pr.enrich_predictions(preds, data.src.league_teams, data.current_seeds())
    first = pr.first_round_preview(enriched, data.src.league_teams, data.src.league_seasons, data.current_season)
    return data.store.write(first, "first_round_baseline")


def seeded_teams(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData(spark, root)
    return br.seeded_teams(data.parsed_seeds, data.src.league_teams, data.src.league_seasons)


def _current_field(data: LeagueData) -> DataFrame:
    return br.seeded_teams(data.current_seeds(), data.src.league_teams, data.src.league_seasons)


def teams_by_region(spark: SparkSession, root: str) -> DataFrame:
    return br.teams_by_region(_current_field(LeagueData(spark, root)))


def _bracket(data: LeagueData):
    field = _current_field(data)
    checkpoint_root(data.spark)
    pairs = br.seeded_pairs(_stored_predictions(data), field).checkpoint()
    opening = br.opening_round(field, pairs)
    games, final_field = br.advance_bracket(opening, pairs)
    return field, opening, games, final_field


def opening_round(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData(spark, root)
    field = _current_field(data)
    return br.opening_round(field, br.seeded_pairs(_stored_predictions(data), field))


def advance_bracket(spark: SparkSession, root: str) -> DataFrame:
    _, _, games, _ = _bracket(LeagueData(spark, root))
    return games


def bracket_summary(spark: SparkSession, root: str) -> DataFrame:
    field, _, games, final_field = _bracket(LeagueData(spark, root))
    return br.bracket_summary(games, final_field, field)


def advancement_odds(spark: SparkSession, root: str) -> DataFrame:
    """For every seeded team of the current season, the probability of getting past each round."""
    data = LeagueData(spark, root)
    return br.advancement_odds(data.current_seeds(), _stored_predictions(data))

"""Feature-table jobs: the stored team-season, training and scoring tables and their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import matchups as mu
from courtside.operators import quality as qa
from courtside.operators.matchups import INPUT_COLUMNS
from courtside.plans.context import LeagueData
from courtside.sources.tables import LEAGUE_TABLES, SEASON_TABLES


def team_season_features(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Build and store the per-team season feature table, or reuse the stored one."""
    return LeagueData(spark, root).team_features(force=force)


def training_features(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    return LeagueData(spark, root).training_features(force=force)


def scoring_features(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    return LeagueData(spark, root).scoring_features(force=force)


def canonical_matchups(spark: SparkSession, root: str) -> DataFrame:
    return mu.canonical_matchups(LeagueData(spark, root).src.bracket_results)


def parse_matchup_ids(spark: SparkSession, root: str) -> DataFrame:
    return mu.parse_matchup_ids(LeagueData(spark, root).src.matchup_template)


def template_field_sizes(spark: SparkSession, root: str) -> DataFrame:
    src = LeagueData(spark, root).src
    return mu.template_field_sizes(src.matchup_template, src.league_teams)


def season_split(spark: SparkSession, root: str) -> DataFrame:
    """Split label of every stored training row by season."""
    return mu.season_split(LeagueData(spark, root).training_features()).select("game_id", "season", "split")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return qa.class_balance(mu.season_split(LeagueData(spark, root).training_features()))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    return qa.feature_summary(LeagueData(spark, root).training_features())


def training_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per season and model input in the training pairs before the zero fill."""
    return qa.season_null_audit(LeagueData(spark, root).training_features_unfilled(), INPUT_COLUMNS)


def feature_rows_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Rows per season of the three stored feature tables."""
    data = LeagueData(spark, root)
    tables = {
        "team_season_features": data.team_features(),
        "training_features": data.training_features(),
        "scoring_features": data.scoring_features(),
    }
    return qa.rows_per_season({k: v.select("season") for k, v in tables.items()})


def _season_tables(data: LeagueData) -> dict[str, DataFrame]:
    return {name: data.src.table(name) for name in SEASON_TABLES}


def rows_per_season(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData(spark, root)
    return qa.rows_per_season({k: v.select("season") for k, v in _season_tables(data).items()})


def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData(spark, root)
    return qa.season_coverage({k: v.select("season") for k, v in _season_tables(data).items()})


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData(spark, root)
    return qa.null_audit({name: data.src.table(name) for name in LEAGUE_TABLES})


def null_audit_by_season(spark: SparkSession, root: str) -> DataFrame:
    return qa.null_audit_by_season(_season_tables(LeagueData(spark, root)))


def null_columns_per_season(spark: SparkSession, root: str) -> DataFrame:
    return qa.null_columns_per_season(qa.null_audit_by_season(_season_tables(LeagueData(spark, root))))


def load_check_report(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData(spark, root)
    readers = {name: (lambda n=name: data.src.table(n)) for name in LEAGUE_TABLES}
    return qa.load_check_report(spark, readers)


def feature_nulls_before_fill(spark: SparkSession, root: str) -> DataFrame:
    """Null audit of the team-season features as assembled, before the zero fill."""
    features = LeagueData(spark, root).build_team_features(fill=False)
    return qa.null_audit({"team_season_features": features}).where(F.col("null_count") > 0)

"""One source folder's tables and the frames derived from them, built once per job.

``LeagueData`` is the unit a job works on: lazy handles on the delivered tables, the settled
valid games and every feature frame, each defined once so that jobs composing several of
them share one plan per frame. Stored products go to the ``TableStore`` of the source.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import CURRENT_SEASON
from courtside.operators import features as feat
from courtside.operators.games import clean_game_results, quarantined_games, team_games
from courtside.operators.ratings import elo_ratings
from courtside.sources.store import TableStore
from courtside.sources.tables import Sources


class LeagueData:
    """Tables of one source folder plus their derived frames."""

    def __init__(self, spark: SparkSession, root: str, store: TableStore | None = None,
                 current_season: int = CURRENT_SEASON, sources: Sources | None = None):
        self.spark = spark
        self.root = root
        self.src = sources or Sources(spark, root)
        if store:
            self.__dict__["store"] = store
        self.current_season = current_season
        self._stored: dict[str, DataFrame] = {}

    @cached_property
    def store(self) -> TableStore:
        """Looked up when first used: a job that stores nothing needs no folder for stored tables."""
        return TableStore.for_source(self.spark, self.root)

    def with_games(self, valid_games: DataFrame) -> LeagueData:
        """The same tables and store, with ``valid_games`` in place of the settled fed results."""
        other = LeagueData(self.spark, self.root, self.store, self.current_season, self.src)
        other.__dict__["valid_games"] = valid_games
        return other

    # Settled games -------------------------------------------------------------------------

    @cached_property
    def valid_games(self) -> DataFrame:
        return clean_game_results(self.src.game_results, self.src.league_teams)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantined_games(self.src.game_results, self.src.league_teams)

    @cached_property
    def team_games(self) -> DataFrame:
        return team_games(self.valid_games)

    # Features ------------------------------------------------------------------------------

    @cached_property
    def season_records(self) -> DataFrame:
        return feat.season_records(self.team_games)

    @cached_property
    def away_records(self) -> DataFrame:
        return feat.away_records(self.team_games)

    @cached_property
    def box_score_features(self) -> DataFrame:
        return feat.box_score_features(self.src.box_scores, self.valid_games)

    @cached_property
    def ordinal_consensus(self) -> DataFrame:
        return feat.ordinal_consensus(self.src.rank_snapshots)

    @cached_property
    def rolling_form(self) -> DataFrame:
        return feat.rolling_form(self.team_games)

    @cached_property
    def last10_form(self) -> DataFrame:
        return feat.last10_form(self.rolling_form)

    @cached_property
    def elo_ratings(self) -> DataFrame:
        return elo_ratings(self.valid_games)

    @cached_property
    def parsed_seeds(self) -> DataFrame:
        return feat.parse_seeds(self.src.bracket_seeds)

    def current_seeds(self) -> DataFrame:
        return self.parsed_seeds.where(F.col("season") == self.current_season)

    def build_team_features(self, fill: bool = True) -> DataFrame:
        return feat.assemble_team_features(
            self.season_records, self.away_records, self.box_score_features, self.elo_ratings,
            self.last10_form, self.parsed_seeds, self.ordinal_consensus, fill=fill,
        )

    # Stored feature tables -------------------------------------------------------------------

    def _materialize(self, name: str, build, force: bool, key: str | None = None) -> DataFrame:
        """The stored table ``name``, built at most once per instance.

        The inputs of one instance do not change, so a table built (or forced) once is reused by
        every later request of the same instance.
        """
        if name not in self._stored:
            self._stored[name] = self.store.materialize(name, build, force=force, key=key)
        return self._stored[name]

    def team_features(self, force: bool = False) -> DataFrame:
        """The stored team-season feature table, built and written unless it already exists.

        Stored in folders by season, one file each, so that readers of a season open no other. The
        settled games feed five aggregates and the Elo fold, so they are written once first and
        every branch reads the stored rows instead of settling the fed results again.
        """
        def build():
            settled = self.store.write(self.valid_games, "settled_games")
            return self.with_games(settled).build_team_features().repartition("season")

        stored = self._materialize("team_season_features", build, force, key="season")
        return stored.select(*feat.TEAM_SEASON_FEATURE_COLUMNS)

    def training_features(self, force: bool = False) -> DataFrame:
        """Stored labelled knockout pairs with both sides' features (seasons from 2003)."""
        from courtside.operators.matchups import training_features

        def build():
            return training_features(self.src.bracket_results, self.team_features(force=force))

        return self._materialize("training_features", build, force)

    def training_features_unfilled(self) -> DataFrame:
        """Training pairs as built, before the final zero fill, for auditing."""
        from courtside.operators.matchups import training_features

        return training_features(self.src.bracket_results, self.team_features(), fill=False)

    def scoring_features(self, force: bool = False) -> DataFrame:
        """Stored template pairs with both sides' features."""
        from courtside.operators.matchups import scoring_features

        def build():
            return scoring_features(self.src.matchup_template, self.src.league_teams, self.team_features(force=force))

        return self._materialize("scoring_features", build, force)

"""The delivered tables and how to read them.

``Sources`` opens each table of a source folder lazily (``<root>/<name>.parquet``), so a job only
scans what it uses, and Parquet column pruning and filter pushdown reach every scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

#: The nine tables a league feed delivers, in manifest order.
LEAGUE_TABLES = (
    "league_teams",
    "league_seasons",
    "game_results",
    "box_scores",
    "bracket_results",
    "bracket_seeds",
    "rank_snapshots",
    "matchup_template",
    "result_drops",
)

#: Tables keyed by season, for the season-level quality reports.
SEASON_TABLES = (
    "league_seasons",
    "game_results",
    "box_scores",
    "bracket_results",
    "bracket_seeds",
    "rank_snapshots",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Sources:
    """Lazy handles on the delivered tables of one source folder.

    Delivered folders hold ``<name>.parquet``; tables that were ingested into a store are read with
    its ``read``.
    """

    def __init__(self, spark: SparkSession, root: str, read: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = read or (lambda name: read_table(spark, self.root, name))

    @cached_property
    def league_teams(self) -> DataFrame:
        return self.table("league_teams")

    @cached_property
    def league_seasons(self) -> DataFrame:
        return self.table("league_seasons")

    @cached_property
    def game_results(self) -> DataFrame:
        return self.table("game_results")

    @cached_property
    def box_scores(self) -> DataFrame:
        return self.table("box_scores")

    @cached_property
    def bracket_results(self) -> DataFrame:
        return self.table("bracket_results")

    @cached_property
    def bracket_seeds(self) -> DataFrame:
        return self.table("bracket_seeds")

    @cached_property
    def rank_snapshots(self) -> DataFrame:
        return self.table("rank_snapshots")

    @cached_property
    def matchup_template(self) -> DataFrame:
        return self.table("matchup_template")

    @cached_property
    def result_drops(self) -> DataFrame:
        return self.table("result_drops")

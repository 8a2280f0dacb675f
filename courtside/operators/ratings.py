"""End-of-season Elo ratings, folded over valid games in time order.

Elo is a sequential fold: every game reads the ratings left by the previous one, so no window
or aggregate can express it. But games of different teams do not touch each other, and a team
belongs to one league. So a task folds all its leagues together, day by day: games are
hash-partitioned by league and sorted by time within partitions (Spark's external sort, which
spills), and ``mapInPandas`` streams them through one array of ratings. A day's games are
updated at once; where a team plays twice, its second game waits for the first. Memory per task
is one number per team, never its games.

Rules: a team first seen starts at ``init``. Before a league's first game of a new season, the
ratings of its known teams are recorded for its last season and drawn towards their mean: a team
keeps the share ``carry`` of its distance. The home side gets ``home_adv`` in the expectation only;
the winner gains and the loser loses ``k`` times the loser's expectation. Updates are zero-sum and
newcomers enter at ``init``, so each league-season mean stays ``init``.

The ratings recorded for a season are the whole state at its end. So a fold can go on from stored ones,
and a change in a league's last season replays that season only, with the same result to the last bit.

Several settings of the constants are replayed together, each with ratings of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ELO_SCHEMA = "league_id bigint, season int, team_id bigint, elo_rating double"

_FOLD_COLUMNS = ("league_id", "season", "day_num", "game_id", "w_team_id", "l_team_id", "w_loc")

#: The day of rows that carry a stored rating to go on from; no game is played on it.
_START_DAY = -(1 << 31)


def waves(winners: np.ndarray, losers: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of games that can be updated together: each the first open one of both its teams."""
    open_ = np.arange(len(winners))
    while len(open_):
        sides = np.stack([winners[open_], losers[open_]], axis=1).ravel()
        first = np.zeros(len(sides), bool)
        first[np.unique(sides, return_index=True)[1]] = True
        ready = first[::2] & first[1::2]
        yield open_[ready]
        open_ = open_[~ready]


class _Standings:
    """Ratings of all teams of a task, a column for each setting; a team that has not played yet has none (NaN)."""

    def __init__(self, settings: Sequence[tuple[float, float, float]], init: float):
        self.k, self.home_adv, self.carry = np.array(settings, np.float64).reshape(-1, 3).T
        self.init, self.games, self.loss = init, 0, np.zeros(len(settings))
        self.slots: dict[int, int] = {}
        self.team, self.league, self.rating = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(settings)))
        self.season: dict[int, int] = {}
        self.resumed: dict[int, int] = {}
        self.closed: list[tuple[np.ndarray, ...]] = []

    def places(self, teams: np.ndarray, leagues: np.ndarray) -> np.ndarray:
        """The array position of each team, with room for new ones."""
        ids, first, inverse = np.unique(teams, return_index=True, return_inverse=True)
        new = np.array([i for i, team in enumerate(ids.tolist()) if team not in self.slots], np.int64)
        self.slots.update(zip(ids[new].tolist(), range(len(self.team), len(self.team) + len(new))))
        self.team = np.append(self.team, ids[new])
        self.league = np.append(self.league, leagues[first[new]])
        self.rating = np.append(self.rating, np.full((len(new), len(self.k)), np.nan), axis=0)
        return np.array([self.slots[team] for team in ids.tolist()], np.int64)[inverse]

    def close_season(self, league: int) -> None:
        """Record a league's ratings for its last season, and draw them towards their mean."""
        known = np.flatnonzero((self.league == league) & ~np.isnan(self.rating[:, 0]))
        known = known[np.argsort(self.team[known])]  # the mean's last bit depends on the order
        ended = self.rating[known]
        mean = ended.mean(axis=0)
        self.rating[known] = mean + self.carry * (ended - mean)
        if self.resumed.get(league) != self.season[league]:
            self.closed.append((np.full(len(known), league), np.full(len(known), self.season[league], np.int32), self.team[known], ended[:, 0]))

    def resume(self, teams: np.ndarray, ratings: np.ndarray, season: int) -> None:
        """Go on from ratings recorded for ``season``."""
        self.rating[teams] = ratings[:, None]
        leagues = np.unique(self.league[teams]).tolist()
        self.season.update(dict.fromkeys(leagues, season))
        self.resumed.update(dict.fromkeys(leagues, season))

    def take_closed(self) -> Iterator[pd.DataFrame]:
        """What was recorded since the last call, as one frame."""
        if self.closed:
            columns = map(np.concatenate, zip(*self.closed))
            self.closed = []
            yield pd.DataFrame(dict(zip(("league_id", "season", "team_id", "elo_rating"), columns)))

    def play(self, winners: np.ndarray, losers: np.ndarray, side: np.ndarray) -> None:
        """One update of games without a team in common; ``side`` is 1 where the winner was at home, -1 away."""
        up, down = (np.where(np.isnan(r), self.init, r) for r in (self.rating[winners], self.rating[losers]))
        odds = 10.0 ** ((up + self.home_adv * side[:, None] - down) / 400.0)
        if len(self.k) > 1:
            self.loss += np.log1p(1.0 / odds).sum(axis=0)
        self.games += len(winners)
        gain = self.k / (1.0 + odds)
        self.rating[winners], self.rating[losers] = up + gain, down - gain


def _replayed(table: _Standings, batches: Iterator[pd.DataFrame]) -> Iterator[None]:
    """Play all games in order, one batch of rows at a time."""
    for games in batches:
        if games.empty:
            continue
        leagues, seasons = games["league_id"].to_numpy(), games["season"].to_numpy()
        places = table.places(games[["w_team_id", "l_team_id"]].to_numpy().ravel(), np.repeat(leagues, 2))
        winners, losers = places[::2], places[1::2]
        side = (games["w_loc"] == "H").to_numpy().astype(float) - (games["w_loc"] == "A").to_numpy()
        days = games["day_num"].to_numpy()
        cuts = np.flatnonzero((seasons[1:] != seasons[:-1]) | (days[1:] != days[:-1])) + 1
        for day in np.split(np.arange(len(games)), cuts):
            season = int(seasons[day[0]])
            if days[day[0]] == _START_DAY:
                table.resume(winners[day], games["rating"].to_numpy()[day], season)
                continue
            for league in np.unique(leagues[day]).tolist():
                if table.season.get(league, season) != season:
                    table.close_season(league)
                table.season[league] = season
            for wave in waves(winners[day], losers[day]):
                table.play(winners[day[wave]], losers[day[wave]], side[day[wave]])
        yield


def _elo_fold(k: float, home_adv: float, init: float, carry: float):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _Standings([(k, home_adv, carry)], init)
        for _ in _replayed(table, batches):
            yield from table.take_closed()
        for league in table.season:
            table.close_season(league)
        yield from table.take_closed()

    return fold


def elo_ratings(
    valid_games: DataFrame,
    k: float = 32.0,
    home_adv: float = 100.0,
    init: float = 1500.0,
    carry: float = 0.75,
    start: DataFrame | None = None,
) -> DataFrame:
    """End-of-season rating of every known team, per league and season with games.

    Idle teams keep a row each season once known. Games are ordered by
    (season, day_num, game_id) within each league. ``start`` has ratings recorded for an earlier season
    of a league, which its games then go on from; that season is not returned again.
    """
    rows = valid_games.select(*_FOLD_COLUMNS, F.lit(None).cast("double").alias("rating"))
    if start is not None:
        team = F.col("team_id")
        rows = rows.unionByName(start.select(
            "league_id", "season", F.lit(_START_DAY).alias("day_num"), F.lit(0).cast("bigint").alias("game_id"), team.alias("w_team_id"),
            team.alias("l_team_id"), F.lit(None).cast("string").alias("w_loc"), F.col("elo_rating").alias("rating")))
    ordered = rows.repartition("league_id").sortWithinPartitions("season", "day_num", "game_id")
    return ordered.mapInPandas(_elo_fold(k, home_adv, init, carry), ELO_SCHEMA)


def replayed_ratings(valid_games: DataFrame, stored: DataFrame, first: DataFrame) -> DataFrame:
    """Ratings of the leagues in ``first`` from its ``season`` on, continued from the ``stored`` ones before it."""
    begins = first.select("league_id", F.col("season").alias("_first"))
    earlier = stored.join(begins, "league_id").where("season < _first")
    last = earlier.groupBy("league_id").agg(F.max("season").alias("season"))
    games = valid_games.join(begins, "league_id").where("season >= _first")
    return elo_ratings(games, start=earlier.join(last, ["league_id", "season"]))


def elo_setting_losses(valid_games: DataFrame, settings: Sequence[tuple[float, float, float]], init: float = 1500.0) -> DataFrame:
    """``games`` and ``log_loss`` of each setting (k, home advantage, carry; ``setting`` is its place in the list).

    Every game is scored by the winner's expectation before it changes the ratings; all leagues count together.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _Standings(settings, init)
        for _ in _replayed(table, batches):
            table.closed = []
        yield pd.DataFrame({"setting": range(len(settings)), "games": table.games, "loss": table.loss})

    ordered = valid_games.select(*_FOLD_COLUMNS).repartition("league_id").sortWithinPartitions("season", "day_num", "game_id")
    sums = ordered.mapInPandas(fold, "setting int, games bigint, loss double").groupBy("setting")
    return sums.agg(F.sum("games").alias("games"), F.sum("loss").alias("loss")).where("games > 0").select("setting", "games", (F.col("loss") / F.col("games")).alias("log_loss"))

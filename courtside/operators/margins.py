"""Team ratings from winning margins, adjusted for opponents and venue.

Each league-season is one ridge regression: a game's margin is explained by the difference of the two
teams' ratings and by the home edge. The regression needs sums over the games of each pair of teams
only, which Spark adds up before any league-season comes together in a task. What comes together grows
with the number of teams, not of games.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARGIN_SCHEMA = "league_id bigint, season int, team_id bigint, games bigint, rating double, schedule double, home_edge double"


def _solve_season(pairs: pd.DataFrame) -> pd.DataFrame:
    teams, place = np.unique(pairs[["low", "high"]].to_numpy(), return_inverse=True)
    low, high = place.reshape(-1, 2).T
    met = np.zeros((len(teams), len(teams)))
    np.add.at(met, (low, high), pairs["n"])
    met += met.T
    games, margin, venue = met.sum(axis=1), np.zeros(len(teams)), np.zeros(len(teams))
    for total, column in ((margin, "margin"), (venue, "venue")):
        np.add.at(total, low, pairs[column])
        np.subtract.at(total, high, pairs[column])
    left = np.block([[np.diag(games + 1) - met, venue[:, None]], [venue, np.array([pairs["home_games"].sum() + 1.0])]])
    solved = np.linalg.solve(left, np.append(margin, pairs["home_margin"].sum()))
    rating, edge = solved[:-1], solved[-1]
    return pd.DataFrame({"league_id": pairs["league_id"].iloc[0], "season": pairs["season"].iloc[0], "team_id": teams,
                         "games": games.astype(np.int64), "rating": rating, "schedule": met @ rating / games, "home_edge": edge})


def adjusted_margin_ratings(valid_games: DataFrame) -> DataFrame:
    """Rating, mean opponent rating and the league-season's home edge for every team that played.

    Ratings and edge minimise the squared unexplained margins plus the squares of all ratings and of the
    edge; so there is always one solution, and the ratings of a league-season add up to 0.
    """
    margin = F.col("w_score") - F.col("l_score")
    side = F.when(F.col("w_loc") == "H", 1).when(F.col("w_loc") == "A", -1).otherwise(0)
    sign = F.when(F.col("w_team_id") < F.col("l_team_id"), 1).otherwise(-1)
    pairs = valid_games.groupBy("league_id", "season", F.least("w_team_id", "l_team_id").alias("low"), F.greatest("w_team_id", "l_team_id").alias("high")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(sign * margin).alias("margin"), F.sum(sign * side).alias("venue"),
        F.sum(side * side).alias("home_games"), F.sum(side * margin).alias("home_margin"))
    return pairs.groupBy("league_id", "season").applyInPandas(_solve_season, MARGIN_SCHEMA)

"""Elo fold against a brute-force loop, a worked case and its laws."""

from __future__ import annotations

import pandas as pd
import pytest
from conftest import  to_pandas
from test_features import FIVE_GAMES, _games
from courtside.operators.ratings import elo_ratings


def brute_force_elo(games: pd.DataFrame) -> pd.DataFrame:
    """Plain loop over the rules, one league at a time."""
    rows = []
    for league, g in games.groupby("league_id"):
        g = g.sort_values(["season", "day_num", "game_id"])
        rating: dict[int, float] = {}
        prev = None
        for r in g.itertuples(index=False):
            if r.season != prev:
                if prev is not None:
                    rows += [(league, prev, t, v) for t, v in rating.items()]
                    m = sum(rating.values()) / len(rating)
                    rating = {t: 0.75 * v + 0.25 * m for t, v in rating.items()}
                prev = r.season
            rating.setdefault(r.w_team_id, 1500.0)
            rating.setdefault(r.l_team_id, 1500.0)
            hw = 100.0 if r.w_loc == "H" else 0.0
            hl = 100.0 if r.w_loc == "A" else 0.0
            e = 1 / (1 + 10 ** ((rating[r.l_team_id] + hl - rating[r.w_team_id] - hw) / 400))
            rating[r.w_team_id] += 32 * (1 - e)
            rating[r.l_team_id] -= 32 * (1 - e)
        rows += [(league, prev, t, v) for t, v in rating.items()]
    out = pd.DataFrame(rows, columns=["league_id", "season", "team_id", "elo_rating"])
    return out.astype({"league_id": "int64", "season": "int32", "team_id": "int64"})


def test_elo_worked_case(spark):
    out = to_pandas(elo_ratings(_games(spark, FIVE_GAMES))).set_index(["season", "team_id"])["elo_rating"]
    expected = {
        (2024, 1101): 1526.026315, (2024, 1102): 1509.448283, (2024, 1103): 1464.525402,
        (2025, 1101): 1491.125140, (2025, 1102): 1519.136898, (2025, 1103): 1473.394052,
        (2025, 1104): 1516.343909,
    }
    assert len(out) == len(expected)
    for key, value in expected.items():
        assert abs(out[key] - value) < 1e-5, (key, out[key], value)

"""Feature operators against SQL restatements and small worked cases."""

from __future__ import annotations

import pandas as pd
import pytest
from conftest import  to_pandas
from courtside.operators.features import last10_form, rolling_form, season_records
from courtside.operators.games import team_games


def _games(spark, rows):
    cols = ["game_id", "league_id", "season", "day_num", "w_team_id", "w_score", "l_team_id", "l_score", "w_loc", "num_ot"]
    return spark.createDataFrame(pd.DataFrame(rows, columns=cols)).selectExpr(
        "CAST(game_id AS BIGINT) game_id", "CAST(league_id AS BIGINT) league_id", "CAST(season AS INT) season",
        "CAST(day_num AS INT) day_num", "CAST(w_team_id AS BIGINT) w_team_id", "CAST(w_score AS INT) w_score",
        "CAST(l_team_id AS BIGINT) l_team_id", "CAST(l_score AS INT) l_score", "w_loc", "CAST(num_ot AS INT) num_ot")


FIVE_GAMES = [
    (1, 1, 2024, 1, 1101, 70, 1102, 60, "H", 0),
    (2, 1, 2024, 2, 1102, 65, 1103, 64, "A", 0),
    (3, 1, 2024, 3, 1101, 80, 1103, 50, "N", 0),
    (4, 1, 2025, 1, 1102, 75, 1101, 70, "H", 0),
    (5, 1, 2025, 2, 1104, 66, 1101, 61, "N", 0),
]


def test_records_worked_case(spark):
    out = to_pandas(season_records(team_games(_games(spark, FIVE_GAMES)))).set_index(["season", "team_id"])
    assert out.loc[(2024, 1101), "wins"] == 2 and out.loc[(2024, 1101), "losses"] == 0
    assert out.loc[(2024, 1102), "avg_pts_scored"] == 62.5
    assert out.loc[(2024, 1102), "avg_margin"] == -4.5
    assert out.loc[(2024, 1103), "avg_pts_allowed"] == 72.5
    assert out.loc[(2025, 1101), "avg_margin"] == -5
    assert (2025, 1103) not in out.index


def test_last10_two_wins_then_ten_losses(spark):
    rows = [(i, 1, 2024, i, 1101, 70, 1102, 60, "N", 0) for i in (1, 2)]
    rows += [(i, 1, 2024, i, 1103, 70, 1101, 60, "N", 0) for i in range(3, 13)]
    out = to_pandas(last10_form(rolling_form(team_games(_games(spark, rows)))))
    assert out.set_index("team_id").loc[1101, "last10_win_pct"] == 0.0

"""Ratings, rankings, drift and bracket picks against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from courtside.operators.drift import feature_drift

GAMES = "game_id bigint, league_id bigint, season int, day_num int, w_team_id bigint, w_score int, l_team_id bigint, l_score int, w_loc string"


@pytest.mark.parametrize("train,current,distance", [([1, 2, 3], [2, 3, 4], 1 / 3), ([1, 2], [2, 1, 1, 2], 0), ([1, 2], [5], 1), ([], [1], None)])
def test_drift_of_small_groups(spark, train, current, distance):
    rows = spark.createDataFrame([(0, float(x)) for x in train] + [(1, float(x)) for x in current] + [(2, 99.0)], "part int, x double")
    found = feature_drift(rows, ["x"], F.col("part") == 0, F.col("part") == 1).first()
    assert (found["train_rows"], found["current_rows"]) == (len(train), len(current))
    assert found["distance"] == distance or math.isclose(found["distance"], distance)
    assert (found["train_mean"] is None) == (not train)

"""Pair parsers, feature tables and quality reports."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from conftest import assert_frames_match, run_sql, to_pandas
from test_ratings import brute_force_elo

from courtside.operators import features_sql as fsql
from courtside.operators import quality_sql as qsql
from courtside.operators.features import TEAM_SEASON_FEATURE_COLUMNS
from courtside.operators.matchups import INPUT_COLUMNS
from courtside.plans import features as pf

CASES = [
    ("canonical_matchups", pf.canonical_matchups, qsql.CANONICAL_MATCHUPS_SQL, ["game_id"]),
    ("parse_matchup_ids", pf.parse_matchup_ids, qsql.PARSE_MATCHUP_IDS_SQL, ["matchup_id"]),
    ("template_field_sizes", pf.template_field_sizes, qsql.TEMPLATE_FIELD_SIZES_SQL, ["league_id"]),
    ("rows_per_season", pf.rows_per_season, qsql.ROWS_PER_SEASON_SQL, ["table_name", "season"]),
    ("season_coverage", pf.season_coverage, qsql.SEASON_COVERAGE_SQL, ["table_name", "season"]),
    ("null_audit", pf.null_audit, qsql.NULL_AUDIT_SQL, ["table_name", "column_name"]),
    ("null_audit_by_season", pf.null_audit_by_season, qsql.NULL_AUDIT_BY_SEASON_SQL,
     ["table_name", "season", "column_name"]),
    ("null_columns_per_season", pf.null_columns_per_season, qsql.NULL_COLUMNS_PER_SEASON_SQL,
     ["table_name", "season"]),
    ("load_check_report", pf.load_check_report, qsql.LOAD_CHECK_REPORT_SQL, ["table_name"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_sql(spark, request, scale, name, job, sql, keys):
    root = request.getfixturevalue(scale)
    actual = to_pandas(job(spark, root))
    expected = run_sql(root, sql)
    assert len(actual) > 0
    assert_frames_match(actual, expected, keys)


def test_load_check_survives_missing_table(spark, tmp_path):
    from courtside.operators.quality import load_check_report

    readers = {"present": lambda: spark.range(3).selectExpr("CAST(id AS INT) AS season"),
               "absent": lambda: spark.read.parquet(str(tmp_path / "nothing.parquet"))}
    out = to_pandas(load_check_report(spark, readers)).set_index("table_name")
    assert out.loc["present", "rows"] == 3 and out.loc["present", "max_season"] == 2
    assert pd.isna(out.loc["absent", "rows"])


def _expected_team_features(root: str) -> pd.DataFrame:
    keys = ["league_id", "season", "team_id"]
    records = run_sql(root, fsql.SEASON_RECORDS_SQL)
    away = run_sql(root, fsql.AWAY_RECORDS_SQL)[keys + ["away_win_pct"]]
    box = run_sql(root, fsql.BOX_SCORE_FEATURES_SQL)
    box = box[keys + ["fg_pct", "fg3_pct", "ft_pct", "avg_or", "avg_dr", "total_rebounds", "avg_ast", "avg_to",
                      "ast_to_ratio", "avg_stl", "avg_blk", "avg_pf"]]
    elo = brute_force_elo(run_sql(root, fsql.CLEAN_GAME_RESULTS_SQL))
    last10 = run_sql(root, fsql.LAST10_FORM_SQL)
    seeds = run_sql(root, fsql.PARSE_SEEDS_SQL)[keys + ["seed", "seed_region", "seed_num"]]
    ords = run_sql(root, fsql.ORDINAL_CONSENSUS_SQL)
    out = records
    for part in (away, box, elo, last10, seeds, ords):
        out = out.merge(part, on=keys, how="left")
    out = out[list(TEAM_SEASON_FEATURE_COLUMNS)]
    numeric = [c for c in out.columns if c not in ("seed", "seed_region")]
    out[numeric] = out[numeric].fillna(0)
    return out


def test_team_season_features_compose(spark, medium):
    actual = to_pandas(pf.team_season_features(spark, medium, force=True))
    expected = _expected_team_features(medium)
    assert list(actual.columns) == list(TEAM_SEASON_FEATURE_COLUMNS)
    assert_frames_match(actual, expected.astype(actual.dtypes.to_dict()), ["season", "team_id"], abs_tol=1e-6)


def test_team_features_reused_unless_forced(spark, small):
    first = pf.team_season_features(spark, small, force=True)
    store_path = first.inputFiles()[0]
    again = pf.team_season_features(spark, small)
    assert again.inputFiles()[0] == store_path
    assert again.count() == first.count()


def test_training_features_shape_and_fill(spark, medium):
    train = pf.training_features(spark, medium, force=True)
    assert train.columns[:6] == ["game_id", "league_id", "season", "team_a", "team_b", "team1_won"]
    assert tuple(train.columns[6:]) == INPUT_COLUMNS and len(INPUT_COLUMNS) == 78
    pdf = to_pandas(train)
    assert pdf["season"].min() >= 2003
    assert not pdf[list(INPUT_COLUMNS)].isna().any().any()
    assert ((pdf["diff_wins"] - (pdf["a_wins"] - pdf["b_wins"])).abs() < 1e-9).all()
    scoring = pf.scoring_features(spark, medium, force=True)
    assert len(scoring.columns) == 83
    assert scoring.count() == run_sql(medium, "SELECT count(*) AS n FROM matchup_template")["n"][0]


def test_season_split_and_balance(spark, medium):
    split = to_pandas(pf.season_split(spark, medium))
    assert set(split["split"]) <= {"train", "validate", "holdout"}
    ranges = split.groupby("split")["season"].agg(["min", "max"])
    assert ranges.loc["train", "max"] <= 2022 and ranges.loc["validate", "min"] == 2023
    balance = to_pandas(pf.class_balance(spark, medium)).set_index("split")
    assert balance.loc["all", "rows"] == len(split)
    assert balance.loc[["train", "validate", "holdout"], "rows"].sum() == len(split)


def test_feature_summary_matches_pandas(spark, medium):
    train = to_pandas(pf.training_features(spark, medium))
    out = to_pandas(pf.feature_summary(spark, medium)).set_index("feature")
    assert len(out) == 26
    for col in [c for c in train.columns if c.startswith("diff_")]:
        x = train[col].astype(float)
        assert out.loc[col, "count"] == x.count()
        assert math.isclose(out.loc[col, "mean"], x.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(out.loc[col, "stddev"], x.std(ddof=1), rel_tol=1e-7, abs_tol=1e-9)
        assert out.loc[col, "min"] == x.min() and out.loc[col, "max"] == x.max()


def test_training_null_audit(spark, medium):
    audit = to_pandas(pf.training_null_audit(spark, medium))
    assert len(audit) > 0
    assert list(audit.sort_values("worst_rank")["worst_rank"]) == list(range(1, len(audit) + 1))
    ordered = audit.sort_values("worst_rank")
    assert (np.diff(ordered["null_count"].to_numpy()) <= 0).all()
    assert set(audit["column_name"]) <= set(INPUT_COLUMNS)

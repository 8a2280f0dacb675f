"""Model trials, selection, storage and scoring on the smallest data set."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from conftest import to_pandas
from pyspark.sql import functions as F

from courtside.operators import models as md
from courtside.operators.matchups import INPUT_COLUMNS
from courtside.plans import training as tr


@pytest.fixture(scope="module")
def run(spark, medium):
    return tr.ModelRun(spark, medium, parallelism=8)


@pytest.fixture(scope="module")
def grid(run):
    return to_pandas(run.grid())


def test_grid_has_fifteen_trials(grid):
    assert sorted(grid["run_id"].tolist()) == sorted( [f"boosted_{i}" for i in range(1, 6)] + [f"forest_{i}" for i in range(1, 5)] \
        + [f"logistic_{i}" for i in range(1, 7)])
    assert (grid["val_log_loss"] < math.log(2)).all()
    forest = grid[grid.model_type == "forest"]
    assert (forest["train_log_loss"] <= forest["val_log_loss"] + 0.05).all()


def test_splits_never_share_seasons(run):
    seasons = {name: set(r[0] for r in run.split(name).select("season").distinct().collect())
               for name in ("train", "validate", "holdout")}
    assert max(seasons["train"]) <= 2022 and min(seasons["train"]) >= 2003
    assert seasons["validate"] <= {2023, 2024} and seasons["holdout"] == {2025}


def _newton_l2(x: np.ndarray, y: np.ndarray, c: float, iters: int = 100) -> tuple[np.ndarray, float]:
    """Minimise 0.5 |w|^2 + C * sum(log loss) with a free intercept by Newton steps."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    penalty = np.ones(d + 1)
    penalty[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = penalty * beta + c * xb.T @ (p - y)
        hess = np.diag(penalty) + c * (xb.T * (p * (1 - p))) @ xb
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta[:-1], beta[-1]


def test_l2_logistic_matches_numpy(run, grid):
    train = to_pandas(run.split("train"))
    validate = to_pandas(run.split("validate"))
    x = train[list(INPUT_COLUMNS)].to_numpy(float)
    mean = x.mean(axis=0)
    scale = x.std(axis=0)
    scale[scale == 0] = 1.0
    xs = (x - mean) / scale
    xv = (validate[list(INPUT_COLUMNS)].to_numpy(float) - mean) / scale
    y = train["team1_won"].to_numpy(float)
    yv = validate["team1_won"].to_numpy(float)
    for run_id, c in (("logistic_1", 0.001), ("logistic_2", 0.01), ("logistic_3", 0.1)):
        w, b = _newton_l2(xs, y, c)
        p = np.clip(1 / (1 + np.exp(-(xv @ w + b))), 1e-6, 1 - 1e-6)
        expected = float(np.mean(-(yv * np.log(p) + (1 - yv) * np.log(1 - p))))
        got = grid.set_index("run_id").loc[run_id, "val_log_loss"]
        assert abs(got - expected) < 1e-4, (run_id, got, expected)


def test_l1_logistic_penalises_the_intercept(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 4))
    y = (rng.random(300) < 1 / (1 + np.exp(-(1.0 + x @ [1.5, -1.0, 0.1, 0.0])))).astype(int)
    trial = md.Trial("logistic", 5, {"penalty": "l1", "C": 0.1, "max_iter": 2000})
    rows = spark.createDataFrame(pd.DataFrame(x, columns=list("abcd")).assign(**{md.LABEL: y}))
    stats = [(c, 0.0, 1.0) for c in "abcd"]
    fitted = md.fit_logistic(trial, rows, list("abcd"), len(y), stats).stages[-1].coefficients.toArray()
    inputs, weights = np.hstack([x, np.ones((300, 1))]), np.zeros(5)
    for _ in range(20_000):  # proximal gradient steps on |w| + C * sum(log loss), the intercept included
        weights -= 0.01 * 0.1 * inputs.T @ (1 / (1 + np.exp(-inputs @ weights)) - y)
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - 0.01)
    assert np.allclose(fitted, weights, atol=1e-4) and weights[-1] > 0


def test_stored_trials_are_reused_until_the_rows_change(spark, medium, grid):
    run, trial = tr.ModelRun(spark, medium), md.logistic_trials()[0]
    first = run.fit_trial(trial)
    assert first["model_path"] == run.fit_trial(trial)["model_path"]
    run.fingerprint = "other rows"
    assert first["model_path"] != run.fit_trial(trial)["model_path"]


def test_standardize_stats(run):
    stats = to_pandas(run.standardize_stats)
    train = to_pandas(run.split("train"))
    assert stats["feature"].tolist() == list(INPUT_COLUMNS) and stats["position"].tolist() == list(range(1, 79))
    for row in stats.itertuples():
        x = train[row.feature].astype(float)
        sd = x.std(ddof=0)
        assert math.isclose(row.mean, x.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row.scale, sd if sd > 0 else 1.0, rel_tol=1e-9, abs_tol=1e-12)


def test_leaderboard_and_best_run_on_fixed_trials(spark):
    trials = spark.createDataFrame(
        [("r1", "boosted", 0.60), ("r2", "forest", 0.58), ("r3", "logistic", 0.55), ("r4", "logistic", 0.55)],
        "run_id string, model_type string, val_log_loss double",
    ).select("*", F.lit(0.7).alias("val_accuracy"), F.lit(0.2).alias("val_brier"), F.lit(0.5).alias("train_log_loss"))
    board = to_pandas(tr.ModelRun.leaderboard(trials)).sort_values("rank")
    assert board["run_id"].tolist() == ["r3", "r4", "r2", "r1"]


def test_best_run_rows(spark, medium, grid):
    best = to_pandas(tr.best_run(spark, medium)).set_index("scope")
    ordered = grid.sort_values(["val_log_loss", "run_id"])
    assert best.loc["overall", "run_id"] == ordered.iloc[0]["run_id"]
    trees = ordered[ordered.model_type.isin(["boosted", "forest"])]
    assert best.loc["tree", "run_id"] == trees.iloc[0]["run_id"]
    v = best.loc["tree", "val_log_loss"]
    assert best.loc["tree", "model_description"] == f"{best.loc['tree', 'model_type']} (val_log_loss={v:.4f})"


def test_feature_importance_laws(spark, medium, grid):
    imp = to_pandas(tr.feature_importance(spark, medium)).sort_values("rank")
    assert imp["rank"].tolist() == list(range(1, 21))
    assert (imp["importance"] >= 0).all() and imp["importance"].sum() <= 1 + 1e-9
    assert (np.diff(imp["importance"].to_numpy()) <= 0).all()
    assert set(imp["feature"]) <= set(INPUT_COLUMNS)


def test_model_roundtrip_scores_identically(spark, medium, grid):
    out = to_pandas(tr.model_roundtrip(spark, medium))
    assert len(out) > 0 and (out["pred_before"] == out["pred_after"]).all()


def test_scoring_and_submission(spark, medium, grid):
    scored = to_pandas(tr.score_matchups(spark, medium))
    template = to_pandas(spark.read.parquet(f"{medium}/matchup_template.parquet"))
    assert sorted(scored["id"]) == sorted(template["matchup_id"])
    assert scored["pred"].between(0.001, 0.999).all()
    sub = to_pandas(tr.submission_file(spark, medium)).sort_values("ID").reset_index(drop=True)
    expected = scored.rename(columns={"id": "ID", "pred": "Pred"})[["ID", "Pred"]].sort_values("ID").reset_index(drop=True)
    pd.testing.assert_frame_equal(sub, expected)


def test_past_season_submission_scores_every_possible_pair(spark, medium, grid):
    scored = to_pandas(tr.past_season_submission(spark, medium))
    teams = to_pandas(spark.read.parquet(f"{medium}/league_teams.parquet"))
    for season, rows in scored.groupby("season"):
        active = teams[(teams["first_season"] <= season) & (season <= teams["last_season"])].groupby("league_id").size()
        assert len(rows) == (active * (active - 1) // 2).sum()
    assert scored["id"].is_unique and (scored["team_a"] < scored["team_b"]).all() and set(scored["season"]) == {2022, 2023, 2024, 2025}
    assert scored["pred"].between(0.001, 0.999).all()


def test_backtest_never_looks_ahead(spark, medium, grid):
    found = to_pandas(tr.season_backtest(spark, medium)).set_index("season").sort_index()
    sizes = to_pandas(tr.ModelRun(spark, medium).data.training_features().groupBy("season").count()).set_index("season")["count"].sort_index()
    assert found["games"].to_dict() == sizes.iloc[1:].to_dict()
    assert (found["log_loss"] > 0).all() and found["accuracy"].between(0, 1).all()


def test_holdout_and_evaluation(spark, medium, grid):
    holdout = to_pandas(tr.holdout_predictions(spark, medium))
    assert holdout["predicted_prob"].between(0.001, 0.999).all()
    assert set(holdout["season"]) == {2025}
    report = to_pandas(tr.evaluate_holdout(spark, medium)).set_index("metric")
    assert sorted(report.index) == sorted(["log_loss", "accuracy", "brier_score", "auc_roc"])
    assert report.loc["log_loss", "random_baseline"] == pytest.approx(math.log(2))
    assert pd.isna(report.loc["auc_roc", "seed_baseline"])
    y = holdout["team1_won"].to_numpy(float)
    p = holdout["predicted_prob"].to_numpy(float)
    assert report.loc["log_loss", "model_value"] == pytest.approx(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p))))
    latest = to_pandas(tr.latest_metrics(spark, medium))
    assert len(latest) == 1 and latest["log_loss"][0] == pytest.approx(report.loc["log_loss", "model_value"])
    imp = to_pandas(tr.baseline_improvement(spark, medium)).iloc[0]
    expected = 100 * (math.log(2) - report.loc["log_loss", "model_value"]) / math.log(2)
    assert imp["over_random"] == pytest.approx(expected)


def test_align_features(spark):
    df = spark.createDataFrame([(2.5, None, 7.0), (3.5, 1.0, 7.0)], "a double, b double, extra double")
    out = to_pandas(md.align_features(df, [("a", "int"), ("b", "double"), ("missing", "double")], []))
    assert out.columns.tolist() == ["a", "b", "missing"]
    assert out["a"].tolist() == [2, 4] and out["b"].tolist() == [0.0, 1.0] and out["missing"].tolist() == [0.0, 0.0]

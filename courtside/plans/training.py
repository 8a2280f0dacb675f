"""Training, selection, evaluation and scoring jobs.

Each trial stores its fitted pipeline (with the input signature beside it) in a new folder and
then one record that names it. A later job reuses a stored trial while its settings and the
training rows are the same, so the grid is fitted once per state of the data and every job
downstream of it (selection, importances, holdout scoring, template scoring) reads the stored
models. No validation, holdout or current-season row enters a fit.
"""

from __future__ import annotations

import json
import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import clip
from courtside.operators import evaluation as ev
from courtside.operators import models as md
from courtside.operators import predictions as pr
from courtside.operators.matchups import INPUT_COLUMNS, canonical_matchups, possible_pairs, scoring_features, season_split
from courtside.plans.context import LeagueData

TRIAL_COLUMNS = ("run_id", "model_type", "params", "train_log_loss", "val_log_loss", "val_accuracy",
                 "val_brier", "model_path")
TREE_FAMILIES = ("boosted", "forest")
SCORE_EPS = 0.001
#: A boosting round costs a few jobs whose overhead grows with the task count, so tasks are not small.
ROWS_PER_PARTITION = 20_000


class ModelRun:
    """The model side of one source folder: splits, trials, the chosen model and its scores."""

    def __init__(self, spark: SparkSession, root: str, parallelism: int | None = None,
                 data: LeagueData | None = None):
        self.spark = spark
        self.data = data or LeagueData(spark, root)
        self.store = self.data.store
        # The fits are bound by MLlib's per-job latency (a few small jobs per boosting round or
        # optimiser step), not by cores, so every trial of the grid runs at once by default.
        self.parallelism = parallelism or len(md.all_trials())
        self._models: dict[str, object] = {}
        self._grid: DataFrame | None = None
        self._best: DataFrame | None = None
        self._report: DataFrame | None = None

    # Splits ------------------------------------------------------------------------------

    @cached_property
    def labelled(self) -> DataFrame:
        return season_split(self.data.training_features())

    def split(self, name: str) -> DataFrame:
        return self.labelled.where(F.col("split") == name).drop("split")

    @cached_property
    def fit_rows(self) -> DataFrame:
        """Training rows for the iterative fits, cached because every trial reads them.

        Their partitions follow from the number of rows alone, and each holds the same rows in the
        same order on any cluster: tree learners draw their samples per partition."""
        parts = -(-self.n_train // ROWS_PER_PARTITION) or 1
        return self.split("train").repartition(parts, "game_id").sortWithinPartitions("game_id").cache()

    @cached_property
    def fingerprint(self) -> str:
        """Changes with any row, label or input that a trial is fitted or scored on."""
        rows = self.labelled.where(F.col("split").isin("train", "validate"))
        found = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(
            F.xxhash64("game_id", "split", md.LABEL, *INPUT_COLUMNS).cast("decimal(38,0)")).alias("total")).first()
        return f"{found['n']}:{found['total']}"

    @cached_property
    def n_train(self) -> int:
        return self.split("train").count()

    @cached_property
    def standardize_stats(self) -> DataFrame:
        return md.standardize_stats(self.split("train"), INPUT_COLUMNS)

    @cached_property
    def _stats_rows(self) -> list[tuple[str, float, float]]:
        rows = self.standardize_stats.orderBy("position").collect()
        return [(r["feature"], float(r["mean"]), float(r["scale"])) for r in rows]

    @cached_property
    def signature(self) -> list[tuple[str, str]]:
        return md.input_signature(self.data.training_features(), INPUT_COLUMNS)

    # Trials --------------------------------------------------------------------------------

    def _trial_record_path(self, trial: md.Trial) -> str:
        return f"trials/{trial.run_id}"

    def fit(self, trial: md.Trial):
        stats = self._stats_rows if trial.model_type == "logistic" else None
        self._models[trial.run_id] = md.fit_trial(trial, self.fit_rows, INPUT_COLUMNS, self.n_train, stats)
        return self._models[trial.run_id]

    def fit_trial(self, trial: md.Trial, force: bool = False) -> dict:
        """Fit (or reuse) one trial; store its model and then its record."""
        record_name = self._trial_record_path(trial)
        stored = None if force else self.store.read_record(record_name)
        if stored and (stored["params"], stored["fitted_on"]) == (trial.params_text, self.fingerprint):
            return stored
        model = self.fit(trial)
        train_m = md.trial_metrics(model, self.fit_rows)
        val_m = md.trial_metrics(model, self.split("validate"))
        model_path = self.store.path(f"models/{trial.run_id}-{uuid.uuid4().hex}")
        md.save_model(self.spark, model, model_path, self.signature)
        record = {
            "run_id": trial.run_id, "model_type": trial.model_type, "params": trial.params_text,
            "train_log_loss": train_m["log_loss"], "val_log_loss": val_m["log_loss"],
            "val_accuracy": val_m["accuracy"], "val_brier": val_m["brier"], "model_path": model_path,
            "fitted_on": self.fingerprint,
        }
        self.store.write_record(record_name, record)
        return record

    def trials_frame(self, trials: list[md.Trial], force: bool = False) -> DataFrame:
        """Fit or reuse ``trials`` and return one metrics row per trial, in trial order.

        Everything the trials share (the stored training table, its row count, the signature and
        the standardisation values) is settled before the trials start in parallel.
        """
        self.n_train
        self.fit_rows
        self.fingerprint
        self.signature
        if any(t.model_type == "logistic" for t in trials):
            self._stats_rows
        records = md.run_trials(trials, lambda t: self.fit_trial(t, force=force), self.parallelism)
        schema = ("run_id string, model_type string, params string, train_log_loss double, "
                  "val_log_loss double, val_accuracy double, val_brier double, model_path string")
        rows = [tuple(r[c] for c in TRIAL_COLUMNS) for r in records]
        return self.spark.createDataFrame(rows, schema)

    def grid(self, force: bool = False) -> DataFrame:
        """All fifteen trials, stored as the trial results table (once per run)."""
        if self._grid is None or force:
            frame = self.trials_frame(md.all_trials(), force=force)
            self.store.write(frame, "model_trial_results")
            self._grid = frame
        return self._grid

    # Selection -----------------------------------------------------------------------------

    @staticmethod
    def leaderboard(trials: DataFrame) -> DataFrame:
        """Trials ranked by validation log loss, ties by run id (a window over the trial rows)."""
        order = Window.orderBy(F.col("val_log_loss").asc(), F.col("run_id").asc())
        return trials.withColumn("rank", F.row_number().over(order).cast("int")).select(
            "rank", "run_id", "model_type", "val_log_loss", "val_accuracy", "val_brier", "train_log_loss",
            *[c for c in ("model_path",) if c in trials.columns],
        )

    def best_runs(self, force: bool = False) -> DataFrame:
        """Best trial overall and best tree trial, described; the overall row is stored with its model path."""
        if self._best is not None and not force:
            return self._best
        board = self.leaderboard(self.grid(force=force))
        tree_order = Window.orderBy(F.col("val_log_loss").asc(), F.col("run_id").asc())
        overall = board.where(F.col("rank") == 1).withColumn("scope", F.lit("overall"))
        tree = (
            board.where(F.col("model_type").isin(*TREE_FAMILIES))
            .withColumn("_r", F.row_number().over(tree_order)).where(F.col("_r") == 1).drop("_r")
            .withColumn("scope", F.lit("tree"))
        )
        described = overall.unionByName(tree).select(
            "scope", "run_id", "model_type",
            F.format_string("%s (val_log_loss=%.4f)", F.col("model_type"), F.col("val_log_loss")).alias("model_description"),
            "val_log_loss", "val_accuracy", "model_path",
        )
        rows = described.collect()
        best = self.spark.createDataFrame(rows, described.schema)
        self.store.write(best, "best_run")
        self.store.write(
            best.where(F.col("scope") == "overall").withColumn("signature", F.lit(json.dumps(self.signature))),
            "automl_best_run",
        )
        self._best = best
        return best

    def chosen(self, scope: str = "overall") -> tuple[object, list[tuple[str, str]], str, str]:
        """The stored model of a best-run scope: (model, signature, run_id, path)."""
        best = self._best if self._best is not None or not self.store.exists("best_run") else self.store.read("best_run")
        row = (self.best_runs() if best is None else best).where(F.col("scope") == scope).first()
        if row is None:
            raise ValueError(f"no best run for scope {scope!r}")
        run_id, path = row["run_id"], row["model_path"]
        if run_id in self._models:
            model = self._models[run_id]
            _, signature = md.load_model(self.spark, path)
        else:
            model, signature = md.load_model(self.spark, path)
            self._models[run_id] = model
        return model, signature, run_id, path

    # Scoring -------------------------------------------------------------------------------

    def score(self, df: DataFrame, keep: list[str], scope: str = "overall", eps: float | None = SCORE_EPS,
              name: str = "pred") -> DataFrame:
        model, signature, _, _ = self.chosen(scope)
        aligned = md.align_features(df, signature, keep)
        scored = md.probability(model, aligned, keep, name)
        return scored.withColumn(name, clip(F.col(name), eps)) if eps else scored

    def holdout_predictions(self) -> DataFrame:
        """The untouched holdout season scored by the chosen model, label kept beside; stored."""
        keep = ["game_id", "league_id", "season", "team_a", "team_b", "team1_won"]
        preds = self.score(self.split("holdout"), keep, name="predicted_prob")
        return self.store.write(preds, "holdout_predictions")

    def score_matchups(self) -> DataFrame:
        """P(team_a wins) for every template pair, aligned to the signature and clipped."""
        scoring = self.data.scoring_features()
        scored = self.score(scoring, ["matchup_id", "season", "team_a", "team_b"])
        return scored.select(F.col("matchup_id").alias("id"), "season", "team_a", "team_b", "pred")

    # Evaluation ----------------------------------------------------------------------------

    def evaluation_report(self) -> DataFrame:
        """Model against seed and constant baselines on the holdout games; stored, history appended,
        and the chosen model marked champion (no gate on its score)."""
        if self._report is not None:
            return self._report
        holdout = self.holdout_predictions()
        seed = ev.seed_baseline_probabilities(canonical_matchups(self.data.src.bracket_results), self.data.parsed_seeds)
        both = holdout.join(seed.select("game_id", F.col("p").alias("seed_p")), "game_id", "left")
        model_m = both.agg(*ev.metric_columns("predicted_prob", "team1_won", SCORE_EPS))
        seed_m = both.agg(*[c.alias(f"seed_{n}") for c, n in
                            zip(ev.metric_columns("seed_p", "team1_won", SCORE_EPS), ("log_loss", "accuracy", "brier"))])
        model_auc = ev.pooled_auc(holdout, "predicted_prob", "team1_won")
        m = model_m.first()
        s = seed_m.first()
        rows = [
            ("log_loss", m["log_loss"], s["seed_log_loss"], ev.LN2),
            ("accuracy", m["accuracy"], s["seed_accuracy"], 0.5),
            ("brier_score", m["brier"], s["seed_brier"], 0.25),
            ("auc_roc", model_auc, None, 0.5),
        ]
        report = self.spark.createDataFrame(
            rows, "metric string, model_value double, seed_baseline double, random_baseline double"
        )
        self.store.write(report, "model_evaluation_metrics")
        self.append_history(m["log_loss"], m["accuracy"], m["brier"], model_auc, s["seed_log_loss"])
        self.mark_champion()
        self._report = report
        return report

    def append_history(self, log_loss, accuracy, brier, auc, seed_log_loss) -> None:
        row = self.spark.createDataFrame(
            [(log_loss, accuracy, brier, auc, seed_log_loss)],
            "log_loss double, accuracy double, brier_score double, auc_roc double, seed_log_loss double",
        ).select(F.current_timestamp().alias("eval_date"), "*",
                 F.unix_micros(F.current_timestamp()).alias("appended_at_us"))
        self.store.append(row, "model_metrics")

    def mark_champion(self) -> None:
        _, _, run_id, path = self.chosen("overall")
        row = self.spark.createDataFrame([("champion", run_id, path)], "alias string, run_id string, model_path string")
        self.store.append(row.withColumn("marked_at", F.current_timestamp()), "model_aliases")

    def latest_metrics(self) -> DataFrame:
        """The newest stored evaluation as one wide row; ties on the date go to the last appended.

        Without an evaluation so far there is no row."""
        if not self.store.exists("model_metrics"):
            return self.spark.createDataFrame([], "eval_date timestamp, log_loss double, accuracy double, "
                                                  "brier_score double, auc_roc double, seed_log_loss double")
        history = self.store.read("model_metrics")
        latest = history.orderBy(F.col("eval_date").desc(), F.col("appended_at_us").desc()).limit(1)
        return latest.select("eval_date", "log_loss", "accuracy", "brier_score", "auc_roc", "seed_log_loss")


# Jobs -------------------------------------------------------------------------------------

def _run(spark: SparkSession, root: str) -> ModelRun:
    return ModelRun(spark, root)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).standardize_stats


def _family(spark: SparkSession, root: str, trials: list[md.Trial]) -> DataFrame:
    return _run(spark, root).trials_frame(trials)


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    frame = _family(spark, root, md.logistic_trials())
    params = F.from_json("params", "penalty string, C double")
    return frame.select("run_id", params.penalty.alias("penalty"), params.C.alias("c"),
                        "train_log_loss", "val_log_loss", "val_accuracy", "val_brier")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, md.forest_trials()).select(
        "run_id", "params", "train_log_loss", "val_log_loss", "val_accuracy", "val_brier")


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, md.boosted_trials()).select(
        "run_id", "params", "train_log_loss", "val_log_loss", "val_accuracy", "val_brier")


def model_grid_search(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).grid().select(*TRIAL_COLUMNS[:-1])


def trial_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ModelRun.leaderboard(_run(spark, root).grid()).drop("model_path")


def best_run(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).best_runs().drop("model_path")


def train_and_select_model(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Split, fit the grid, rank, choose and store the best model; return the leaderboard."""
    run = _run(spark, root)
    grid = run.grid(force=force)
    run.best_runs()
    return ModelRun.leaderboard(grid).drop("model_path")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    model, signature, _, _ = run.chosen("tree")
    return md.feature_importance(model, [name for name, _ in signature], spark)


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit the chosen trial, store it with its signature, load it back and score the template with both."""
    run = _run(spark, root)
    _, signature, run_id, _ = run.chosen("overall")
    fitted = run.fit(next(t for t in md.all_trials() if t.run_id == run_id))
    path = run.store.path(f"models/roundtrip_{run_id}-{uuid.uuid4().hex}")
    md.save_model(spark, fitted, path, signature)
    loaded, loaded_signature = md.load_model(spark, path)
    if [tuple(s) for s in loaded_signature] != [tuple(s) for s in signature]:
        raise AssertionError("stored signature differs from the model's")
    run.store.write(
        run.store.read("best_run").where(F.col("scope") == "overall").withColumn("roundtrip_path", F.lit(path)),
        "best_run_roundtrip",
    )
    names = [n for n, _ in signature]
    aligned = md.align_features(run.data.scoring_features(), signature, ["matchup_id"])
    before = md.probability(fitted, aligned, ["matchup_id", *names], "pred_before")
    after = md.probability(loaded, before, ["matchup_id", "pred_before"], "pred_after")
    return after.select("matchup_id", "pred_before", "pred_after")


def holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).holdout_predictions()


def evaluate_holdout(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).evaluation_report()


def baseline_improvement(spark: SparkSession, root: str) -> DataFrame:
    """Percent log-loss improvement of the model over the constant and the seed baselines.

    Reads the stored evaluation; only where there is none yet, one is run."""
    run = _run(spark, root)
    stored = run.store.exists("model_evaluation_metrics")
    report = run.store.read("model_evaluation_metrics") if stored else run.evaluation_report()
    report = report.where(F.col("metric") == "log_loss")
    return report.select(
        (F.lit(100.0) * F.try_divide(F.col("random_baseline") - F.col("model_value"), F.col("random_baseline")))
        .alias("over_random"),
        (F.lit(100.0) * F.try_divide(F.col("seed_baseline") - F.col("model_value"), F.col("seed_baseline")))
        .alias("over_seed"),
    )


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).latest_metrics()


def score_matchups(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).score_matchups()


def write_submission(preds: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``ID,Pred`` as CSV with a header; one file only when asked (that funnels one task)."""
    out = preds.select(F.col("id").alias("ID"), F.col("pred").alias("Pred"))
    if single_file:
        out = out.coalesce(1)
    out.write.option("header", True).csv(path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("ID string, Pred double").option("header", True).csv(path)


def submission_file(spark: SparkSession, root: str) -> DataFrame:
    """Score the template, write the submission file and read it back."""
    run = _run(spark, root)
    path = run.store.path(f"submission-{uuid.uuid4().hex}")
    write_submission(run.score_matchups(), path)
    return read_submission(spark, path)


def past_season_submission(spark: SparkSession, root: str, seasons: tuple[int, ...] = (2022, 2023, 2024, 2025)) -> DataFrame:
    """Score every possible pair of past seasons with the stored model and write the submission file."""
    run = _run(spark, root)
    teams = run.data.src.league_teams
    pairs = scoring_features(possible_pairs(teams, seasons), teams, run.data.team_features())
    scored = run.score(pairs, ["matchup_id", "season", "team_a", "team_b"]).withColumnRenamed("matchup_id", "id")
    stored = run.store.write(scored, "past_season_scores")
    write_submission(stored, run.store.path(f"past-season-submission-{uuid.uuid4().hex}"))
    return stored


def season_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Refit the chosen trial on the seasons before each one, score that season, compare with the seed baseline.

    A refit and its standardisation see earlier seasons only. The seasons are few, so their fits run
    side by side; the scores of all games are one stored table."""
    run = _run(spark, root)
    trial = next(t for t in md.all_trials() if t.run_id == run.chosen("overall")[2])
    games = run.data.training_features().cache()
    sizes = sorted((r["season"], r["count"]) for r in games.groupBy("season").count().collect())

    def score_season(season: int) -> DataFrame:
        n = sum(count for earlier, count in sizes if earlier < season)
        rows = games.where(F.col("season") < season).repartition(-(-n // ROWS_PER_PARTITION), "game_id").sortWithinPartitions("game_id").cache()
        stats = None
        if trial.model_type == "logistic":
            stats = [(r["feature"], float(r["mean"]), float(r["scale"]))
                     for r in md.standardize_stats(rows, INPUT_COLUMNS).orderBy("position").collect()]
        model = md.fit_trial(trial, rows, INPUT_COLUMNS, n, stats)
        rows.unpersist()
        return md.probability(model, games.where(F.col("season") == season), ["game_id", "season", md.LABEL], "p")

    scored = md.run_trials([season for season, _ in sizes[1:]], score_season, run.parallelism)
    if not scored:
        scored = [games.select("game_id", "season", md.LABEL, F.lit(0.5).alias("p")).limit(0)]
    stored = run.store.write(reduce(DataFrame.unionByName, scored).withColumn("p", clip(F.col("p"), SCORE_EPS)), "backtest_predictions")
    seed = ev.seed_baseline_probabilities(canonical_matchups(run.data.src.bracket_results), run.data.parsed_seeds)
    both = stored.join(seed.select("game_id", F.col("p").alias("seed_p")), "game_id", "left")
    names = ("log_loss", "accuracy", "brier")
    model_scores = [c.alias(n) for c, n in zip(ev.metric_columns("p", md.LABEL, SCORE_EPS), names)]
    return both.groupBy("season").agg(F.count(F.lit(1)).alias("games"), *model_scores,
                                      ev.metric_columns("seed_p", md.LABEL, SCORE_EPS)[0].alias("seed_log_loss"))


def generate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Score every pair with the stored model, add names and seeds, and write the predictions
    table, the submission file and the first-round table."""
    run = _run(spark, root)
    data = run.data
    scored = run.store.write(run.score_matchups(), "scored_pairs")
    enriched = pr.enrich_predictions(scored, data.src.league_teams, data.current_seeds())
    stored = run.store.write(enriched, "predictions")
    write_submission(scored, run.store.path(f"submission-{uuid.uuid4().hex}"))
    first = pr.first_round_preview(stored, data.src.league_teams, data.src.league_seasons, data.current_season)
    run.store.write(first, "bracket_first_round")
    return stored

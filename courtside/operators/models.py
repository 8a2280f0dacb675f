"""Win-probability models on MLlib: the trial grid, metrics, selection, storage and scoring.

Inputs are the 78 pairwise columns (``a_*``, ``b_*``, ``diff_*``) and the label ``team1_won``.
Three families run on the same training rows and are scored on the same validation rows:

* logistic regression on standardised inputs (training mean, population deviation, 1 for a
  constant input). L2 with C minimises ``0.5 |w|^2 + C * sum(log loss)``; dividing by ``C n``
  gives MLlib's ``regParam = 1 / (C n)`` on the same standardised inputs. L1 uses
  ``elasticNetParam = 1`` with the same scaling and penalises the intercept too: the intercept is
  the weight of a constant input, and each row comes a second time with all inputs negated and the
  label flipped, which leaves the loss as it is and both labels equally frequent.
* random forests (``numTrees``, ``maxDepth`` (30, MLlib's limit, for unlimited),
  ``minInstancesPerNode``, ``featureSubsetStrategy``), whose probability is the mean of the
  trees' normalised leaf class shares. Deep trees cache each row's node id instead of shipping
  the trees to every task, and aggregate more nodes per pass (1 GB), which cuts the passes over
  the data several-fold for the unlimited-depth setting.
* gradient-boosted trees on the logistic loss (``maxIter``, ``maxDepth``, ``stepSize``,
  ``subsamplingRate``, ``featureSubsetStrategy`` for the input share, and four rows per unit of
  minimum child weight, the hessian of the logistic loss being at most 1/4 per row).

Every learner is seeded with 42. Fits are distributed MLlib jobs; independent trials run
concurrently from a small thread pool, which keeps the cluster busy while each boosted model
iterates. Only coefficients, trees and one metric row per trial reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import clip
from courtside.operators.evaluation import metric_columns

SEED = 42
LABEL = "team1_won"
TRIAL_EPS = 1e-6
#: A standardised input that is always 1; its weight is a penalised intercept.
CONSTANT = "z_constant"


@dataclass(frozen=True)
class Trial:
    """One setting of one model family."""

    model_type: str
    index: int
    params: dict = field(hash=False, compare=False)

    @property
    def run_id(self) -> str:
        return f"{self.model_type}_{self.index}"

    @property
    def params_text(self) -> str:
        return json.dumps(self.params, sort_keys=False)


#: Boosting settings: rounds, maximum depth, learning rate, row share, input share, minimum child weight.
BOOSTED_SETTINGS = (
    (100, 3, 0.1, 1.0, 1.0, 1),
    (200, 4, 0.05, 0.8, 0.8, 3),
    (300, 5, 0.03, 0.8, 0.7, 5),
    (400, 4, 0.02, 0.7, 0.8, 5),
    (200, 6, 0.05, 0.9, 0.6, 3),
)

#: Forest settings: trees, maximum depth (None for unlimited), minimum rows per leaf, inputs per split.
FOREST_SETTINGS = (
    (200, 8, 5, "sqrt"),
    (300, 12, 3, "sqrt"),
    (200, None, 10, "sqrt"),
    (300, 6, 5, 0.5),
)

#: Logistic settings: penalty and inverse regularisation strength C.
LOGISTIC_SETTINGS = (("l2", 0.001), ("l2", 0.01), ("l2", 0.1), ("l2", 1.0), ("l1", 0.1), ("l1", 1.0))


def boosted_trials() -> list[Trial]:
    keys = ("rounds", "max_depth", "learning_rate", "row_share", "input_share", "min_child_weight")
    return [Trial("boosted", i + 1, dict(zip(keys, s))) for i, s in enumerate(BOOSTED_SETTINGS)]


def forest_trials() -> list[Trial]:
    keys = ("trees", "max_depth", "min_rows_per_leaf", "inputs_per_split")
    return [Trial("forest", i + 1, dict(zip(keys, s))) for i, s in enumerate(FOREST_SETTINGS)]


def logistic_trials() -> list[Trial]:
    return [Trial("logistic", i + 1, {"penalty": p, "C": c, "max_iter": 2000}) for i, (p, c) in enumerate(LOGISTIC_SETTINGS)]


def all_trials() -> list[Trial]:
    """The fifteen trials in family order: boosted, forest, logistic."""
    return boosted_trials() + forest_trials() + logistic_trials()


# Standardisation --------------------------------------------------------------------------

def standardize_stats(train: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Per-input training mean and population deviation (1 where the deviation is 0), in input order."""
    aggs = []
    for c in inputs:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    wide = train.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.col(f"{c}__m").alias("mean"),
                 F.when(F.col(f"{c}__s") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__s")).alias("scale"))
        for i, c in enumerate(inputs)
    ])
    return wide.select(F.inline(rows))


def standardizer(stats: Sequence[tuple[str, float, float]]) -> SQLTransformer:
    """A pipeline stage adding ``z_<input> = (input - mean) / scale`` with the training values."""
    terms = ", ".join(f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `z_{c}`" for c, m, s in stats)
    return SQLTransformer(statement=f"SELECT *, {terms}, 1.0D AS {CONSTANT} FROM __THIS__")


# Estimators --------------------------------------------------------------------------------

def _assembler(cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="keep")


def fit_logistic(trial: Trial, train: DataFrame, inputs: Sequence[str], n_train: int,
                 stats: Sequence[tuple[str, float, float]]) -> PipelineModel:
    """A logistic fit on standardised inputs; with L1, the intercept is penalised like any weight."""
    p, lasso = trial.params, trial.params["penalty"] == "l1"
    scaled = [f"z_{c}" for c in inputs] + [CONSTANT] * lasso
    prepare, assemble = standardizer(stats), _assembler(scaled)
    rows = prepare.transform(train).select(LABEL, *scaled)
    if lasso:
        rows = rows.unionByName(rows.select((1 - F.col(LABEL)).alias(LABEL), *[(-F.col(c)).alias(c) for c in scaled]))
    estimator = LogisticRegression(
        featuresCol="features", labelCol=LABEL, maxIter=p["max_iter"], regParam=1.0 / (p["C"] * n_train),
        elasticNetParam=1.0 if lasso else 0.0, standardization=False, fitIntercept=not lasso, tol=1e-8,
    )
    return PipelineModel(stages=[prepare, assemble, estimator.fit(assemble.transform(rows))])


def fit_trial(trial: Trial, train: DataFrame, inputs: Sequence[str], n_train: int,
              stats: Sequence[tuple[str, float, float]] | None = None) -> PipelineModel:
    """Fit one trial; ``stats`` are the standardisation values that logistic trials need."""
    if trial.model_type == "logistic":
        return fit_logistic(trial, train, inputs, n_train, stats)
    return build_estimator(trial, inputs).fit(train)


def build_estimator(trial: Trial, inputs: Sequence[str]) -> Pipeline:
    """The pipeline of a tree trial."""
    p = trial.params
    if trial.model_type == "forest":
        share = p["inputs_per_split"]
        rf = RandomForestClassifier(
            featuresCol="features", labelCol=LABEL, numTrees=p["trees"],
            maxDepth=30 if p["max_depth"] is None else p["max_depth"],
            minInstancesPerNode=p["min_rows_per_leaf"],
            featureSubsetStrategy=share if isinstance(share, str) else repr(float(share)), seed=SEED,
            cacheNodeIds=True, maxMemoryInMB=1024,
        )
        return Pipeline(stages=[_assembler(inputs), rf])
    if trial.model_type == "boosted":
        share = p["input_share"]
        gbt = GBTClassifier(
            featuresCol="features", labelCol=LABEL, lossType="logistic", maxIter=p["rounds"],
            maxDepth=p["max_depth"], stepSize=p["learning_rate"], subsamplingRate=p["row_share"],
            featureSubsetStrategy="all" if share >= 1.0 else repr(float(share)),
            minInstancesPerNode=max(1, int(round(4 * p["min_child_weight"]))), seed=SEED,
        )
        return Pipeline(stages=[_assembler(inputs), gbt])
    raise ValueError(f"unknown model family {trial.model_type!r}")


# Scoring -----------------------------------------------------------------------------------

def probability(model: PipelineModel, df: DataFrame, keep: Sequence[str], name: str = "p") -> DataFrame:
    """P(label = 1) from a fitted pipeline, beside the ``keep`` columns."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[1].alias(name))


def trial_metrics(model: PipelineModel, rows: DataFrame, eps: float = TRIAL_EPS) -> dict:
    """Log loss, accuracy and Brier score of one model on ``rows`` with p clipped to [eps, 1 - eps]."""
    scored = probability(model, rows, [LABEL]).withColumn("p", clip(F.col("p"), eps))
    row = scored.agg(*metric_columns("p", LABEL, eps, clip_brier=True)).first()
    return {"log_loss": row["log_loss"], "accuracy": row["accuracy"], "brier": row["brier"]}


def align_features(df: DataFrame, signature: Sequence[tuple[str, str]], keep: Sequence[str]) -> DataFrame:
    """Inputs in signature order: extras dropped, missing or null (or NaN) set to 0, integer inputs
    rounded half to even and cast to their training type."""
    present = set(df.columns)
    cols = []
    for name, dtype in signature:
        if name in present:
            value = F.col(f"`{name}`").cast("double")
            value = F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))
        else:
            value = F.lit(0.0)
        if dtype in ("int", "bigint", "smallint", "tinyint"):
            value = F.bround(value, 0).cast(dtype)
        else:
            value = value.cast(dtype)
        cols.append(value.alias(name))
    return df.select(*keep, *cols)


def input_signature(df: DataFrame, inputs: Sequence[str]) -> list[tuple[str, str]]:
    """Ordered (name, type) pairs of the model inputs as they appear in ``df``."""
    types = dict(df.dtypes)
    return [(c, types[c]) for c in inputs]


def save_model(spark: SparkSession, model: PipelineModel, path: str, signature: Sequence[tuple[str, str]]) -> None:
    """Store a fitted pipeline in a new folder and, last, its ordered input signature beside it."""
    from courtside.sources.store import write_text_file

    model.save(path)
    write_text_file(spark, f"{path}/signature.json", json.dumps([list(s) for s in signature]))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[tuple[str, str]]]:
    """A stored pipeline and its input signature."""
    from courtside.sources.store import read_text_file

    model = PipelineModel.load(path)
    signature = [tuple(s) for s in json.loads(read_text_file(spark, f"{path}/signature.json"))]
    return model, signature


def feature_importance(model: PipelineModel, inputs: Sequence[str], spark: SparkSession, k: int = 20) -> DataFrame:
    """Top ``k`` inputs of a tree model by importance (share of total split gain), ties by name."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    pairs = sorted(zip(inputs, importances), key=lambda t: (-t[1], t[0]))[:k]
    rows = [(i + 1, name, float(value)) for i, (name, value) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


# Grid --------------------------------------------------------------------------------------

def run_trials(trials: Sequence[Trial], fit_one, parallelism: int = 4) -> list:
    """Run ``fit_one`` over the trials concurrently, returning results in trial order."""
    if parallelism <= 1 or len(trials) <= 1:
        return [fit_one(t) for t in trials]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(trials))) as pool:
        return list(pool.map(fit_one, trials))

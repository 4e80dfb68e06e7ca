"""Classification and regression experiments with expanding time folds.

Each model in the registry is fitted on every fold's training rows and scored
on its validation rows, then refitted on all training rows and scored on the
holdout. Training rows are numbered in time order, so a fold's training rows
are those before a limit, and one model's fits over all folds run in the same
Spark jobs. One pass then scores validation and holdout rows with all models.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.ml import boosting, forests, linear
from cardlens.ml.neighbours import knn_neighbours
from cardlens.ml.trees import TreeFit, grow_trees, tree_importance_rows
from cardlens.operators import metrics
from cardlens.plans.training_data import STANDARD, TrainingData, TrainingSettings
from cardlens.schema import CLASSIFICATION_FEATURES, REGRESSION_FEATURES
from cardlens.session import materialise
from cardlens.sources.feed import read_table

MARGIN_MODELS = ("linear_svm",)
HOLDOUT = 0  # fold number of the holdout rows, scored by the model of all training rows
SCORES = "model_name string, fold int, source_row_id long, label double, score double"

# A model's score for each row of a feature matrix.
Scorer = Callable[[np.ndarray], np.ndarray]


@dataclass
class ExperimentResults:
    settings: TrainingSettings
    classification: DataFrame
    regression: DataFrame
    cv: DataFrame
    holdout_scores: DataFrame
    holdout_forecasts: DataFrame
    importances: DataFrame
    used_rows: dict[str, tuple[int, int]]  # training and holdout rows by task


def _registry(spark: SparkSession, data_dir: str) -> dict[str, dict]:
    reg = read_table(spark, data_dir, "model_registry").orderBy("task_type", "registry_order").collect()
    return {r["model_name"]: {"task_type": r["task_type"], "params": json.loads(r["params"])} for r in reg}


def _mean(trees: Sequence) -> Scorer:
    return lambda x: sum(t.values(x) for t in trees) / len(trees)


def _logistic(model: linear.LinearModel) -> Scorer:
    return lambda x: 1.0 / (1.0 + np.exp(-np.clip(model.values(x), -500.0, 500.0)))


def _grown(rows, features, label, kind, models: dict[str, dict], befores, seed: int) -> tuple[dict[str, list[Scorer]], list[tuple]]:
    """Single trees and forests of all folds, grown in the same jobs; importances come from the last fits."""
    fits, parts = [], {}
    for name, params in models.items():
        depth, rows_in = params.get("max_depth", 5), params.get("min_samples_split", 20)
        for before in befores:
            if name.startswith("random_forest"):
                own = forests.forest_fits(features, int(params.get("n_estimators", 15)), depth, rows_in, seed, before)
            else:
                own = [TreeFit(depth, rows_in, before)]
            parts.setdefault(name, []).append(slice(len(fits), len(fits) + len(own)))
            fits += own
    trees = grow_trees(rows, features, label, fits, kind) if fits else []
    importances = [row for name, own in parts.items() for row in tree_importance_rows(name, trees[own[-1]], features)]
    return {name: [_mean(trees[part]) for part in own] for name, own in parts.items()}, importances


def _score(rows: DataFrame, features: Sequence[str], label: str, models: dict[str, list[Scorer]]) -> DataFrame:
    """Every model's score of every row, by the model of the row's ``fold``."""
    columns = list(features)

    def score(batches):
        for pdf in batches:
            for fold, part in pdf.groupby("fold"):
                x = part[columns].to_numpy(dtype=float)
                for name, fits in models.items():
                    yield pd.DataFrame({
                        "model_name": name, "fold": fold, "source_row_id": part["source_row_id"], "label": part["label"], "score": fits[fold - 1](x),
                    })

    return rows.select("source_row_id", "fold", F.col(label).cast("double").alias("label"), *columns).mapInPandas(score, SCORES)


def _neighbour_scores(rows: DataFrame, train: DataFrame, size: int, k: int) -> DataFrame:
    """The k-NN classifier's scores: one search serves all folds, each row looking only before its fold."""
    queries = rows.withColumn("before", F.when(F.col("fold") == HOLDOUT, F.lit(None)).otherwise(F.col("fold") * size))
    queries = queries.withColumn("before", F.coalesce("before", F.lit(np.iinfo(np.int64).max)))
    labels = train.select(F.col("source_row_id").alias("neighbour_id"), F.col("class").cast("double").alias("_c"))
    near = knn_neighbours(queries, train, CLASSIFICATION_FEATURES, k).join(labels, "neighbour_id")
    scores = near.groupBy(F.col("query_id").alias("source_row_id")).agg(F.avg("_c").alias("score"))
    truth = rows.select("source_row_id", "fold", F.col("class").cast("double").alias("label"))
    return truth.join(scores, "source_row_id").select(F.lit("knn").alias("model_name"), "fold", "source_row_id", "label", "score")


def _to_score(train: DataFrame, test: DataFrame, folds: int, size: int) -> DataFrame:
    """Validation rows with their fold, and the holdout."""
    own = F.floor(F.col("place") / F.lit(max(size, 1))).cast("int")
    validated = train.withColumn("fold", own).where(F.col("fold").between(1, folds if size else 0)).drop("place")
    return validated.unionByName(test.withColumn("fold", F.lit(HOLDOUT)))


def _classification(data: TrainingData, registry: dict[str, dict], pool: ThreadPoolExecutor) -> tuple[DataFrame, list[tuple], tuple[int, int]]:
    """Scores of the classifiers, their importances, and the rows used."""
    train, test, feats, settings = data.scaled_train, data.scaled_test, CLASSIFICATION_FEATURES, data.settings
    models = {n: m["params"] for n, m in registry.items() if m["task_type"] == "classification"}
    rows, held = train.count(), test.count()
    size = rows // (settings.folds + 1)
    befores = [size * i for i in range(1, settings.folds + 1) if size] + [None]
    weight = {n: settings.fraud_weight or p.get("class_weight", 1.0) for n, p in models.items()}
    to_score = materialise(_to_score(train, test, settings.folds, size))

    def fitted(name: str) -> list[Scorer]:
        params = models[name]
        if name == "logistic_regression":
            return [_logistic(m) for m in linear.fit_logistics(train, feats, "class", params.get("l2_penalty", 0.0), weight[name], befores)]
        if name == "linear_svm":
            return [m.values for m in linear.fit_linear_svms(train, feats, "class", params.get("regularization_strength", 0.01), weight[name], befores)]
        if name == "adaboost":
            return [m.values for m in boosting.fit_adaboosts(train, feats, "class", befores, int(params.get("n_estimators", 25)))]
        raise ValueError(f"unknown classifier {name}")

    trees = {n: p for n, p in models.items() if n in ("decision_tree", "random_forest")}
    growing = pool.submit(_grown, train, feats, "class", "classification", trees, befores, settings.seed)
    near = pool.submit(lambda: materialise(_neighbour_scores(to_score, train, size, int(models["knn"].get("k", 5))))) if "knn" in models else None
    others = {n: pool.submit(fitted, n) for n in models if n not in trees and n != "knn"}
    grown, importances = growing.result()
    scores = materialise(_score(to_score, feats, "class", grown | {n: f.result() for n, f in others.items()}))
    return scores.unionByName(near.result()) if near else scores, importances, (rows, held)


def _regression(data: TrainingData, registry: dict[str, dict], pool: ThreadPoolExecutor) -> tuple[DataFrame, list[tuple], tuple[int, int]]:
    """Forecasts of the regressors, their importances, and the rows used."""
    train, test, feats, settings = data.regression_train, data.regression_test, REGRESSION_FEATURES, data.settings
    models = {n: m["params"] for n, m in registry.items() if m["task_type"] == "regression"}
    rows, held = train.count(), test.count()
    size = rows // (settings.folds + 1)
    befores = [size * i for i in range(1, settings.folds + 1) if size] + [None]
    trees = {n: p for n, p in models.items() if n in ("decision_tree_regressor", "random_forest_regressor")}
    growing = pool.submit(_grown, train, feats, "log_amount", "regression", trees, befores, settings.seed)
    fitted: dict[str, list[Scorer]] = {}
    importances: list[tuple] = []
    for name in (n for n in models if n not in trees):
        params = models[name]
        if name == "linear_regression":
            fitted[name] = [m.values for m in linear.fit_ridges(train, feats, "log_amount", params.get("l2_penalty", 0.0), befores)]
        elif name == "gradient_boosting_regressor":
            boosted = boosting.fit_gradient_boostings(
                train, feats, "log_amount", befores, int(params.get("n_estimators", 30)), params.get("learning_rate", 0.05),
                params.get("max_depth", 2), params.get("min_samples_split", 20),
            )
            fitted[name] = [m.values for m in boosted]
            importances += tree_importance_rows(name, boosted[-1].trees, feats)
        else:
            raise ValueError(f"unknown regressor {name}")
    grown, more = growing.result()
    scored = _score(_to_score(train, test, settings.folds, size), feats, "log_amount", fitted | grown)
    return materialise(scored), more + importances, (rows, held)


def _cross_validated(spark: SparkSession, registry: dict[str, dict], task: str, folds: DataFrame, metric: str) -> DataFrame:
    """Mean of a metric over the folds per model; 0 without folds."""
    means = folds.where(F.col("fold") != HOLDOUT).groupBy("model_name").agg(F.count(F.lit(1)).cast("int").alias("folds"), F.avg(metric).alias("cv_metric"))
    found = {r.model_name: (r.folds, r.cv_metric) for r in means.collect()}
    rows = [(n, task, *found.get(n, (0, 0.0))) for n, m in registry.items() if m["task_type"] == task]
    return spark.createDataFrame(rows, "model_name string, task_type string, folds int, cv_metric double")


def run_experiments(spark: SparkSession, data_dir: str, settings: TrainingSettings = STANDARD) -> ExperimentResults:
    """Train, cross-validate and score every registered model on a folder's feed under the settings."""
    return train_models(spark, data_dir, TrainingData.for_folder(spark, data_dir, settings))


def train_models(spark: SparkSession, data_dir: str, data: TrainingData) -> ExperimentResults:
    """Train, cross-validate and score the models registered in a folder on the given rows."""
    registry = _registry(spark, data_dir)
    data.rows  # builds the layers once, before both tasks ask for them at the same time
    with ThreadPoolExecutor(8) as pool:
        regressing = pool.submit(_regression, data, registry, pool)
        scores, importances, classified_rows = _classification(data, registry, pool)
        forecasts, more, regressed_rows = regressing.result()

    threshold = F.when(F.col("model_name").isin(*MARGIN_MODELS), 0.0).otherwise(0.5)
    scores = scores.withColumn("prediction", (F.col("score") >= threshold).cast("int"))
    by_fold = metrics.classification_metrics(scores, ("model_name", "fold"), with_auc=False)
    cv = _cross_validated(spark, registry, "classification", by_fold, "f1")
    holdout_scores = scores.where(F.col("fold") == HOLDOUT).drop("fold").withColumn("label", F.col("label").cast("int"))
    rescaled = metrics.rescale_scores(holdout_scores, MARGIN_MODELS).drop("score", "predicted").withColumnRenamed("score01", "score")
    classification = metrics.classification_metrics(rescaled).join(cv.select("model_name", F.col("cv_metric").alias("cv_f1")), "model_name").select(
        "model_name", "cv_f1", "accuracy", "precision", "recall", "f1", "roc_auc"
    )

    forecasts = forecasts.withColumnRenamed("score", "prediction")
    errors = materialise(metrics.regression_metrics(forecasts, ("model_name", "fold")))
    rcv = _cross_validated(spark, registry, "regression", errors, "r2")
    regression = errors.where(F.col("fold") == HOLDOUT).join(rcv.select("model_name", F.col("cv_metric").alias("cv_r2")), "model_name").select(
        "model_name", "cv_r2", "mse", "rmse", "mae", "r2"
    )
    return ExperimentResults(
        data.settings, materialise(classification), materialise(regression), cv.unionByName(rcv), holdout_scores,
        forecasts.where(F.col("fold") == HOLDOUT).drop("fold"),
        spark.createDataFrame(importances + more, "model_name string, feature string, importance double"),
        {"classification": classified_rows, "regression": regressed_rows},
    )


_MEMO: dict[tuple, ExperimentResults] = {}


def experiments_for_folder(spark: SparkSession, data_dir: str, settings: TrainingSettings = STANDARD) -> ExperimentResults:
    key = (id(spark.sparkContext._jsc), data_dir.rstrip("/"), settings)
    if key not in _MEMO:
        _MEMO[key] = run_experiments(spark, data_dir, settings)
    return _MEMO[key]

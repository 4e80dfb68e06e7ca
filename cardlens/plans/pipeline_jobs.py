"""Whole jobs and their stored outputs: tables, logs, snapshots, reports.

``data_layers_build`` ingests, cleans, derives features, validates and
stores; ``model_training_run`` adds the experiments, the best model, the
clustering and every report. The other jobs expose one stored output each.
All take (spark, data_dir).
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens import schema as S
from cardlens.operators import metrics, quality
from cardlens.operators.summaries import class_distribution
from cardlens.plans.experiments import ExperimentResults, experiments_for_folder
from cardlens.plans.layers import DataLayers
from cardlens.plans.training_data import ClusterSample, TrainingSettings
from cardlens.sources import feed as feed_source
from cardlens.session import materialise, new_folder
from cardlens.sources.catalog import VIEW_SQL, Store

TREE_MODELS = ["decision_tree", "random_forest", "decision_tree_regressor", "random_forest_regressor", "gradient_boosting_regressor"]


def _layers(spark, data_dir) -> DataLayers:
    return DataLayers.for_folder(spark, data_dir)


def table_declaration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the five tables if absent and recreate the two views."""
    return Store(spark).declare()


def layer_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three stored layers with this run's rows; report rows and distinct ids per layer."""
    layers, store = _layers(spark, data_dir), Store(spark)
    out = []
    for name, table, df in (("raw", S.RAW_TABLE, layers.raw), ("cleaned", S.CLEANED_TABLE, layers.cleaned), ("features", S.FEATURE_TABLE, layers.features)):
        stored = store.replace_layer(table, df)
        out.append(stored.select(F.lit(name).alias("layer"), "source_row_id"))
    stacked = out[0].unionByName(out[1]).unionByName(out[2])
    return stacked.groupBy("layer").agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("source_row_id").alias("distinct_ids"))


def validation_document(layers: DataLayers) -> DataFrame:
    """The one-row validation report: raw, cleaned, features, checks and quality sections."""
    prof = quality.layer_profile(layers.raw, layers.cleaned, layers.features)
    checks = quality.quality_checks(layers.cleaned, layers.features)
    q = quality.cleaning_quality_report(layers.raw, layers.cleaned)
    q = q.select(*[F.col(c).alias(f"q_{c}") for c in q.columns])
    return prof.crossJoin(checks).crossJoin(q).select(
        F.struct(
            F.col("raw_rows").alias("rows"), F.array(*[F.lit(c) for c in S.CANONICAL]).alias("columns"),
            F.col("raw_fraud_count").alias("fraud_count"), F.col("raw_null_values").alias("null_values"),
        ).alias("raw"),
        F.struct(
            F.col("cleaned_rows").alias("rows"), F.col("cleaned_duplicate_rows").alias("duplicate_rows"),
            F.col("cleaned_null_values").alias("null_values"), "amount_min", "amount_max",
        ).alias("cleaned"),
        F.struct(
            F.col("feature_rows").alias("rows"), F.col("feature_null_values").alias("null_values"),
            F.col("feature_fraud_rate").alias("fraud_rate"), "feature_columns",
        ).alias("features"),
        F.struct("non_negative_amounts", "binary_target", "no_feature_nulls").alias("checks"),
        F.struct(*[F.col(f"q_{c}").alias(c) for c in ("raw_rows", "cleaned_rows", "duplicate_rows_removed", "missing_value_count", "fraud_rate")]).alias("quality"),
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation report as one JSON document at the run's report path."""
    store = Store(spark)
    path = store.write_json("validation_report", validation_document(_layers(spark, data_dir)))
    return spark.read.schema(validation_document(_layers(spark, data_dir)).schema).json(path)


def _source_name(spark, data_dir) -> str | None:
    chosen = feed_source.choose_source(feed_source.read_table(spark, data_dir, "feed_sources")).collect()
    return chosen[0]["source_name"] if chosen else None


def data_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one pipeline run row; returns every logged run."""
    return _log_data_run(spark, _layers(spark, data_dir), _source_name(spark, data_dir))


def _log_data_run(spark: SparkSession, layers: DataLayers, source_name: str | None) -> DataFrame:
    store = Store(spark)
    report_path = store.write_json("validation_report", validation_document(layers))
    run_id = store.next_id(S.PIPELINE_RUNS, "run_id")
    q = quality.cleaning_quality_report(layers.raw, layers.cleaned)
    row = q.crossJoin(layers.features.agg(F.count(F.lit(1)).alias("feature_rows"))).select(
        F.lit(run_id).cast("long").alias("run_id"), F.lit(source_name).cast("string").alias("source_name"),
        "raw_rows", "cleaned_rows", "feature_rows", "duplicate_rows_removed", "missing_value_count", "fraud_rate",
        F.lit(report_path).alias("validation_report_path"), F.current_timestamp().alias("completed_at"),
    )
    return store.append(S.PIPELINE_RUNS, row)


def csv_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw, cleaned, feature layers and cluster assignments as headered CSV; count what was written."""
    layers, store = _layers(spark, data_dir), Store(spark)
    clusters = cluster_assignments(spark, data_dir)
    frames = {
        "raw": layers.raw.select(*S.CANONICAL),
        "cleaned": layers.cleaned.select(*S.CANONICAL),
        "features": layers.features.select(*S.FEATURE_LAYER),
        "clusters": clusters,
    }
    rows = []
    for name, df in frames.items():
        path = store.write_csv(name, df)
        back = spark.read.option("header", True).schema(df.schema).csv(path)
        rows.append((name, back.count(), len(back.columns)))
    return spark.createDataFrame(rows, "snapshot string, row_count bigint, column_count int")


def data_layers_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole data job: declare, store three layers, write the report, log the run, export snapshots."""
    return _store_layers(spark, _layers(spark, data_dir), _source_name(spark, data_dir))


def csv_layers_build(spark: SparkSession, delivered_dir: str) -> DataFrame:
    """The whole data job over a folder of delivered CSV files, each read by its own header."""
    layers = DataLayers(materialise(feed_source.delivered_transactions(spark, delivered_dir)))
    # A handful of feeds deliver all files.
    names = layers.feed.agg(F.array_join(F.sort_array(F.collect_set("source_name")), ", ")).first()[0]
    return _store_layers(spark, layers, names or None)


def _store_layers(spark: SparkSession, layers: DataLayers, source_name: str | None) -> DataFrame:
    store = Store(spark)
    store.declare()
    store.replace_layer(S.RAW_TABLE, layers.raw)
    store.replace_layer(S.CLEANED_TABLE, layers.cleaned)
    store.replace_layer(S.FEATURE_TABLE, layers.features)
    for name, df in (("raw", layers.raw.select(*S.CANONICAL)), ("cleaned", layers.cleaned.select(*S.CANONICAL)), ("features", layers.features)):
        store.write_csv(name, df)
    _log_data_run(spark, layers, source_name)
    return layers.features


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ClusterSample.for_folder(spark, data_dir)
    return c.kmeans.join(c.hierarchical, "source_row_id").select(
        "source_row_id", "class", "amount", "time_seconds", "pca_1", "pca_2", "kmeans_cluster", "hierarchical_cluster",
        F.col("explained_1").alias("pca_explained_variance_1"), F.col("explained_2").alias("pca_explained_variance_2"),
    )


def classification_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six classifiers: cross-validated F1 and holdout metrics; holdout scores are stored."""
    res = experiments_for_folder(spark, data_dir)
    Store(spark).write_report("classification_holdout_scores", res.holdout_scores)
    return res.classification


def regression_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    res = experiments_for_folder(spark, data_dir)
    Store(spark).write_report("regression_holdout_forecasts", res.holdout_forecasts)
    return res.regression


def time_series_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments_for_folder(spark, data_dir).cv


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = experiments_for_folder(spark, data_dir).importances
    return imp.where(F.col("model_name").isin(*TREE_MODELS))


def _best_classifier(spark, data_dir) -> DataFrame:
    res = experiments_for_folder(spark, data_dir)
    registry = feed_source.read_table(spark, data_dir, "model_registry")
    return metrics.best_by_f1(res.classification, registry)


def top_feature_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Top features of the best classifier when it is a tree or a forest; the report is stored ascending."""
    best = _best_classifier(spark, data_dir).first()["model_name"]
    imp = experiments_for_folder(spark, data_dir).importances.where(F.col("model_name") == best)
    if best not in ("decision_tree", "random_forest"):
        imp = imp.limit(0)
    ranked = (
        imp.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(top)
        .select(F.col("feature").alias("feature_name"), "importance")
    )
    rows = [(r["feature_name"], r["importance"], i + 1) for i, r in enumerate(ranked.collect())]
    out = spark.createDataFrame(rows, "feature_name string, importance double, rank int")
    Store(spark).write_report("feature_importance", out.orderBy("importance", F.col("rank").desc()))
    return out


def model_metrics(res: ExperimentResults) -> DataFrame:
    """Each model's cross-validated and holdout metrics in the columns of the model run log."""
    cls = res.classification.select(
        F.lit(S.CLASSIFICATION_EXPERIMENT).alias("experiment_name"), "model_name", F.lit("classification").alias("task_type"),
        F.col("cv_f1").alias("cv_metric"), F.col("accuracy").alias("test_metric"), F.col("precision").alias("precision_value"),
        F.col("recall").alias("recall_value"), F.col("f1").alias("f1_value"), F.col("roc_auc").alias("roc_auc_value"),
    )
    reg = res.regression.select(
        F.lit(S.REGRESSION_EXPERIMENT).alias("experiment_name"), "model_name", F.lit("regression").alias("task_type"),
        F.col("cv_r2").alias("cv_metric"), F.col("r2").alias("test_metric"), F.col("rmse").alias("rmse_value"),
        F.col("mae").alias("mae_value"), F.col("r2").alias("r2_value"),
    )
    return cls.unionByName(reg, allowMissingColumns=True)


def append_model_runs(spark: SparkSession, data_dir: str, res: ExperimentResults, artifacts_path: str) -> DataFrame:
    """Log one row per model, numbered on from the earlier runs in registry order; returns the whole log."""
    store = Store(spark)
    first = store.next_id(S.MODEL_RUNS, "model_run_id")
    registry = feed_source.read_table(spark, data_dir, "model_registry").select("model_name", "registry_order")
    # One row per registered model: the window is as small as the registry.
    number = F.row_number().over(Window.orderBy("task_type", "registry_order")) + (first - 1)
    rows = model_metrics(res).join(registry, "model_name", "left").select(
        number.cast("long").alias("model_run_id"), "*", F.lit(artifacts_path).alias("artifacts_path"), F.current_timestamp().alias("created_at")
    )
    return store.append(S.MODEL_RUNS, rows)


def model_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per model of this training run; returns every logged model run."""
    return append_model_runs(spark, data_dir, experiments_for_folder(spark, data_dir), Store(spark).path("reports", "training_summary"))


def configured_training_run(spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Train all registered models under the caller's settings, by default on every row of the feature layer.

    The results are stored with the settings that gave them, and logged as model runs.
    """
    res, store = experiments_for_folder(spark, data_dir, settings), Store(spark)
    used = spark.createDataFrame([(task, *rows) for task, rows in res.used_rows.items()], "task_type string, train_rows bigint, holdout_rows bigint")
    rows = model_metrics(res).join(F.broadcast(used), "task_type").select(
        "model_name", "task_type", "train_rows", "holdout_rows", "cv_metric", F.col("f1_value").alias("test_f1"), F.col("r2_value").alias("test_r2")
    )
    name = f"configured_training/{uuid.uuid4().hex}"
    path = store.write_report(name, rows.withColumn("settings", F.lit(json.dumps(asdict(settings)))))
    append_model_runs(spark, data_dir, res, path)
    return store.read_report(name).drop("settings")


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document: both leaderboards, best model, importances, first 50 cluster rows, report paths."""
    res, store = experiments_for_folder(spark, data_dir), Store(spark)
    best = _best_classifier(spark, data_dir)
    imps = top_feature_importance(spark, data_dir)
    clusters = cluster_assignments(spark, data_dir).orderBy("time_seconds", "source_row_id").limit(50)

    def nested(df: DataFrame, name: str, order: list[str]) -> DataFrame:
        return df.agg(F.sort_array(F.collect_list(F.struct(*order, *[c for c in df.columns if c not in order]))).alias(name))

    paths = F.struct(*[F.lit(store.path("reports", n)).alias(n) for n in (
        "classifier_leaderboard", "regressor_leaderboard", "best_model_roc", "best_model_confusion",
        "amount_histogram", "cluster_view", "feature_importance", "class_distribution")])
    doc = (
        nested(res.classification, "classification_results", ["model_name"])
        .crossJoin(nested(res.regression, "regression_results", ["model_name"]))
        .crossJoin(best.select(F.struct("model_name", "f1", "registry_order").alias("best_model")))
        .crossJoin(nested(imps, "feature_importance", ["rank"]))
        .crossJoin(nested(clusters, "cluster_preview", ["time_seconds", "source_row_id"]))
        .select("*", paths.alias("report_paths"))
    )
    path = store.write_json("training_summary", doc)
    return spark.read.json(path)


def model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job: layers, experiments, best model, clustering, every report and model-run rows."""
    from cardlens.operators.summaries import amount_histogram, stage_stack

    data_layers_build(spark, data_dir)
    with ThreadPoolExecutor(1) as pool:
        # Clustering is a long series of small jobs, which leave room for the experiments.
        clustering = pool.submit(cluster_assignments, spark, data_dir)
        res, store = experiments_for_folder(spark, data_dir), Store(spark)
        clusters = clustering.result()
    layers = _layers(spark, data_dir)
    registry = feed_source.read_table(spark, data_dir, "model_registry")
    best = _best_classifier(spark, data_dir)
    best_name = best.first()["model_name"]
    scores = res.holdout_scores
    rescaled = metrics.rescale_scores(scores).drop("score", "predicted").withColumnRenamed("score01", "score")
    store.write_report("cluster_assignments", clusters)
    store.write_csv("clusters", clusters)
    store.write_report("classifier_leaderboard", res.classification.join(registry.select("model_name", "registry_order"), "model_name")
                       .select("model_name", "registry_order", "f1", "recall", "precision", "roc_auc"))
    store.write_report("regressor_leaderboard", res.regression.join(registry.select("model_name", "registry_order"), "model_name")
                       .select("model_name", "registry_order", "rmse", "r2"))
    store.write_report("best_model_roc", metrics.roc_curve(rescaled.where(F.col("model_name") == best_name)))
    cc = metrics.confusion_counts(scores.where(F.col("model_name") == best_name)).first()
    cells = [(best_name, "Actual Non-Fraud", "Predicted Non-Fraud", cc["tn"]), (best_name, "Actual Non-Fraud", "Predicted Fraud", cc["fp"]),
             (best_name, "Actual Fraud", "Predicted Non-Fraud", cc["fn"]), (best_name, "Actual Fraud", "Predicted Fraud", cc["tp"])]
    store.write_report("best_model_confusion", spark.createDataFrame(cells, "model_name string, actual string, predicted string, count bigint"))
    ClusterSample.for_folder(spark, data_dir)
    store.write_report("cluster_view", ClusterSample.for_folder(spark, data_dir).kmeans.select("source_row_id", "pca_1", "pca_2", "kmeans_cluster"))
    store.write_report("amount_histogram", amount_histogram(stage_stack(layers.raw, layers.cleaned)))
    store.write_report("class_distribution", class_distribution(layers.features))
    top_feature_importance(spark, data_dir)
    training_summary(spark, data_dir)
    model_run_log(spark, data_dir)
    cls = res.classification.select("model_name", F.lit("classification").alias("task_type"), F.col("cv_f1").alias("cv_metric"),
                                    F.col("f1").alias("test_f1"), F.lit(None).cast("double").alias("test_r2"))
    reg = res.regression.select("model_name", F.lit("regression").alias("task_type"), F.col("cv_r2").alias("cv_metric"),
                                F.lit(None).cast("double").alias("test_f1"), F.col("r2").alias("test_r2"))
    return cls.unionByName(reg).withColumn("is_best", F.col("model_name") == F.lit(best_name))


# A default caller query over the stored relations, in Spark SQL.
DEFAULT_LAYER_QUERY = """
SELECT h.hour_bucket, h.transactions, h.fraud_transactions, h.avg_amount,
       (SELECT count(*) FROM pipeline_runs) AS logged_runs
FROM hourly_fraud_summary h
ORDER BY h.hour_bucket
"""


def sql_over_layers(spark: SparkSession, data_dir: str, query: str = DEFAULT_LAYER_QUERY) -> DataFrame:
    """Run a caller's Spark SQL over the folder's layers, the run logs and the summary views.

    The layers' names stand for the rows built from this folder, in a session
    of their own. So another run that replaces the stored tables meanwhile
    neither changes the answer nor takes away files that it reads.
    """
    Store(spark).declare()
    layers, own = _layers(spark, data_dir), spark.newSession()
    frames = {S.RAW_TABLE: layers.raw, S.CLEANED_TABLE: layers.cleaned, S.FEATURE_TABLE: layers.features}
    for name, frame in frames.items():
        target = new_folder(spark, name)
        frame.write.parquet(target)
        own.read.parquet(target).createOrReplaceTempView(name)
    for name, statement in VIEW_SQL.items():
        own.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")
    return own.sql(query)

"""Sampling, split-search and model jobs: each takes (spark, data_dir).

Training rows, holdout rows and scalers come from ``TrainingData``, so every
model sees the same undersampled, standardised rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.ml import trees
from cardlens.ml.scaling import feature_array
from cardlens.operators import sampling, splits
from cardlens.plans.layers import DataLayers
from cardlens.plans.training_data import ClusterSample, TrainingData
from cardlens.schema import CLASSIFICATION_FEATURES, REGRESSION_FEATURES


def _data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.for_folder(spark, data_dir)


def majority_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).undersampled.select("source_row_id", "class", "time_seconds")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.expanding_folds(_data(spark, data_dir).undersampled).select("fold", "source_row_id", "role")


def stratified_cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = DataLayers.for_folder(spark, data_dir).features
    return sampling.stratified_cluster_sample(feats).select("source_row_id", "class", "time_seconds", "position")


def bootstrap_resample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.bootstrap_counts(_data(spark, data_dir).undersampled, seed)


def standard_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    train = data.scaled_train.select("source_row_id", F.lit("train").alias("split"), feature_array(CLASSIFICATION_FEATURES).alias("scaled"))
    test = data.scaled_test.select("source_row_id", F.lit("test").alias("split"), feature_array(CLASSIFICATION_FEATURES).alias("scaled"))
    return train.unionByName(test)


def quantile_cut_points(spark: SparkSession, data_dir: str, m: int = 10) -> DataFrame:
    feats = DataLayers.for_folder(spark, data_dir).features
    cuts = splits.table_search(feats, CLASSIFICATION_FEATURES, "class", "classification", m).cuts
    rows = [(CLASSIFICATION_FEATURES[f], float(t)) for f, thresholds in cuts.items() for t in thresholds]
    return spark.createDataFrame(rows, "feature string, threshold double")


def _one_split(spark: SparkSession, data_dir: str, features: list[str], label: str, kind: str) -> DataFrame:
    feats = DataLayers.for_folder(spark, data_dir).features
    best = splits.table_search(feats, features, label, kind).best(splits.GAINS[kind][1])
    rows = [] if best is None else [(features[best.feature], best.threshold, best.gain)]
    return spark.createDataFrame(rows, "feature string, threshold double, gain double")


def gini_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_split(spark, data_dir, CLASSIFICATION_FEATURES, "class", "classification")


def variance_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_split(spark, data_dir, REGRESSION_FEATURES, "log_amount", "regression")


def weighted_stump_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold rule of least error when all rows weigh the same."""
    feats = DataLayers.for_folder(spark, data_dir).features
    cuts = splits.table_search(feats, CLASSIFICATION_FEATURES, "class", "classification", 8).cuts
    labelled = feats.withColumn("y", F.col("class")).withColumn("place", F.lit(0))
    best = splits.best_rules(labelled, CLASSIFICATION_FEATURES, {0: cuts}, lambda fit, x, y, place: np.ones(len(y))).get(0)
    rows = [] if best is None else [(CLASSIFICATION_FEATURES[best.feature], best.threshold, best.polarity, best.error)]
    return spark.createDataFrame(rows, "feature string, threshold double, polarity int, error double")


def decision_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    tree = trees.grow_tree(data.scaled_train, CLASSIFICATION_FEATURES, "class", "classification", 5, 20)
    p = tree.expression()
    return data.scaled_test.select("source_row_id", p.alias("probability"), F.when(p >= 0.5, 1).otherwise(0).alias("prediction"))


def decision_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    tree = trees.grow_tree(data.regression_train, REGRESSION_FEATURES, "log_amount", "regression", 5, 20)
    return data.regression_test.select("source_row_id", tree.expression().alias("prediction"))


def gradient_boosting_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlens.ml.boosting import fit_gradient_boosting

    data = _data(spark, data_dir)
    model = fit_gradient_boosting(data.regression_train, REGRESSION_FEATURES, "log_amount", 20, 0.05, 2, 20)
    return data.regression_test.select("source_row_id", model.prediction().alias("prediction"))


def adaboost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlens.ml.boosting import fit_adaboost

    data = _data(spark, data_dir)
    model = fit_adaboost(data.scaled_train, CLASSIFICATION_FEATURES, "class", 20, 8)
    p = model.probability()
    return data.scaled_test.select(
        "source_row_id", model.margin().alias("margin"), p.alias("probability"), F.when(p >= 0.5, 1).otherwise(0).alias("prediction")
    )


def knn_neighbours(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    from cardlens.ml.neighbours import knn_neighbours as search

    data = _data(spark, data_dir)
    return search(data.scaled_test, data.scaled_train, CLASSIFICATION_FEATURES, k).select(
        "query_id", "neighbour_id", "distance", "rank"
    )


def knn_classifier(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    data = _data(spark, data_dir)
    neighbours = knn_neighbours(spark, data_dir, k)
    labels = data.scaled_train.select(F.col("source_row_id").alias("neighbour_id"), F.col("class").cast("double").alias("_c"))
    p = neighbours.join(labels, "neighbour_id").groupBy("query_id").agg(F.avg("_c").alias("probability"))
    return p.select(
        F.col("query_id").alias("source_row_id"), "probability", F.when(F.col("probability") >= 0.5, 1).otherwise(0).alias("prediction")
    )


def average_linkage_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlens.ml.neighbours import average_linkage
    from cardlens.schema import CLUSTERING_FEATURES

    clusters = ClusterSample.for_folder(spark, data_dir)
    feats = DataLayers.for_folder(spark, data_dir).features
    points = feats.join(clusters.sample, "source_row_id").select("class", *CLUSTERING_FEATURES)
    return average_linkage(points, "class", CLUSTERING_FEATURES)


def nearest_centroid(spark: SparkSession, data_dir: str, centroids: list[list[float]] | None = None) -> DataFrame:
    """Nearest of the given centroids in clustering space; by default the first three rows in time order."""
    from cardlens.ml.neighbours import nearest_centroid as assign
    from cardlens.schema import CLUSTERING_FEATURES

    feats = DataLayers.for_folder(spark, data_dir).placed_features
    if centroids is None:
        head = sampling.earliest_rows(feats, 3).orderBy("position").select(*CLUSTERING_FEATURES).collect()
        centroids = [[float(r[c]) for c in CLUSTERING_FEATURES] for r in head]
    return assign(feats.select("source_row_id", *CLUSTERING_FEATURES), CLUSTERING_FEATURES, centroids).select(
        "source_row_id", "cluster", "distance"
    )


def _terms(spark: SparkSession, model) -> DataFrame:
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def linear_regression_fit(spark: SparkSession, data_dir: str, l2: float = 1e-4) -> DataFrame:
    from cardlens.ml.linear import fit_ridge

    return _terms(spark, fit_ridge(_data(spark, data_dir).regression_train, REGRESSION_FEATURES, "log_amount", l2))


def logistic_regression_fit(spark: SparkSession, data_dir: str, l2: float = 5e-4, weight: float = 35.0) -> DataFrame:
    from cardlens.ml.linear import fit_logistic

    return _terms(spark, fit_logistic(_data(spark, data_dir).scaled_train, CLASSIFICATION_FEATURES, "class", l2, weight))


def linear_svm_fit(spark: SparkSession, data_dir: str, l2: float = 0.01, weight: float = 35.0) -> DataFrame:
    from cardlens.ml.linear import fit_linear_svm

    return _terms(spark, fit_linear_svm(_data(spark, data_dir).scaled_train, CLASSIFICATION_FEATURES, "class", l2, weight))


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlens.ml.forests import fit_forest, forest_score

    data = _data(spark, data_dir)
    grown = fit_forest(data.scaled_train, CLASSIFICATION_FEATURES, "class", "classification", 15, 6, 20)
    return data.scaled_test.select("source_row_id", forest_score(grown).alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0)
    )


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlens.ml.forests import fit_forest, forest_score

    data = _data(spark, data_dir)
    grown = fit_forest(data.regression_train, REGRESSION_FEATURES, "log_amount", "regression", 12, 5, 25)
    return data.regression_test.select("source_row_id", forest_score(grown).alias("prediction"))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClusterSample.for_folder(spark, data_dir).projected.select("source_row_id", "pca_1", "pca_2", "explained_1", "explained_2")


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClusterSample.for_folder(spark, data_dir).kmeans.select("source_row_id", "kmeans_cluster", "inertia")


def hierarchical_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClusterSample.for_folder(spark, data_dir).hierarchical


def unsupervised_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assignments of the sample; stored as a table and a CSV export."""
    from cardlens.sources.catalog import Store

    c = ClusterSample.for_folder(spark, data_dir)
    rows = c.kmeans.join(c.hierarchical, "source_row_id").select(
        "source_row_id", "class", "amount", "time_seconds", "pca_1", "pca_2", "kmeans_cluster", "hierarchical_cluster",
        F.col("explained_1").alias("pca_explained_variance_1"), F.col("explained_2").alias("pca_explained_variance_2"),
    )
    store = Store(spark)
    store.write_report("cluster_assignments", rows)
    store.write_csv("clusters", rows)
    return store.read_report("cluster_assignments")


def cluster_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected coordinates and k-means cluster of the sample, stored as a report table."""
    from cardlens.sources.catalog import Store

    view = ClusterSample.for_folder(spark, data_dir).kmeans.select("source_row_id", "pca_1", "pca_2", "kmeans_cluster")
    store = Store(spark)
    store.write_report("cluster_view", view)
    return store.read_report("cluster_view")

"""Training and holdout rows of the experiments, built once per feed folder.

Classification: the feature layer split chronologically, genuine training rows
undersampled if the settings cap them, 45 features scaled with the training
rows' statistics. Regression: the rows that the settings admit split the same
way, 37 features scaled with the training side's statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.ml.scaling import StandardScaler
from cardlens.operators import sampling
from cardlens.plans.layers import DataLayers, materialise
from cardlens.schema import CLASSIFICATION_FEATURES, REGRESSION_FEATURES

_MEMO: dict[tuple, "TrainingData | ClusterSample"] = {}


@dataclass(frozen=True)
class TrainingSettings:
    """What a caller can set about a training run.

    ``genuine_rows`` caps the genuine training rows of the classifiers and
    ``regression_rows`` the earliest rows that the regressors see; None is no limit.
    ``fraud_weight`` is the classifiers' weight of a fraud (None: as the registry says).
    """

    seed: int = 42
    test_size: float = 0.2
    folds: int = 3
    fraud_weight: float | None = 35.0
    genuine_rows: int | None = None
    regression_rows: int | None = None


# The comparison of the registered models: few genuine rows, and the earliest rows for the regressors.
STANDARD = TrainingSettings(fraud_weight=None, genuine_rows=12_000, regression_rows=40_000)


class TrainingData:
    """Scaled training and holdout rows. ``place`` numbers the training rows from 0 in time order."""

    def __init__(self, layers: DataLayers, settings: TrainingSettings = STANDARD):
        self.layers = layers
        self.settings = settings

    @classmethod
    def for_folder(cls, spark: SparkSession, data_dir: str, settings: TrainingSettings = STANDARD) -> "TrainingData":
        key = (id(spark.sparkContext._jsc), data_dir.rstrip("/"), settings)
        if key not in _MEMO:
            _MEMO[key] = cls(DataLayers.for_folder(spark, data_dir), settings)
        return _MEMO[key]

    @cached_property
    def rows(self) -> int:
        return self.layers.placed_features.count()

    @cached_property
    def train(self) -> DataFrame:
        return self.layers.placed_features.where(F.col("position") < sampling.holdout_start(self.rows, self.settings.test_size))

    @cached_property
    def test(self) -> DataFrame:
        return self.layers.placed_features.where(F.col("position") >= sampling.holdout_start(self.rows, self.settings.test_size))

    @cached_property
    def undersampled(self) -> DataFrame:
        return materialise(sampling.majority_undersample(self.train, self.settings.genuine_rows, self.settings.seed))

    @cached_property
    def classification_scaler(self) -> StandardScaler:
        return StandardScaler(CLASSIFICATION_FEATURES).fit(self.undersampled)

    @cached_property
    def scaled_train(self) -> DataFrame:
        """Undersampled training rows with scaled classification features, label and place."""
        placed = sampling.with_positions(self.undersampled, ["position"], "place")
        return materialise(self.classification_scaler.transform(placed.select("source_row_id", "place", "class", *CLASSIFICATION_FEATURES)))

    @cached_property
    def scaled_test(self) -> DataFrame:
        return materialise(self.classification_scaler.transform(self.test.select("source_row_id", "class", *CLASSIFICATION_FEATURES)))

    @cached_property
    def regression_start(self) -> int:
        """Where the regressors' holdout begins among the rows that they see."""
        limit = self.settings.regression_rows
        return sampling.holdout_start(self.rows if limit is None else min(limit, self.rows), self.settings.test_size)

    def _regression_rows(self) -> DataFrame:
        early = sampling.earliest_rows(self.layers.placed_features, self.settings.regression_rows)
        return early.select("source_row_id", F.col("position").alias("place"), "log_amount", *REGRESSION_FEATURES)

    @cached_property
    def regression_scaler(self) -> StandardScaler:
        return StandardScaler(REGRESSION_FEATURES).fit(self._regression_rows().where(F.col("place") < self.regression_start))

    @cached_property
    def regression_train(self) -> DataFrame:
        return materialise(self.regression_scaler.transform(self._regression_rows().where(F.col("place") < self.regression_start)))

    @cached_property
    def regression_test(self) -> DataFrame:
        rows = self._regression_rows().where(F.col("place") >= self.regression_start)
        return materialise(self.regression_scaler.transform(rows).drop("place"))


class ClusterSample:
    """The clustering sample, standardised over itself and projected on two principal axes."""

    def __init__(self, layers: DataLayers, size: int | None = 300, seed: int = 42):
        self.layers = layers
        self.size = size
        self.seed = seed

    @classmethod
    def for_folder(cls, spark: SparkSession, data_dir: str) -> "ClusterSample":
        key = (id(spark.sparkContext._jsc), data_dir.rstrip("/"), "clusters")
        if key not in _MEMO:
            _MEMO[key] = cls(DataLayers.for_folder(spark, data_dir))
        return _MEMO[key]

    @cached_property
    def sample(self) -> DataFrame:
        from cardlens.operators.sampling import stratified_cluster_sample

        drawn = stratified_cluster_sample(self.layers.features, self.size, self.seed)
        return materialise(drawn.select("source_row_id", "position"))

    @cached_property
    def points(self) -> DataFrame:
        from cardlens.schema import CLUSTERING_FEATURES

        rows = self.layers.features.join(self.sample, "source_row_id").select(
            "source_row_id", "position", "class", "amount", "time_seconds", *CLUSTERING_FEATURES
        )
        scaler = StandardScaler(CLUSTERING_FEATURES).fit(rows)
        return materialise(scaler.transform(rows))

    @cached_property
    def axes(self):
        from cardlens.ml.clustering import PrincipalAxes
        from cardlens.schema import CLUSTERING_FEATURES

        return PrincipalAxes(CLUSTERING_FEATURES, 2).fit(self.points)

    @cached_property
    def projected(self) -> DataFrame:
        ax = self.axes
        return materialise(
            self.points.select(
                "source_row_id", "position", "class", "amount", "time_seconds", *ax.projections(),
                F.lit(ax.explained[0]).alias("explained_1"), F.lit(ax.explained[1] if len(ax.explained) > 1 else 0.0).alias("explained_2"),
            )
        )

    @cached_property
    def kmeans(self):
        from cardlens.ml.clustering import kmeans

        _, assigned, inertia = kmeans(self.projected, ["pca_1", "pca_2"], 3, self.seed)
        return materialise(assigned.withColumn("inertia", F.lit(inertia)))

    @cached_property
    def hierarchical(self) -> DataFrame:
        """Average-linkage clusters; points are numbered in time order."""
        from cardlens.ml.clustering import average_linkage

        place = F.row_number().over(Window.orderBy("position", "source_row_id")) - 1
        points = self.projected.select(F.col("source_row_id").alias("id"), place.cast("long").alias("place"), F.array("pca_1", "pca_2").alias("x"))
        return materialise(average_linkage(materialise(points), 3).select(F.col("id").alias("source_row_id"), F.col("cluster").alias("hierarchical_cluster")))

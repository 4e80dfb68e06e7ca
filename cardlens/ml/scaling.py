"""Feature vectors and standard scaling with population deviations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.schema import CLASSIFICATION_FEATURES, CLUSTERING_FEATURES, REGRESSION_FEATURES


def feature_array(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def feature_matrix(features: DataFrame) -> DataFrame:
    """source_row_id, class and the classification, regression and clustering arrays."""
    return features.select(
        "source_row_id",
        "class",
        feature_array(CLASSIFICATION_FEATURES).alias("classification_features"),
        feature_array(REGRESSION_FEATURES).alias("regression_features"),
        feature_array(CLUSTERING_FEATURES).alias("clustering_features"),
    )


class StandardScaler:
    """Per-column z-score from fit rows: mean and population deviation (0 -> 1)."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)
        self.means: list[float] | None = None
        self.scales: list[float] | None = None

    def fit(self, df: DataFrame) -> "StandardScaler":
        aggs = []
        for c in self.columns:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        self.means = [float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0 for c in self.columns]
        self.scales = [
            float(row[f"s_{c}"]) if row[f"s_{c}"] not in (None, 0.0) else 1.0 for c in self.columns
        ]
        return self

    def _require(self):
        if self.means is None:
            raise RuntimeError("StandardScaler is not fitted")

    def scaled_columns(self) -> list[Column]:
        self._require()
        return [
            ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c)
            for c, m, s in zip(self.columns, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column by its scaled value."""
        others = [c for c in df.columns if c not in self.columns]
        return df.select(*others, *self.scaled_columns())

    def transform_array(self, df: DataFrame, output: str = "scaled") -> DataFrame:
        self._require()
        return df.withColumn(output, F.array(*self.scaled_columns()))


__all__ = ["StandardScaler", "feature_matrix", "feature_array", "CLASSIFICATION_FEATURES", "REGRESSION_FEATURES", "CLUSTERING_FEATURES"]

"""Score arriving transactions with a stored fraud model.

The model is fitted once on past transactions and stored with the statistics of
its training rows: medians for missing values, means and deviations for
scaling. The stream only reads it, so a score depends on nothing but the model
and the row's own values. The stream's checkpoint and the log of its output
folder keep every arriving row to one score, also after a restart.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardlens.functions.rowwise import hour_cos, hour_of_day, hour_sin, threshold_prediction
from cardlens.ml.linear import LinearModel, fit_logistic
from cardlens.operators.cleaning import column_medians, floor_negatives, median_impute
from cardlens.schema import COMPONENTS, DEDUP_KEY
from cardlens.session import materialise
from cardlens.sources.feed import parsed_columns

FEATURES = ["log_amount", "hour_sin", "hour_cos", *COMPONENTS]


@dataclass
class FraudModel:
    """Coefficients (intercept first) over scaled features, and the training rows' statistics."""

    medians: dict[str, float]
    means: list[float]
    deviations: list[float]
    coefficients: list[float]
    only_class: int | None = None

    def scaled(self, rows: DataFrame, *others: str) -> DataFrame:
        """The features of parsed rows, scaled, beside other columns."""
        scaled = [((F.col(c) - F.lit(m)) / F.lit(d)).alias(c) for c, m, d in zip(FEATURES, self.means, self.deviations, strict=True)]
        return _features(rows, self.medians).select(*others, *scaled)

    def scores(self, feed: DataFrame) -> DataFrame:
        """txn_id, source_file, received_at, score and prediction of every feed row."""
        kept = ["txn_id", "source_file", "received_at"]
        scaled = self.scaled(feed.select(*kept, *parsed_columns()), *kept)
        score = LinearModel(FEATURES, self.coefficients).probability() if self.only_class is None else F.lit(float(self.only_class))
        return scaled.select(*kept, score.alias("score")).withColumn("prediction", threshold_prediction(F.col("score")).cast("int"))


def _features(rows: DataFrame, medians: dict[str, float]) -> DataFrame:
    hour = hour_of_day(F.col("time_seconds"))
    return floor_negatives(median_impute(rows, medians)).withColumns({"log_amount": F.log1p("amount"), "hour_sin": hour_sin(hour), "hour_cos": hour_cos(hour)})


def fit_fraud_model(past: DataFrame, l2: float = 5e-4, positive_weight: float = 35.0) -> FraudModel:
    """Fit a logistic model on all past feed rows of class 0 or 1, each distinct record once."""
    rows = materialise(past.select(*parsed_columns()).where(F.col("class").isin(0, 1)).select(*DEDUP_KEY).distinct())
    # A column without any value counts as 0 everywhere.
    medians = {c: m or 0.0 for c, m in column_medians(rows).items()}
    sums = [f(c).alias(f"{f.__name__}_{c}") for f in (F.avg, F.stddev_pop) for c in FEATURES]
    least, most, *stats = _features(rows, medians).agg(F.min("class"), F.max("class"), *sums).first()
    if least is None:
        raise ValueError("no past transaction has class 0 or 1")
    model = FraudModel(medians, stats[: len(FEATURES)], [d or 1.0 for d in stats[len(FEATURES) :]], [0.0] * (len(FEATURES) + 1))
    if least == most:
        model.only_class = least
    else:
        model.coefficients = fit_logistic(model.scaled(rows, "class"), FEATURES, "class", l2, positive_weight).coefficients.tolist()
    return model


def store_model(spark: SparkSession, model: FraudModel, path: str) -> None:
    """Write the model as a one-row table to a new folder."""
    spark.createDataFrame([(json.dumps(asdict(model)),)], "model string").write.parquet(path)


def stored_model(spark: SparkSession, path: str) -> FraudModel:
    return FraudModel(**json.loads(spark.read.parquet(path).first()["model"]))


def start_scoring(
    spark: SparkSession, landing_dir: str, schema: StructType, model_path: str, scores_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Score the feed files that arrive in ``landing_dir``: those there now, or with an ``interval`` all that follow too."""
    scored = stored_model(spark, model_path).scores(spark.readStream.schema(schema).parquet(landing_dir))
    writer = scored.writeStream.format("parquet").option("path", scores_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()

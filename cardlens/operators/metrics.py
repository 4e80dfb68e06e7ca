"""Evaluation of scored rows: confusion counts, metrics, ROC curve and area.

All metrics are aggregates grouped by model (and any other key), so many
models and folds are evaluated in one pass. The ROC curve needs cumulative
counts in descending score order; those come from ``running_sums``, which
splits a model's scores across range partitions instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.rowwise import safe_ratio
from cardlens.operators.sequence import running_sums


def confusion_counts(scored: DataFrame, keys: Sequence[str] = ("model_name",), label: str = "label", prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*keys).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(y == p).alias("_equal"),
    )


def classification_metrics(scored: DataFrame, keys: Sequence[str] = ("model_name",), with_auc: bool = True, score: str = "score") -> DataFrame:
    """accuracy, precision, recall, f1 (positive class, zero denominators give 0), roc_auc."""
    keys = list(keys)
    cc = confusion_counts(scored, keys)
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = cc.select(
        *keys,
        safe_ratio(F.col("_equal"), F.col("_rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f1", safe_ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    if with_auc:
        out = out.join(roc_auc(scored, keys, score=score), keys, "left").withColumn(
            "roc_auc", F.coalesce(F.col("roc_auc"), F.lit(0.0))
        )
    else:
        out = out.withColumn("roc_auc", F.lit(0.0))
    return out


def _score_groups(scored: DataFrame, keys: list[str], label: str, score: str) -> DataFrame:
    return scored.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )


def roc_auc(scored: DataFrame, keys: Sequence[str] = ("model_name",), label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid area under the ROC curve in threshold order; 0 when one class is absent.

    Equals sum over score groups of neg * (positives scored higher + pos / 2), over P * N.
    """
    keys = list(keys)
    groups = _score_groups(scored, keys, label, score)
    cum = running_sums(groups, [F.col(score).desc()], ["_pos"], group=keys, suffix="_higher", inclusive=False)
    return cum.groupBy(*keys).agg(
        F.sum(F.col("_neg").cast("double") * (F.col("_pos_higher") + F.col("_pos") / F.lit(2.0))).alias("_area"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ).select(
        *keys,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_area") / (F.col("_p").cast("double") * F.col("_n")))
        .otherwise(F.lit(0.0))
        .alias("roc_auc"),
    )


def roc_curve(scored: DataFrame, keys: Sequence[str] = ("model_name",), label: str = "label", score: str = "score") -> DataFrame:
    """One point per distinct score (descending, score >= t positive), plus +inf and -inf."""
    keys = list(keys)
    groups = _score_groups(scored, keys, label, score)
    cum = running_sums(groups, [F.col(score).desc()], ["_pos", "_neg"], group=keys, suffix="_cum")
    ranked = running_sums(cum.withColumn("_one", F.lit(1)), [F.col(score).desc()], ["_one"], group=keys, suffix="_point")
    totals = groups.groupBy(*keys).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    points = ranked.join(totals, keys).select(
        *keys,
        F.col("_one_point").cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        safe_ratio(F.col("_neg_cum"), F.col("_N")).alias("fpr"),
        safe_ratio(F.col("_pos_cum"), F.col("_P")).alias("tpr"),
    )
    start = totals.select(*keys, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    distinct = groups.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d"))
    end = totals.join(distinct, keys).select(
        *keys,
        (F.col("_d") + 1).cast("int").alias("point"),
        F.lit(float("-inf")).alias("threshold"),
        F.when(F.col("_N") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("fpr"),
        F.when(F.col("_P") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(points).unionByName(end)


def regression_metrics(scored: DataFrame, keys: Sequence[str] = ("model_name",), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """mse, rmse, mae, r2 (0 for a constant label; may be negative)."""
    e = F.col(label) - F.col(prediction)
    agg = scored.groupBy(*keys).agg(
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        *keys,
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).otherwise(F.lit(0.0)).alias("r2"),
    )


def rescale_scores(scored: DataFrame, margin_models: Sequence[str] = ("linear_svm",), key: str = "model_name", score: str = "score") -> DataFrame:
    """score01 and predicted per row: margins min-max scaled (threshold 0), else probabilities (threshold 0.5)."""
    bounds = scored.where(F.col(key).isin(*margin_models)).groupBy(key).agg(F.min(score).alias("_mn"), F.max(score).alias("_mx"))
    joined = scored.join(F.broadcast(bounds), key, "left")
    is_margin = F.col(key).isin(*margin_models)
    return joined.select(
        "*",
        F.when(is_margin, (F.col(score) - F.col("_mn")) / (F.col("_mx") - F.col("_mn") + F.lit(1e-9)))
        .otherwise(F.col(score))
        .alias("score01"),
        F.when(is_margin, F.when(F.col(score) >= 0, 1).otherwise(0))
        .otherwise(F.when(F.col(score) >= 0.5, 1).otherwise(0))
        .alias("predicted"),
    ).drop("_mn", "_mx")


def best_by_f1(metrics: DataFrame, registry: DataFrame) -> DataFrame:
    """The model with the largest F1; ties go to the smaller registry order."""
    joined = metrics.join(registry.select("model_name", "registry_order"), "model_name", "left")
    return joined.orderBy(F.col("f1").desc(), F.col("registry_order").asc_nulls_last(), F.col("model_name")).limit(1).select(
        "model_name", "f1", "registry_order"
    )

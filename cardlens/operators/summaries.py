"""Summary tables: class distribution, hourly fraud, amount histogram, stage stack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.rowwise import half_away_round
from cardlens.operators.quantiles import interpolated_quantiles

# SQL of the two stored views over the feature layer.
CLASS_DISTRIBUTION_SQL = """
SELECT class,
       COUNT(*) AS row_count,
       CAST(ROUND(COUNT(*) / CAST((SELECT COUNT(*) FROM {features}) AS DOUBLE), 6) AS DOUBLE) AS class_share
FROM {features}
GROUP BY class
"""

HOURLY_FRAUD_SQL = """
SELECT hour_bucket,
       COUNT(*) AS transactions,
       CAST(SUM(class) AS BIGINT) AS fraud_transactions,
       CAST(ROUND(AVG(amount), 2) AS DOUBLE) AS avg_amount
FROM {features}
GROUP BY hour_bucket
ORDER BY hour_bucket
"""


def class_distribution(features: DataFrame) -> DataFrame:
    """Row count and share (6 decimals) per class value."""
    total = features.agg(F.count(F.lit(1)).alias("_total"))
    counts = features.groupBy("class").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.crossJoin(total).select(
        "class", "row_count", half_away_round(F.col("row_count") / F.col("_total").cast("double"), 6).alias("class_share")
    )


def hourly_fraud(features: DataFrame) -> DataFrame:
    """Transactions, fraud count (sum of class) and mean amount (2 decimals) per hour bucket."""
    return (
        features.groupBy("hour_bucket")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("class").cast("long").alias("fraud_transactions"),
            half_away_round(F.avg("amount"), 2).alias("avg_amount"),
        )
        .orderBy("hour_bucket")
    )


def stage_stack(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Raw and cleaned amounts in one table tagged by stage."""
    return raw.select(F.lit("raw").alias("stage"), "source_row_id", "amount").unionByName(
        cleaned.select(F.lit("cleaned").alias("stage"), "source_row_id", "amount")
    )


def amount_histogram(stack: DataFrame, bins: int = 80, cap_level: float = 0.995) -> DataFrame:
    """Per-stage capped amounts over ``bins`` shared equal-width bins.

    Each stage is capped at its own exact ``cap_level`` quantile; the bin
    range spans both stages' capped values; the maximum falls in the last bin.
    """
    caps = interpolated_quantiles(stack, ["stage"], "amount", [cap_level])
    cap_rows = [(g[0], v) for (g, _), (v, _) in caps.items()]
    spark = stack.sparkSession
    cap_df = spark.createDataFrame(cap_rows, "stage string, _cap double") if cap_rows else None
    if cap_df is None:
        return spark.createDataFrame([], "stage string, bin int, bin_start double, bin_end double, rows bigint")
    shown = (
        stack.where(F.col("amount").isNotNull())
        .join(F.broadcast(cap_df), "stage")
        .select("stage", F.least(F.col("amount"), F.col("_cap")).alias("_x"))
    )
    rng = shown.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("_x") - F.col("_lo")) / width).cast("int")
    binned = shown.crossJoin(F.broadcast(rng)).select(
        "stage",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).alias("bin"),
        "_lo",
        "_hi",
    )
    counted = binned.groupBy("stage", "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("rows"))
    single = F.col("_hi") == F.col("_lo")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return counted.select(
        "stage",
        "bin",
        F.when(single, F.col("_lo")).otherwise(F.col("_lo") + F.col("bin") * w).alias("bin_start"),
        F.when(single, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * w).alias("bin_end"),
        "rows",
    )

"""Splits and samples: chronological holdout, earliest rows, undersampling,
expanding folds, stratified cluster sample and bootstrap counts.

Random choices use a seeded hash of the row id, so they depend only on the
seed and the data, never on partitioning. Exact-size draws pick the rows
whose hash ranks below the k-th smallest hash, found with the distributed
order statistics of ``quantiles``; nothing is sorted in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.quantiles import order_statistics
from cardlens.operators.sequence import with_positions

TIME_ORDER = ["time_seconds", "source_row_id"]
_UNIT = float(2**53)


def seeded_uniform(seed: int, *cols: str):
    """A uniform number in [0, 1) from a seeded 64-bit hash of the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def in_time_order(features: DataFrame) -> DataFrame:
    """Rows with their ``position`` in time order, taken from the table where it is stored."""
    return features if "position" in features.columns else with_positions(features, TIME_ORDER, "position")


def holdout_start(rows: int, test_size: float = 0.2) -> int:
    """Rows before the holdout: max(1, min(floor(n * (1 - test_size)), n - 1))."""
    return max(1, min(int(math.floor(rows * (1.0 - test_size))), rows - 1))


def chronological_holdout(features: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Rows with position and split: those before ``holdout_start`` train, the rest test."""
    cut = holdout_start(features.count(), test_size)
    return in_time_order(features).withColumn("split", F.when(F.col("position") < cut, "train").otherwise("test"))


def earliest_rows(features: DataFrame, n: int | None = 40_000) -> DataFrame:
    """The first ``n`` rows in time order (all rows when ``n`` is None), with position."""
    positioned = in_time_order(features)
    return positioned if n is None else positioned.where(F.col("position") < n)


def draw_exactly(df: DataFrame, k: int, seed: int, id_col: str = "source_row_id") -> DataFrame:
    """Exactly ``k`` rows without replacement (all rows if fewer), by seeded hash rank."""
    u = df.withColumn("_u", seeded_uniform(seed, id_col))
    n = u.count()
    if k >= n:
        return u.drop("_u")
    if k <= 0:
        return u.limit(0).drop("_u")
    stats = order_statistics(u.withColumn("_g", F.lit(0)), ["_g"], "_u", {(0,): [k - 1]}, {(0,): n})
    cutoff = stats[((0,), k - 1)]
    below = u.where(F.col("_u") < cutoff)
    taken = below.count()
    ties = u.where(F.col("_u") == cutoff).orderBy(id_col).limit(k - taken)
    return below.unionByName(ties).drop("_u")


def majority_undersample(train: DataFrame, cap: int | None = 12_000, seed: int = 42) -> DataFrame:
    """All class-1 rows plus exactly ``cap`` seeded class-0 rows; unchanged when class 0 fits the cap."""
    if cap is None:
        return train
    negatives = train.where(F.col("class") == 0)
    n_neg = negatives.count()
    if n_neg <= cap:
        return train
    return train.where(F.col("class") == 1).unionByName(draw_exactly(negatives, cap, seed))


def expanding_folds(rows: DataFrame, k: int = 3) -> DataFrame:
    """fold, source_row_id, role over positions in time order: fold i trains on [0, i*f), validates on [i*f, (i+1)*f)."""
    if k < 2:
        raise ValueError("expanding folds need k >= 2")
    n = rows.count()
    f = n // (k + 1)
    positioned = with_positions(rows, TIME_ORDER, "_pos")
    if f == 0:
        return positioned.limit(0).select(F.lit(0).alias("fold"), "source_row_id", F.lit("").alias("role"))
    folds = positioned.where(F.col("_pos") < (k + 1) * f).withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    used = folds.where(F.col("_pos") < (F.col("fold") + 1) * f)
    return used.select(
        F.col("fold").cast("int").alias("fold"),
        "source_row_id",
        F.when(F.col("_pos") < F.col("fold") * f, "train").otherwise("validate").alias("role"),
        "_pos",
    )


def stratified_cluster_sample(features: DataFrame, size: int | None = 300, seed: int = 42) -> DataFrame:
    """Up to a third class-1 rows, class-0 rows for the rest, then the earliest ``size`` by time."""
    pos_rows = features.where(F.col("class") == 1)
    neg_rows = features.where(F.col("class") == 0)
    n_pos, n_neg = pos_rows.count(), neg_rows.count()
    if size is None:
        q, g = n_pos, n_neg
    else:
        q = min(n_pos, max(size // 3, 1))
        g = max(size - q, 1)
    drawn = draw_exactly(pos_rows, q, seed).unionByName(draw_exactly(neg_rows, min(g, n_neg), seed))
    positioned = with_positions(drawn, TIME_ORDER, "position")
    kept = positioned if size is None else positioned.where(F.col("position") < size)
    return kept.withColumn("position", F.col("position").cast("int"))


def bootstrap_counts(rows: DataFrame, seed: int, id_col: str = "source_row_id") -> DataFrame:
    """n seeded draws with replacement: source_row_id and copies (>= 1) per drawn row.

    Draw j picks position hash(seed, j) mod n; the draws are a distributed
    range, counted per position and joined back to the rows by position.
    """
    spark = rows.sparkSession
    n = rows.count()
    if n == 0:
        return rows.select(id_col, F.lit(0).cast("long").alias("copies")).limit(0)
    positioned = with_positions(rows.select(id_col), [F.col(id_col).asc()], "_pos")
    draws = spark.range(n).select(F.pmod(F.xxhash64(F.lit(int(seed)), F.col("id")), F.lit(n)).alias("_pos"))
    counts = draws.groupBy("_pos").agg(F.count(F.lit(1)).alias("copies"))
    return positioned.join(counts, "_pos").select(id_col, "copies")

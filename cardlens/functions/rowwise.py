"""Row-wise feature expressions: hours, component summaries, scores."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of_day(time_seconds: Column) -> Column:
    """Fractional hour since the data's origin, in [0, 24)."""
    return F.pmod(time_seconds / F.lit(3600.0), F.lit(24.0))


def hour_bucket(hour: Column) -> Column:
    return F.floor(hour).cast("int")


def hour_sin(hour: Column) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * hour / F.lit(24.0))


def hour_cos(hour: Column) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * hour / F.lit(24.0))


def _sum(cols: Sequence[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def v_magnitude(components: Sequence[str]) -> Column:
    """Euclidean norm over the non-NULL components (0 when all are NULL)."""
    return F.sqrt(_sum([F.coalesce(F.col(c) * F.col(c), F.lit(0.0)) for c in components]))


def pca_abs_mean(components: Sequence[str]) -> Column:
    """Mean absolute value of the non-NULL components (NULL when none)."""
    total = _sum([F.coalesce(F.abs(F.col(c)), F.lit(0.0)) for c in components])
    present = _sum([F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in components])
    return F.when(present > 0, total / present)


def pca_positive_share(components: Sequence[str]) -> Column:
    """Share of components strictly above 0, always over all components."""
    positives = _sum([F.when(F.col(c) > 0, 1).otherwise(0) for c in components])
    return positives / F.lit(float(len(components)))


def sigmoid(z: Column) -> Column:
    """Logistic function with its input clipped to +-500."""
    clipped = F.greatest(F.least(z, F.lit(500.0)), F.lit(-500.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-clipped))


def threshold_prediction(score: Column, threshold: float = 0.5) -> Column:
    """Positive when the score reaches the threshold; a tie predicts 1."""
    return F.when(score >= F.lit(threshold), 1).otherwise(0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def half_away_round(c: Column, digits: int) -> Column:
    """Round halves away from zero (Spark's ``round`` semantics), as double."""
    return F.round(c, digits).cast("double")

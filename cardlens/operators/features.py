"""Feature layer: amount, hour, rolling, sequence and component features.

Table statistics (mean, population deviation, exact 0.995 quantile) are a
handful of scalars computed once and attached as literals; the hour-bucket
means are a 24-row table and are broadcast. The rolling and lag features
need one global time order: rows get positions (see ``sequence``) and bounded
look-back windows run per block of positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import rowwise as R
from cardlens.operators.quantiles import column_quantiles
from cardlens.operators.sequence import BLOCK, COPY, DEFAULT_BLOCK, block_frame, with_positions
from cardlens.schema import COMPONENTS, FEATURE_LAYER

ROLLING_WINDOW = 50
ROLLING_MIN = 5
FEATURE_ORDER = ["time_seconds", "source_row_id"]


@dataclass(frozen=True)
class AmountStats:
    """Table-wide amount statistics."""

    mean: float | None
    std_pop: float | None
    median: float | None
    q995: float | None
    count: int


def amount_statistics(cleaned: DataFrame, amount: str = "amount") -> AmountStats:
    row = cleaned.agg(
        F.avg(amount).alias("mean"), F.stddev_pop(amount).alias("std"), F.count(F.lit(1)).alias("n")
    ).first()
    q = column_quantiles(cleaned, [amount], [0.5, 0.995])
    return AmountStats(row["mean"], row["std"], q[(amount, 0.5)], q[(amount, 0.995)], row["n"])


def amount_features(df: DataFrame, stats: AmountStats) -> DataFrame:
    """log_amount, amount_zscore (zero deviation -> 1) and amount_clipped at q995."""
    std = stats.std_pop if stats.std_pop not in (None, 0.0) else 1.0
    mean = stats.mean if stats.mean is not None else 0.0
    clipped = F.col("amount") if stats.q995 is None else F.least(F.col("amount"), F.lit(float(stats.q995)))
    return df.withColumns(
        {
            "log_amount": F.log1p("amount"),
            "amount_zscore": (F.col("amount") - F.lit(float(mean))) / F.lit(float(std)),
            "amount_clipped": F.when(F.col("amount").isNull(), None).otherwise(clipped),
        }
    )


def hour_features(df: DataFrame) -> DataFrame:
    hour = R.hour_of_day(F.col("time_seconds"))
    return (
        df.withColumn("hour_of_day", hour)
        .withColumn("hour_bucket", R.hour_bucket(F.col("hour_of_day")))
        .withColumn("hour_sin", R.hour_sin(F.col("hour_of_day")))
        .withColumn("hour_cos", R.hour_cos(F.col("hour_of_day")))
    )


def hour_mean_ratio(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """amount / (mean amount of its hour bucket over all days + 1e-6).

    Needs ``hour_bucket``; the bucket means form a table of at most 24 rows.
    ``source`` holds the same rows where reading ``df`` twice would cost more.
    """
    means = (df if source is None else source).groupBy("hour_bucket").agg(F.avg("amount").alias("_bucket_mean"))
    return (
        df.join(F.broadcast(means), "hour_bucket", "left")
        .withColumn("amount_hour_mean_ratio", F.col("amount") / (F.col("_bucket_mean") + F.lit(1e-6)))
        .drop("_bucket_mean")
    )


def component_summary(df: DataFrame, components: list[str] | None = None) -> DataFrame:
    comps = components or COMPONENTS
    return df.withColumns(
        {
            "v_magnitude": R.v_magnitude(comps),
            "pca_abs_mean": R.pca_abs_mean(comps),
            "pca_positive_share": R.pca_positive_share(comps),
        }
    )


def sequence_features(
    df: DataFrame,
    order=None,
    block_size: int = DEFAULT_BLOCK,
    window: int = ROLLING_WINDOW,
    min_rows: int = ROLLING_MIN,
    place: Column | None = None,
) -> DataFrame:
    """Rolling mean/std of amount over the last ``window`` rows and deltas to the previous row.

    One global order (time, then id). The first ``min_rows - 1`` rows take
    the mean of the row at position ``min_rows - 1``; their deviation is 0.
    ``place`` gives the rows' positions in that order where they are known.
    """
    positioned = with_positions(df, order or FEATURE_ORDER, "_pos") if place is None else df.withColumn("_pos", place.cast("long"))
    blocks = block_frame(positioned, "_pos", window - 1, block_size)
    frame = Window.partitionBy(BLOCK).orderBy("_pos").rowsBetween(-(window - 1), 0)
    prev = Window.partitionBy(BLOCK).orderBy("_pos")
    whole_block = Window.partitionBy(BLOCK)
    head = F.col("_pos") < min_rows
    computed = blocks.select(
        "*",
        F.count(F.lit(1)).over(frame).alias("_cnt"),
        F.avg("amount").over(frame).alias("_mean"),
        F.stddev_pop("amount").over(frame).alias("_std"),
        F.lag("amount").over(prev).alias("_prev_amount"),
        F.lag("time_seconds").over(prev).alias("_prev_time"),
        # The first rows take the mean of the first full frame; they all sit in block 0.
        F.avg(F.when(head, F.col("amount"))).over(whole_block).alias("_head_mean"),
        F.count(F.when(head, F.lit(1))).over(whole_block).alias("_head_cnt"),
    ).where(~F.col(COPY))
    backfill = F.when(F.col("_head_cnt") >= min_rows, F.col("_head_mean"))
    out = (
        computed.withColumn("_backfill", backfill)
        .withColumn(
            "amount_rolling_mean_50",
            F.when(F.col("_cnt") >= min_rows, F.col("_mean")).otherwise(F.col("_backfill")),
        )
        .withColumn("amount_rolling_std_50", F.when(F.col("_cnt") >= min_rows, F.col("_std")).otherwise(F.lit(0.0)))
        .withColumn("amount_velocity", F.coalesce(F.col("amount") - F.col("_prev_amount"), F.lit(0.0)))
        .withColumn(
            "time_delta",
            F.coalesce(F.greatest(F.col("time_seconds") - F.col("_prev_time"), F.lit(0.0)), F.lit(0.0)),
        )
    )
    return out.drop("_cnt", "_mean", "_std", "_prev_amount", "_prev_time", "_backfill", "_head_mean", "_head_cnt", BLOCK, COPY).withColumnRenamed("_pos", "position")


def engineer_features(
    cleaned: DataFrame, stats: AmountStats | None = None, block_size: int = DEFAULT_BLOCK, place: Column | None = None
) -> DataFrame:
    """Feature layer (47 columns) and each row's ``position`` in time order; statistics span the whole table."""
    stats = stats or amount_statistics(cleaned)
    base = cleaned.select("source_row_id", "time_seconds", "amount", "class", *COMPONENTS)
    # Blocks are shuffled before the other features are added, so that these need not be moved.
    placed = sequence_features(base, block_size=block_size, place=place)
    feats = component_summary(hour_features(amount_features(placed, stats)))
    feats = hour_mean_ratio(feats, hour_features(base))
    return feats.select(*FEATURE_LAYER, "position")


def card_sequence_features(
    cleaned: DataFrame, block_size: int = DEFAULT_BLOCK, window: int = ROLLING_WINDOW
) -> DataFrame:
    """Per-card index, amount change, time gap and rolling mean over the card's last rows.

    Rows are placed in one (card, time, id) order, so a card with a large
    share of rows spans many blocks instead of one task. A card's index is
    its position minus the card's first position.
    """
    rows = cleaned.where(F.col("card_id").isNotNull()).select("source_row_id", "card_id", "time_seconds", "amount")
    order = [F.col("card_id").asc(), F.col("time_seconds").asc(), F.col("source_row_id").asc()]
    positioned = with_positions(rows, order, "_pos")
    starts = positioned.groupBy("card_id").agg(F.min("_pos").alias("_start"))
    blocks = block_frame(positioned, "_pos", window - 1, block_size)
    frame = Window.partitionBy(BLOCK, "card_id").orderBy("_pos").rowsBetween(-(window - 1), 0)
    prev = Window.partitionBy(BLOCK, "card_id").orderBy("_pos")
    computed = blocks.select(
        "*",
        F.avg("amount").over(frame).alias("card_rolling_mean_50"),
        F.lag("amount").over(prev).alias("_prev_amount"),
        F.lag("time_seconds").over(prev).alias("_prev_time"),
    ).where(~F.col(COPY))
    return computed.join(starts, "card_id").select(
        "source_row_id",
        "card_id",
        (F.col("_pos") - F.col("_start")).alias("card_txn_index"),
        F.coalesce(F.col("amount") - F.col("_prev_amount"), F.lit(0.0)).alias("card_velocity"),
        F.coalesce(F.greatest(F.col("time_seconds") - F.col("_prev_time"), F.lit(0.0)), F.lit(0.0)).alias(
            "card_time_delta"
        ),
        "card_rolling_mean_50",
    )

"""Operators over one global order: positions, running sums and block windows.

Spark runs an unpartitioned window in a single task, which does not scale.
These operators keep the work spread out:

* ``with_positions`` range-partitions on the order key (Spark samples the key,
  so a value shared by many rows is split by the tie-breaking columns), tags
  rows with their partition and index, writes them once to the checkpoint
  folder, counts the rows of each partition, turns the counts into offsets on
  that tiny table and broadcasts them back:
  ``position = offset + index in partition``.
* ``block_frame`` cuts the positions into blocks of ``block_size`` rows and
  copies the last ``lookback`` rows of each block into the next one, so a
  bounded look-back window can run per block and the copies are dropped after.
* ``running_sums`` gives prefix sums in a global order the same way as
  positions, with a per-partition window for the local part.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import checkpoint_dir

DEFAULT_BLOCK = 16_384  # small enough that a day's rows keep many tasks busy, in the window and when its result is read

_PID = "_seq_pid"
_RID = "_seq_rid"
_OFF = "_seq_off"
BLOCK = "_seq_block"
COPY = "_seq_copy"


def _as_order(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def _by_range(df: DataFrame, keys: Sequence[Column], folder: str | None) -> DataFrame:
    """Range partitions on ``keys``, as many as the data needs if they are written to a ``folder``.

    Without one, their number is fixed so that adaptive execution cannot
    coalesce two reads differently.
    """
    if folder is not None:
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_positions(df: DataFrame, order: Sequence[Column | str], position: str = "position") -> DataFrame:
    """Zero-based dense position of every row in the total order ``order``.

    The order must be unique, or rows tied on it must be identical, for the
    result not to depend on how the input is split.

    The partition counts and the rows must see the same range partitioning.
    With a cluster checkpoint folder the tagged rows are written there once
    and both read the written copy; the counts then only scan the partition
    id column.
    """
    spark = df.sparkSession
    keys = _as_order(order)
    folder = checkpoint_dir(spark)
    ranged = (
        _by_range(df, keys, folder)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_RID, F.monotonically_increasing_id())
    )
    if folder is not None:
        target = f"{folder.rstrip('/')}/cardlens-positions-{uuid.uuid4().hex}"
        ranged.write.parquet(target)
        ranged = spark.read.parquet(target)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
    )
    local_index = F.col(_RID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(position, (F.col(_OFF) + local_index).cast("long"))
        .drop(_PID, _RID, _OFF)
    )


def block_frame(df: DataFrame, position: str, lookback: int, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Tag rows with a block id and append copies of each block's tail to the next block.

    Windows that look back at most ``lookback`` rows give exact results when
    partitioned by ``BLOCK`` and ordered by ``position``, once rows with
    ``COPY`` true are dropped.
    """
    if block_size <= lookback:
        raise ValueError("block_size must exceed the look-back")
    pos = F.col(position)
    block = F.floor(pos / F.lit(block_size)).cast("long")
    own = df.withColumn(BLOCK, block).withColumn(COPY, F.lit(False))
    tail = (
        df.where(F.pmod(pos, F.lit(block_size)) >= F.lit(block_size - lookback))
        .withColumn(BLOCK, block + 1)
        .withColumn(COPY, F.lit(True))
    )
    return own.unionByName(tail)


def running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Sequence[str],
    group: Sequence[str] = (),
    suffix: str = "_cum",
    inclusive: bool = True,
) -> DataFrame:
    """Prefix sums of ``values`` within ``group`` in the order ``order``.

    Inclusive sums count the row itself; exclusive ones only earlier rows.
    Groups may be arbitrarily large: range partitions split them, and the
    totals of earlier partitions are added from a small offset table.
    """
    spark = df.sparkSession
    keys = [F.col(g).asc() for g in group] + _as_order(order)
    folder = checkpoint_dir(spark)
    ranged = _by_range(df, keys, folder).withColumn(_PID, F.spark_partition_id())
    if folder is not None:
        # Totals and rows must see the same partitioning: both read one written copy.
        target = f"{folder.rstrip('/')}/cardlens-sums-{uuid.uuid4().hex}"
        ranged.write.parquet(target)
        ranged = spark.read.parquet(target)
    part_totals = ranged.groupBy(_PID, *group).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        _PID, *group, *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    frame_end = 0 if inclusive else -1
    local = Window.partitionBy(_PID, *group).orderBy(*_as_order(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    out = ranged.join(F.broadcast(offsets), [_PID, *group])
    for v in values:
        out = out.withColumn(v + suffix, F.coalesce(F.sum(v).over(local), F.lit(0)) + F.col(f"_o_{v}"))
    return out.drop(_PID, *[f"_o_{v}" for v in values])

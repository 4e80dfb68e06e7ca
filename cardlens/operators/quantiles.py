"""Exact and approximate quantiles that stay distributed at any size.

Spark's exact ``percentile`` keeps every value of a group in one buffer. Here
each requested order statistic is first bracketed with ``percentile_approx``
on the values inside the current bracket, and the bracket is checked with
exact counts; once a bracket holds at most ``exact_limit`` values those are
sorted in one task and the statistic is read off. A bracket whose values are
all equal is resolved at once, so a value shared by a large share of rows
costs nothing extra. Only bracket bounds and the picked values reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GRID = 1000
_MARGIN = 0.002  # share of the values on each side of a quantile that its first bounds take in


@dataclass
class _Bracket:
    group: tuple
    lo: float | None  # None is unbounded
    hi: float | None
    below: int  # values strictly below lo
    size: int  # values in [lo, hi]
    ranks: list[int] = field(default_factory=list)
    parent: "_Bracket | None" = None


def _in_bracket(value, lo, hi):
    cond = F.lit(True)
    cond = cond & (lo.isNull() | (value >= lo))
    cond = cond & (hi.isNull() | (value <= hi))
    return cond


def _bracket_table(spark, brackets, group_fields):
    schema = T.StructType(
        [T.StructField(f"_g{i}", f.dataType) for i, f in enumerate(group_fields)]
        + [
            T.StructField("_bid", T.IntegerType()),
            T.StructField("_lo", T.DoubleType()),
            T.StructField("_hi", T.DoubleType()),
        ]
    )
    rows = [(*b.group, i, b.lo, b.hi) for i, b in brackets]
    return spark.createDataFrame(rows, schema)


def _joined(long_df, table, group_cols, value_col):
    cond = [F.col(g) == F.col(f"_g{i}") for i, g in enumerate(group_cols)] if group_cols else None
    joined = long_df.join(F.broadcast(table), cond, "inner") if cond else long_df.crossJoin(F.broadcast(table))
    return joined


def order_statistics(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    requests: dict[tuple, list[int]],
    counts: dict[tuple, int],
    *,
    exact_limit: int = 200_000,
    accuracy: int = 10_000,
    max_rounds: int = 8,
) -> dict[tuple[tuple, int], float]:
    """Values of rank ``k`` (0-based, ascending, NULLs excluded) per group."""
    spark = long_df.sparkSession
    group_cols = list(group_cols)
    group_fields = [long_df.schema[g] for g in group_cols]
    values = long_df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    values = values.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    open_brackets = [
        _Bracket(g, None, None, 0, counts[g], sorted(set(ks))) for g, ks in requests.items() if ks and counts.get(g, 0) > 0
    ]
    result: dict[tuple[tuple, int], float] = {}
    for round_no in range(max_rounds + 1):
        if not open_brackets:
            break
        small = [b for b in open_brackets if b.size <= exact_limit or round_no == max_rounds]
        large = [b for b in open_brackets if b not in small]
        if small:
            result.update(_resolve_exact(spark, values, small, group_cols, group_fields))
        open_brackets = _refine(spark, values, large, group_cols, group_fields, accuracy, result) if large else []
    return result


def _resolve_exact(spark, values, brackets, group_cols, group_fields):
    indexed = list(enumerate(brackets))
    table = _bracket_table(spark, indexed, group_fields)
    joined = _joined(values, table, group_cols, "_v").where(_in_bracket(F.col("_v"), F.col("_lo"), F.col("_hi")))
    sorted_lists = joined.groupBy("_bid").agg(F.array_sort(F.collect_list("_v")).alias("_vals"))
    wanted = spark.createDataFrame(
        [(i, k - b.below + 1, k) for i, b in indexed for k in b.ranks],
        "_bid int, _idx int, _k int",
    )
    picked = sorted_lists.join(F.broadcast(wanted), "_bid").select(
        "_bid", "_k", F.element_at("_vals", F.col("_idx")).alias("_value")
    )
    out = {}
    for row in picked.collect():
        out[(brackets[row["_bid"]].group, row["_k"])] = row["_value"]
    return out


def _refine(spark, values, brackets, group_cols, group_fields, accuracy, result):
    indexed = list(enumerate(brackets))
    table = _bracket_table(spark, indexed, group_fields)
    grid = [j / _GRID for j in range(_GRID + 1)]
    joined = _joined(values, table, group_cols, "_v").where(_in_bracket(F.col("_v"), F.col("_lo"), F.col("_hi")))
    approx = {
        r["_bid"]: (r["_q"], r["_mn"], r["_mx"])
        for r in joined.groupBy("_bid")
        .agg(
            F.percentile_approx("_v", grid, accuracy).alias("_q"),
            F.min("_v").alias("_mn"),
            F.max("_v").alias("_mx"),
        )
        .collect()
    }
    candidates: dict[tuple, _Bracket] = {}
    for i, b in indexed:
        q, mn, mx = approx[i]
        if mn == mx:
            for k in b.ranks:
                result[(b.group, k)] = mn
            continue
        for k in b.ranks:
            rel = (k - b.below) / max(b.size - 1, 1)
            j = int(math.floor(rel * _GRID))
            lo = q[max(j - 3, 0)]
            hi = q[min(j + 4, _GRID)]
            key = (b.group, lo, hi)
            cand = candidates.setdefault(key, _Bracket(b.group, lo, hi, 0, 0, []))
            cand.ranks.append(k)
            cand.parent = b
    if not candidates:
        return []
    cands = list(candidates.values())
    indexed = list(enumerate(cands))
    table = _bracket_table(spark, indexed, group_fields)
    joined = _joined(values, table, group_cols, "_v")
    counted = {
        r["_bid"]: (r["_below"], r["_inside"])
        for r in joined.groupBy("_bid")
        .agg(
            F.sum(F.when(F.col("_v") < F.col("_lo"), 1).otherwise(0)).alias("_below"),
            F.sum(F.when(_in_bracket(F.col("_v"), F.col("_lo"), F.col("_hi")), 1).otherwise(0)).alias("_inside"),
        )
        .collect()
    }
    next_open: list[_Bracket] = []
    for i, c in indexed:
        below, inside = counted.get(i, (0, 0))
        ok = [k for k in c.ranks if below <= k < below + inside]
        bad = [k for k in c.ranks if k not in ok]
        if ok:
            next_open.append(_Bracket(c.group, c.lo, c.hi, below, inside, ok))
        if bad:
            parent = c.parent
            # The approximate bounds missed: keep the parent bracket for these ranks.
            next_open.append(_Bracket(parent.group, parent.lo, parent.hi, parent.below, parent.size, bad))
    return next_open


def lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation between neighbouring order statistics, exact at both ends."""
    return b - (b - a) * (1.0 - t) if t >= 0.5 else a + (b - a) * t


def _ranks(p: float, n: int) -> list[int]:
    """The one or two ranks among ``n`` values that the quantile at level ``p`` lies at or between."""
    pos = p * (n - 1)
    lo = math.floor(pos)
    return [lo, min(lo + 1, n - 1)] if pos > lo else [lo]


def _at_level(p: float, n: int, values: Sequence[float]) -> float:
    """The quantile from the values at its ranks."""
    if len(values) == 1:
        return values[0]
    a, b = values
    return (a + b) / 2.0 if p == 0.5 else lerp(a, b, p * (n - 1) - math.floor(p * (n - 1)))


def interpolated_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Sequence[float],
    **kwargs,
) -> dict[tuple[tuple, float], tuple[float | None, int]]:
    """Linearly interpolated quantiles at ``levels`` per group, with counts.

    The quantile at level p sits at position p*(n-1) among the sorted
    non-NULL values; level 0.5 is the plain median (mean of the two middle
    values for an even count). Groups without values give NULL.
    """
    group_cols = list(group_cols)
    vals = long_df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    count_rows = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).collect()
    counts = {tuple(r[g] for g in group_cols): r["_n"] for r in count_rows}
    requests = {g: [k for p in levels for k in _ranks(p, n)] for g, n in counts.items()}
    stats = order_statistics(long_df, group_cols, value_col, requests, counts, **kwargs)
    out: dict[tuple[tuple, float], tuple[float | None, int]] = {}
    for g, n in counts.items():
        for p in levels:
            out[(g, p)] = (_at_level(p, n, [stats[(g, k)] for k in _ranks(p, n)]), n)
    return out


def column_quantiles(df: DataFrame, columns: Sequence[str], levels: Sequence[float], **kwargs) -> dict[tuple[str, float], float | None]:
    """Exact interpolated quantiles of several columns of one DataFrame.

    Columns with no values give NULL. Two passes over the columns side by
    side serve nearly all; the others are refined value by value.
    """
    out = _near_quantiles(df, columns, levels)
    rest = [c for c in columns if any((c, p) not in out for p in levels)]
    if rest:
        out |= {(c, p): None for c in rest for p in levels}
        for (g, p), (value, _) in interpolated_quantiles(unpivot(df, rest), ["column_name"], "value", levels, **kwargs).items():
            out[(g[0], p)] = value
    return out


def _near_quantiles(df: DataFrame, columns: Sequence[str], levels: Sequence[float]) -> dict[tuple[str, float], float | None]:
    """The quantiles whose approximate bounds hold them.

    One pass finds the bounds. Another counts the values below them and each
    distinct value between them, which a running sum then turns into ranks.
    """
    value = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    around = [q for p in levels for q in (max(p - _MARGIN, 0.0), min(p + _MARGIN, 1.0))]
    first = df.agg(*[f for v in value.values() for f in (F.count(v), F.percentile_approx(v, around, int(2 / _MARGIN)))]).first()
    size = dict(zip(columns, first[::2]))
    out: dict[tuple[str, float], float | None] = {(c, p): None for c in columns for p in levels if not size[c]}
    bounds = {(c, p): found[2 * i : 2 * i + 2] for c, found in zip(columns, first[1::2]) if size[c] for i, p in enumerate(levels)}
    if not bounds:
        return out
    ranges = [(columns.index(c), lo, hi) for (c, _), (lo, hi) in bounds.items()]

    def counted(batches):
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            at, values, counts = [], [], []
            for i, (column, lo, hi) in enumerate(ranges):
                v = x[:, column]
                near, n = np.unique(v[(v >= lo) & (v <= hi)], return_counts=True)
                # Minus infinity stands for all values below the bounds.
                values += [[-np.inf], near]
                counts += [[np.count_nonzero(v < lo)], n]
                at.append(np.full(len(near) + 1, i))
            yield pd.DataFrame({"at": np.concatenate(at), "value": np.concatenate(values), "n": np.concatenate(counts).astype(np.int64)})

    near = df.select(*[v.alias(c) for c, v in value.items()]).mapInPandas(counted, "at int, value double, n long")
    near = near.groupBy("at", "value").agg(F.sum("n").alias("n")).withColumn("reached", F.sum("n").over(Window.partitionBy("at").orderBy("value")))
    ranks = df.sparkSession.createDataFrame([(i, k) for i, (c, p) in enumerate(bounds) for k in _ranks(p, size[c])], "at int, rank long")
    found = near.join(F.broadcast(ranks), "at").where((F.col("rank") < F.col("reached")) & (F.col("rank") >= F.col("reached") - F.col("n")))
    picked = {(r["at"], r["rank"]): r["value"] for r in found.select("at", "rank", "value").collect()}
    for i, ((c, p), (lo, hi)) in enumerate(bounds.items()):
        values = [picked.get((i, k)) for k in _ranks(p, size[c])]
        if all(v is not None and lo <= v <= hi for v in values):
            out[(c, p)] = _at_level(p, size[c], values)
    return out


def unpivot(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long format (name, value) of several numeric columns, as doubles."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot([], list(columns), name, value)


def approximate_quantiles(df: DataFrame, requests: dict[str, Sequence[float]], relative_error: float = 1e-4) -> DataFrame:
    """One-pass approximate quantiles: rank within ``relative_error * n`` of the target.

    Returns one row per column and level: column_name, level, value, n.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    aggs = []
    for c, levels in requests.items():
        clean = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        aggs.append(F.percentile_approx(clean, list(levels), accuracy).alias(f"q_{c}"))
        aggs.append(F.count(clean).alias(f"n_{c}"))
    wide = df.agg(*aggs)
    parts = []
    for c, levels in requests.items():
        for i, p in enumerate(levels):
            parts.append(
                wide.select(
                    F.lit(c).alias("column_name"),
                    F.lit(float(p)).alias("level"),
                    F.col(f"q_{c}")[i].alias("value"),
                    F.col(f"n_{c}").alias("n"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

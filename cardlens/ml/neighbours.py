"""Exact k-nearest-neighbour search and group-to-group average distances.

Training and query rows are dealt into blocks of at most about ``train_block``
and ``query_block`` rows, so no group grows with the table; every pair of
blocks meets in one ``cogroup`` task, which keeps each query's k best. Rows are
copied once per block of the other side, so blocks are as large as a task can
hold, unless that leaves too few tasks. A final window per query merges the k
best of each train block, so no pair table is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_AT_A_TIME = 64
LOOKED_AT_FIRST = 8192  # training rows that bound how far the k nearest can be
LEAST_PAIRS = 500_000_000  # that are worth a task of their own


def block_counts(queries: int, train: int, query_block: int, train_block: int, tasks: int) -> tuple[int, int]:
    """Blocks of queries and of training rows: few, but enough to keep ``tasks`` busy if there is work for them."""
    t_blocks = max(1, -(-train // train_block))
    busy = min(tasks, -(-queries * train // LEAST_PAIRS))
    return max(1, -(-queries // query_block), -(-busy // t_blocks)), t_blocks


def share_lost(ranked: np.ndarray) -> float:
    """How far rounding moves a sum of products, as a share of the squared norms of both rows."""
    return 4.0 * (len(ranked) + 4) * float(np.finfo(ranked.dtype).eps)


def ranking_matrix(train: np.ndarray, largest: float) -> tuple[np.ndarray, np.ndarray]:
    """What a query, with a 1 behind its features, is multiplied by to rank the training rows.

    The products are squared distances, less the query's squared norm and less
    what rounding may add. The second array holds each row's gap to the most
    that its product can be. Single precision ranks twice as many rows a
    second; only norms beyond its range (``largest`` is the queries') take double.
    """
    norms = np.einsum("td,td->t", train, train)
    kind = np.float32 if max(norms.max(initial=0.0), largest) < 1e30 and not np.isnan(norms).any() else np.float64
    ranked = np.empty((train.shape[1] + 1, len(train)), dtype=kind)
    ranked[:-1] = -2.0 * train.T
    lost = share_lost(ranked)
    ranked[-1] = norms * (1.0 - lost)
    return ranked, (2.0 * lost * norms).astype(kind)


def knn_neighbours(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    k: int = 7,
    id_col: str = "source_row_id",
    train_block: int = 150_000,
    query_block: int = 150_000,
) -> DataFrame:
    """query_id, neighbour_id, distance, rank (1..k); ties go to the smaller training id.

    Where the queries have a column ``before``, each looks only among training
    rows whose ``place`` is below it.
    """
    features = list(features)
    limited = "before" in queries.columns

    def columns(df: DataFrame, limit: str) -> list:
        # Fresh column ids on both sides: queries and training rows may share lineage.
        bound = F.col(limit).cast("long") if limited else F.lit(0).cast("long")
        return [F.col(id_col).alias("_id"), bound.alias("_limit"), *[F.col(f).cast("double").alias(f) for f in features]]

    tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
    q_blocks, t_blocks = block_counts(queries.count(), train.count(), query_block, train_block, tasks)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    q = dealt(queries.select(*columns(queries, "before")), "_qb", q_blocks, "_tb", t_blocks)
    t = dealt(train.select(*columns(train, "place")), "_tb", t_blocks, "_qb", q_blocks)

    def nearest(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        t = t.sort_values("_limit")
        tx, tid, place = t[features].to_numpy(), t["_id"].to_numpy(), t["_limit"].to_numpy()
        qx, qid, before = q[features].to_numpy(), q["_id"].to_numpy(), q["_limit"].to_numpy()
        ranked, slack = ranking_matrix(tx, float(np.einsum("qd,qd->q", qx, qx).max(initial=0.0)))
        found = []
        for limit in np.unique(before):
            # Rows in order of their place: all that these queries may see come first.
            seen = int(np.searchsorted(place, limit)) if limited else len(tid)
            own = np.flatnonzero(before == limit)
            for s in range(0, len(own) if seen else 0, QUERIES_AT_A_TIME):
                some = own[s : s + QUERIES_AT_A_TIME]
                part = qx[some]
                # The matrix product ranks all rows, but for the query's own norm; those that may be among the k nearest are measured exactly.
                rough = np.column_stack([part, np.ones(len(part))]).astype(ranked.dtype) @ ranked[:, :seen]
                reach = np.full((len(part), 1), np.inf, dtype=ranked.dtype)
                if k < seen:
                    step = max(1, seen // max(LOOKED_AT_FIRST, k))
                    first = rough[:, ::step] + slack[:seen:step]
                    own_slack = 4.0 * share_lost(ranked) * (1.0 + np.einsum("qd,qd->q", part, part)[:, None])
                    reach = (np.partition(first, k - 1, axis=1)[:, k - 1 : k] + own_slack).astype(ranked.dtype)
                row, col = np.divmod(np.flatnonzero((rough <= reach).ravel()), seen)
                gap = part[row] - tx[col]
                distance = np.sqrt(np.einsum("pd,pd->p", gap, gap))
                order = np.lexsort((tid[col], distance, row))
                row, col, distance = row[order], col[order], distance[order]
                kept = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append(pd.DataFrame({"query_id": qid[some[row[kept]]], "neighbour_id": tid[col[kept]], "distance": distance[kept]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []})

    partial = q.groupBy("_qb", "_tb").cogroup(t.groupBy("_qb", "_tb")).applyInPandas(nearest, "query_id long, neighbour_id long, distance double")
    w = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return partial.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def average_linkage(points: DataFrame, group: str, features: Sequence[str], chunk: int = 2048) -> DataFrame:
    """Mean Euclidean distance over all cross pairs of every two groups a < b.

    Each pair of groups meets in one cogroup task that streams distances in
    chunks; only (pairs, sum of distances) leave the task.
    """
    features = list(features)
    groups = [r[0] for r in points.select(group).distinct().orderBy(group).collect()]
    spark = points.sparkSession
    pairs = spark.createDataFrame([(a, b) for i, a in enumerate(groups) for b in groups[i + 1 :]], f"group_a {points.schema[group].dataType.simpleString()}, group_b {points.schema[group].dataType.simpleString()}")
    left = points.join(F.broadcast(pairs), F.col(group) == F.col("group_a")).select("group_a", "group_b", *features)
    fresh = points.select(*[F.col(c).alias(c) for c in points.columns])
    fresh_pairs = pairs.select(F.col("group_a").alias("group_a"), F.col("group_b").alias("group_b"))
    right = fresh.join(F.broadcast(fresh_pairs), F.col(group) == F.col("group_b")).select("group_a", "group_b", *features)

    def mean_distance(key, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        ax, bx = a[features].to_numpy(dtype=float), b[features].to_numpy(dtype=float)
        total = 0.0
        for s in range(0, len(ax), chunk):
            diff = ax[s : s + chunk, None, :] - bx[None, :, :]
            total += float(np.sqrt(np.einsum("abd,abd->ab", diff, diff)).sum())
        n = len(ax) * len(bx)
        return pd.DataFrame({"group_a": [key[0]], "group_b": [key[1]], "pairs": [n], "mean_distance": [total / n if n else None]})

    schema = f"group_a {points.schema[group].dataType.simpleString()}, group_b {points.schema[group].dataType.simpleString()}, pairs long, mean_distance double"
    return left.groupBy("group_a", "group_b").cogroup(right.groupBy("group_a", "group_b")).applyInPandas(mean_distance, schema)


def nearest_centroid(points: DataFrame, features: Sequence[str], centroids: Sequence[Sequence[float]]) -> DataFrame:
    """Index of the closest centroid (lowest index on ties) and the distance to it."""
    features = list(features)
    dists = []
    for i, c in enumerate(centroids):
        sq = None
        for f, v in zip(features, c):
            term = (F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v)))
            sq = term if sq is None else sq + term
        dists.append(F.struct(F.sqrt(sq).alias("d"), F.lit(i).alias("i")))
    best = F.array_min(F.array(*dists))
    return points.withColumn("_best", best).select(
        "*", F.col("_best.i").alias("cluster"), F.col("_best.d").alias("distance")
    ).drop("_best")

"""Exact top-k search by inner product with M-trees.

Inner products are no metric, so every stored vector gets one more coordinate
that brings it to the length of the longest one. Queries get zero there. The
highest inner product is then the least distance.

The vectors are dealt by a hash to trees of bounded size. A tree consists of
pages. An entry of an inner page has a vector, the radius that covers all that
lies below, and the distance to the page's own vector one level up. A query
visits pages in the order of the least distance that they can hold. By the
triangle inequality, the stored distances already rule out many entries before
their distance to the query is computed. Every query block meets every tree,
and the best of all trees remain.

Defined cases: vectors that are null, empty, or hold a null, NaN or infinite
component take no part, neither as query nor as candidate. Shorter vectors
count as if filled up with zeros. Rows with the query's own id are no
candidates for it. Ties go to the smaller id. Empty tables give empty results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.scratch import stored

K = 10
#: Rows of a tree and queries of a block, on average.
TREE_ROWS = 16_384
BLOCK_QUERIES = 4_096
PAGE_ENTRIES = 128
#: Components become whole numbers of this part of one.
SCALE = 1024
SEED = 42

PAGES = "tree long, page int, leaf boolean, ids array<long>, vectors array<long>, radii array<double>, to_parent array<double>"
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(table: DataFrame) -> DataFrame:
    """The usable vectors (vec_id, embedding) with components floor(SCALE * x)."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector")
    )


def lifted(vectors: np.ndarray, reach: float) -> np.ndarray:
    """The vectors with one more coordinate, which gives all of them the squared length ``reach``."""
    points = vectors.astype(np.float64)
    return np.column_stack([points, np.sqrt(np.maximum(reach - (points**2).sum(axis=1), 0))])


def tree_pages(ids: np.ndarray, vectors: np.ndarray, reach: float, size: int = PAGE_ENTRIES) -> Iterator[tuple]:
    """Pages of an M-tree: number, whether it is a leaf, ids of vectors or pages below, vectors, radii, distances to the parent.

    Page 0 is the root. Vectors are drawn as centres and take those nearest to
    them, level by level, until a page holds each group.
    """
    draw, points = np.random.default_rng(SEED), lifted(vectors, reach)
    pages, waiting = 1, [(0, np.arange(len(ids)), None)]
    while waiting:
        page, rows, parent = waiting.pop()

        def to_parent(chosen: np.ndarray, parent: int | None = parent) -> np.ndarray:
            return np.zeros(len(chosen)) if parent is None else np.linalg.norm(points[chosen] - points[parent], axis=1)

        if len(rows) <= size:
            yield page, True, ids[rows], vectors[rows], np.zeros(len(rows)), to_parent(rows)
            continue
        centres = draw.choice(rows, min(size, -(-len(rows) // size) + 1), replace=False)
        nearest = (points[rows] @ points[centres].T).argmax(axis=1)  # all have the same length
        groups = [(c, rows[nearest == i]) for i, c in enumerate(centres) if (nearest == i).any()]
        if len(groups) == 1:  # copies of one vector
            groups = [(part[0], part) for part in np.array_split(rows, len(centres))]
        centres = np.array([c for c, _ in groups])
        radii = np.array([np.linalg.norm(points[below] - points[c], axis=1).max() for c, below in groups])
        yield page, False, np.arange(pages, pages + len(groups)), vectors[centres], radii, to_parent(centres)
        waiting += [(pages + i, below, c) for i, (c, below) in enumerate(groups)]
        pages += len(groups)


class MTree:
    """Pages of one tree, read for searching."""

    def __init__(self, pages: dict[int, tuple], reach: float):
        self.pages = {n: (leaf, ids, vectors, lifted(vectors, reach), radii, to_parent) for n, (leaf, ids, vectors, radii, to_parent) in pages.items()}
        self.reach = reach

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, -vec_id) for a query."""
        point = np.append(query.astype(np.float64), 0.0)
        length = float(point @ point) + self.reach
        slack = 1e-6 * (1 + length**0.5)  # for rounding of distances
        best: list[tuple[int, int]] = []
        bound = np.inf
        # The root has no vector of its own, so nothing is ruled out there beforehand.
        heap: list[tuple[float, int, float | None]] = [(0.0, 0, None)]
        while heap:
            least, page, from_parent = heapq.heappop(heap)
            if least > bound:
                break
            leaf, ids, vectors, points, radii, to_parent = self.pages[page]
            if from_parent is not None:
                near = np.abs(from_parent - to_parent) - radii <= bound
                if not near.any():
                    continue
                ids, vectors, points, radii = ids[near], vectors[near], points[near], radii[near]
            if leaf:
                for score, vec_id in zip((vectors @ query).tolist(), ids.tolist(), strict=True):
                    if vec_id != query_id:
                        if len(best) < k:
                            heapq.heappush(best, (score, -vec_id))
                        elif (score, -vec_id) > best[0]:
                            heapq.heapreplace(best, (score, -vec_id))
                if len(best) == k:
                    bound = max(length - 2 * best[0][0], 0.0) ** 0.5 + slack
            else:
                distances = np.sqrt(np.maximum(length - 2 * (points @ point), 0))
                for d, r, child in zip(distances.tolist(), radii.tolist(), ids.tolist(), strict=True):
                    if d - r <= bound:
                        heapq.heappush(heap, (max(d - r - slack, 0.0), child, d))
        return best


def built_trees(vectors: DataFrame, trees: int, width: int, reach: float) -> DataFrame:
    """Deal the vectors to ``trees`` trees and build their pages."""

    def build(rows: pa.Table) -> pa.Table:
        pages = list(tree_pages(rows["vec_id"].to_numpy(), matrix(rows["vector"], width), reach))
        names = ["tree", "page", "leaf", "ids", "vectors", "radii", "to_parent"]
        kinds = [pa.int64(), pa.int32(), pa.bool_(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.float64())] * 2]
        tree = rows["tree"][0].as_py()
        columns = zip(*[(tree, page, leaf, ids, vectors.ravel(), radii, far) for page, leaf, ids, vectors, radii, far in pages], strict=True)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    dealt = vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.lit(trees)))
    return dealt.groupBy("tree").applyInArrow(build, PAGES)


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of integer lists as a matrix, short lists filled up with zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """For each query (vec_id, vector), the k vectors with the highest inner product: query_id, rank, vec_id, score."""
    vectors, queries = stored(vectors, "vectors"), stored(queries, "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, reach, width = vectors.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    asked, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    trees, blocks, width = -(-count // TREE_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1, max(width or 1, query_width or 1)
    reach = float(reach or 0.0)
    pages = stored(built_trees(vectors, trees, width, reach), "tree-pages")

    def search(tree: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(tree) and len(block):
            columns = [tree[c].to_pylist() for c in ("page", "leaf")] + [
                [np.asarray(x.values) for x in tree[c]] for c in ("ids", "vectors", "radii", "to_parent")
            ]
            m = MTree({p: (leaf, ids, v.reshape(-1, width), r, t) for p, leaf, ids, v, r, t in zip(*columns, strict=True)}, reach)
            for query_id, query in zip(block["vec_id"].to_pylist(), matrix(block["vector"], width), strict=True):
                found += [(query_id, -other, score) for score, other in m.search(query_id, query, k)]
        columns = zip(*found, strict=True) if found else [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    # Each pair of a tree and a query block is searched by itself.
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_tree = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))).alias("tree")
    asked_blocks = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.lit(blocks)).cast("int")).select("*", every_tree)
    found = pages.select("*", every_block).groupBy("tree", "block").cogroup(asked_blocks.groupBy("tree", "block")).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))

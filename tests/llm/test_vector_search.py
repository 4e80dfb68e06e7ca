import numpy as np
import pytest

from cardlens.llm import vector_search
from cardlens.llm.vector_search import MTree, top_k, tree_pages, whole_vectors


def by_hand(ids, vectors, queries, k=10):
    rows = []
    for q in queries:
        scores = vectors @ vectors[list(ids).index(q)]
        best = sorted((-s, i) for i, s in zip(ids, scores, strict=True) if i != q)[:k]
        rows += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    return rows


def test_tree_equals_brute_force_and_skips_pages():
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 900, (40, 8))
    vectors = np.round(centres[draw.integers(0, 40, 6000)] + draw.normal(0, 20, (6000, 8))).astype(np.int64)
    vectors[:500] = vectors[0]
    ids, reach = np.arange(6000) * 3, float((vectors**2).sum(axis=1).max())
    tree = MTree({page: rest for page, *rest in tree_pages(ids, vectors, reach)}, reach)
    visited, pages = [], tree.pages
    tree.pages = type("Seen", (), {"__getitem__": lambda self, page: visited.append(page) or pages[page]})()
    queries = [int(ids[i]) for i in range(0, 6000, 60)]
    found = []
    for q in queries:
        found += [(q, n, -i, s) for n, (s, i) in enumerate(sorted(tree.search(q, vectors[q // 3], 10), reverse=True), 1)]
    assert found == by_hand(ids.tolist(), vectors, queries)
    assert len(visited) < 0.7 * len(queries) * len(pages)


@pytest.mark.parametrize("tree_rows", [50, 16_384])
def test_search_equals_brute_force(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(vector_search, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 3)
    draw = np.random.default_rng(4)
    values = draw.normal(0, 0.2, (400, 6)).astype(np.float32)
    values[50:90] = values[0]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(900, None, "x"), (1000, [None] + [0.5] * 5, "x"), (1001, [float("nan")] * 6, "x"), (1002, [float("inf")] * 6, "x"), (1003, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    vectors = whole_vectors(table)
    found = top_k(vectors, vectors.where("vec_id % 40 = 0"))
    whole = np.floor(values.astype(np.float64) * 1024).astype(np.int64)
    assert sorted(map(tuple, found.collect())) == by_hand(range(400), whole, range(0, 400, 40))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.5, 2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    vectors = whole_vectors(table)
    assert sorted(map(tuple, top_k(vectors, vectors.where("vec_id = 0")).collect())) == [(0, 1, 1, 512 * 1024), (0, 2, 2, -1024 * 1024)]
    assert top_k(vectors.where("false"), vectors.where("false")).count() == 0

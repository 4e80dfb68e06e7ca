import numpy as np

from cardlens.ml.neighbours import block_counts, knn_neighbours, ranking_matrix, share_lost


def test_neighbour_search_copies_few_rows():
    queries, train = 4_500_000, 290_000
    q_blocks, t_blocks = block_counts(queries, train, 150_000, 150_000, 24)
    assert queries * t_blocks + train * q_blocks < 4 * (queries + train)
    assert block_counts(10, 5, 150_000, 150_000, 24) == (1, 1)
    assert block_counts(280_000, 280_000, 150_000, 150_000, 24) == (12, 2)


def test_queries_see_only_earlier_rows(spark):
    random = np.random.default_rng(4)
    x, place = random.normal(size=(20_000, 2)), random.permutation(20_000)
    train = spark.createDataFrame([(i, int(p), *map(float, r)) for i, (p, r) in enumerate(zip(place, x))], "source_row_id long, place long, a double, b double")
    limits = {0: 3, 1: 500, 2: 19_000, 3: 2**62, 4: 0}
    rows = {i: random.normal(size=2) for i in limits}
    queries = spark.createDataFrame([(i, limits[i], *map(float, r)) for i, r in rows.items()], "source_row_id long, before long, a double, b double")
    found = {}
    for r in knn_neighbours(queries, train, ["a", "b"], k=7).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.neighbour_id)
    for i, limit in limits.items():
        seen = np.flatnonzero(place < limit)
        nearest = seen[np.argsort(np.linalg.norm(x[seen] - rows[i], axis=1))[:7]]
        assert found.get(i, []) == nearest.tolist()


def test_rows_are_ranked_in_single_precision_with_true_bounds():
    random = np.random.default_rng(6)
    train, queries = random.normal(size=(5000, 45)), random.normal(size=(20, 45))
    train[::100] *= 1000.0  # outliers, whose products lose the most digits
    ranked, gap = ranking_matrix(train, 100.0)
    assert ranked.dtype == np.float32 and ranking_matrix(train * 1e20, 100.0)[0].dtype == np.float64
    products = np.column_stack([queries, np.ones(20)]).astype(np.float32) @ ranked
    exact = (train * train).sum(axis=1) - 2.0 * queries @ train.T
    own = 2.0 * share_lost(ranked) * (queries * queries).sum(axis=1)[:, None]
    assert (products <= exact + own).all() and (products + gap + own >= exact).all()


def test_neighbours_among_outliers_are_exact(spark):
    random = np.random.default_rng(7)
    x, q = random.normal(size=(9000, 3)), random.normal(size=(3, 3))
    x[0] = 1e5
    columns = "source_row_id long, a double, b double, c double"
    train, queries = (spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], columns) for rows in (x, q))
    found = knn_neighbours(queries, train, ["a", "b", "c"], k=5).orderBy("query_id", "rank").collect()
    nearest = np.argsort(np.linalg.norm(q[:, None] - x[None], axis=2), axis=1)[:, :5]
    assert [r.neighbour_id for r in found] == nearest.ravel().tolist()

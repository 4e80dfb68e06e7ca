import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.ml import boosting, forests, linear, trees
from cardlens.ml.neighbours import knn_neighbours
from cardlens.operators import splits


def test_gini_split_fixture(spark):
    df = spark.createDataFrame([(float(x), y) for x, y in zip(range(1, 6), [0, 0, 1, 0, 1])], "x double, label int")
    best = splits.table_search(df, ["x"], "label", "classification").best(12)
    assert best.threshold == 2.0 and best.gain == pytest.approx(0.213333, abs=1e-6)


def test_weighted_stump_fixture(spark):
    df = spark.createDataFrame([(float(x), y, 0) for x, y in zip(range(1, 6), [0, 0, 1, 0, 1])], "x double, y int, place long")
    cuts = splits.table_search(df, ["x"], "y", "classification", 8).cuts
    best = splits.best_rules(df, ["x"], {0: cuts}, lambda fit, x, y, place: np.full(len(y), 0.2))[0]
    assert (best.threshold, best.polarity) == (3.0, 1) and best.error == pytest.approx(0.2)


def test_adaboost_one_round(spark):
    df = spark.createDataFrame([(float(x), y) for x, y in zip(range(1, 6), [0, 0, 1, 0, 1])], "x double, class int")
    model = boosting.fit_adaboost(df, ["x"], "class", rounds=1)
    assert (model.rules[0].threshold, model.rules[0].polarity) == (3.0, 1) and model.alphas[0] == pytest.approx(np.log(2))


def test_adaboost_rounds_pick_the_least_weighted_error(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(120, 2)), 1)
    y = np.where(x[:, 0] + 0.3 * x[:, 1] > 0.2, 1, -1)
    df = spark.createDataFrame([(float(a), float(b), int(c > 0)) for (a, b), c in zip(x, y)], "a double, b double, class int")
    weight = np.full(120, 1 / 120)
    model = boosting.fit_adaboost(df, ["a", "b"], "class", rounds=4)
    for stump, alpha in zip(model.rules, model.alphas):
        errors = {
            (f, t, p): weight[np.where(x[:, f] < t, -p, p) != y].sum() for f in (0, 1) for t in np.quantile(x[:, f], np.linspace(0.1, 0.9, 8)) for p in (1, -1)
        }
        vote = np.where(x[:, stump.feature] < stump.threshold, -stump.polarity, stump.polarity)
        error = weight[vote != y].sum()
        assert error == pytest.approx(min(errors.values()))
        assert alpha == pytest.approx(0.5 * np.log((1 - error) / error))
        weight = weight * np.exp(-alpha * y * vote)
        weight /= weight.sum()


@pytest.mark.parametrize("kind", ["classification", "regression"])
def test_tree_splits_are_the_best_of_their_nodes(spark, kind):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(float) if kind == "classification" else x[:, 0] * 2 + rng.normal(size=400) * 0.1
    rows = [(i, i, *map(float, x[i]), float(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "source_row_id long, place long, a double, b double, c double, y double")
    tree = trees.grow_tree(df, ["a", "b", "c"], "y", kind, 3, 20)

    def spread(values):
        return values.var() * (2 if kind == "classification" else len(values))

    def gain(values, left):
        share = (left.mean(), 1 - left.mean()) if kind == "classification" else (1, 1)
        return spread(values) - share[0] * spread(values[left]) - share[1] * spread(values[~left])

    def check(number, inside):
        node, own = tree.nodes[number], y[inside]
        assert node.rows == inside.sum() and node.value == pytest.approx(own.mean())
        if node.is_leaf:
            assert node.depth == 3 or node.rows < 20 or len(set(own)) == 1
            return
        cuts = [(f, t) for f in range(3) for t in np.quantile(x[inside, f], np.linspace(0.1, 0.9, 10))]
        assert node.gain == pytest.approx(max(gain(own, x[inside, f] <= t) for f, t in cuts))
        left = x[:, "abc".index(node.feature)] <= node.threshold
        check(2 * number + 1, inside & left)
        check(2 * number + 2, inside & ~left)

    check(0, np.ones(400, bool))


def forest_rows(spark, labels):
    rng = np.random.default_rng(1)
    return spark.createDataFrame([(i, *map(float, rng.normal(size=4)), float(y)) for i, y in enumerate(labels)], "place long, a double, b double, c double, d double, y double")


def test_forest_splits_off_few_rows_but_no_small_node(spark):
    rows = forest_rows(spark, [1] * 3 + [0] * 200).withColumn("a", F.when(F.col("y") == 1, 9.0).otherwise(F.col("a")))
    grown = forests.fit_forest(rows, ["a", "b", "c", "d"], "y", "classification", 8, 5, 20)
    inner = [n for t in grown for n in t.nodes.values() if not n.is_leaf]
    assert min(n.rows for n in inner) >= 20
    assert min(n.rows for t in grown for n in t.nodes.values()) < 10


def test_forest_of_one_class_scores_it(spark):
    for label in (0, 1):
        rows = forest_rows(spark, [label] * 50)
        grown = forests.fit_forest(rows, ["a", "b", "c", "d"], "y", "classification", 3, 4, 20)
        assert {r[0] for r in rows.select(forests.forest_score(grown)).collect()} == {float(label)}


def test_regression_forest_gains_grow_with_the_node(spark):
    rows = forest_rows(spark, range(300)).withColumn("y", F.when(F.col("a") > 0, 10.0).otherwise(0.0) + F.col("b"))
    (tree,) = forests.fit_forest(rows, ["a", "b", "c", "d"], "y", "regression", 1, 3, 20)
    for n, node in tree.nodes.items():
        if not node.is_leaf:
            left, right = tree.nodes[2 * n + 1], tree.nodes[2 * n + 2]
            assert node.gain == pytest.approx(left.rows * (left.value - node.value) ** 2 + right.rows * (right.value - node.value) ** 2, rel=1e-6)


def test_gradient_boosting_fixture(spark):
    df = spark.createDataFrame([(i, i, float(x), 2.0 * x) for i, x in enumerate([1, 2, 3, 4])], "source_row_id long, place long, x double, label double")
    model = boosting.fit_gradient_boosting(df, ["x"], "label", rounds=1, rate=0.05, max_depth=1, min_samples_split=2)
    got = [r[0] for r in df.orderBy("x").select(model.prediction()).collect()]
    assert got == pytest.approx([4.9, 4.9, 5.1, 5.1])


def test_knn_fixture_tie_predicts_one(spark):
    train = spark.createDataFrame([(i, float(x), y) for i, (x, y) in enumerate(zip([0, 1, 2, 10], [0, 1, 1, 0]))], "source_row_id long, x double, class int")
    query = spark.createDataFrame([(100, 0.4)], "source_row_id long, x double")
    nb = knn_neighbours(query, train, ["x"], k=2).orderBy("rank").collect()
    assert [r["neighbour_id"] for r in nb] == [0, 1]
    labels = {0: 0, 1: 1}
    p = sum(labels[r["neighbour_id"]] for r in nb) / 2
    assert p == 0.5 and int(p >= 0.5) == 1


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    t = rng.integers(0, 4, size=(300, 3)).astype(float)
    q = rng.integers(0, 4, size=(40, 3)).astype(float)
    train = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(t)], "source_row_id long, a double, b double, c double")
    query = spark.createDataFrame([(1000 + i, *map(float, r)) for i, r in enumerate(q)], "source_row_id long, a double, b double, c double")
    got = knn_neighbours(query, train, ["a", "b", "c"], k=7, train_block=64, query_block=15).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append((r["rank"], r["neighbour_id"]))
    for i, row in enumerate(q):
        d = np.sqrt(((t - row) ** 2).sum(axis=1))
        want = list(np.lexsort((np.arange(len(t)), d))[:7])
        assert [n for _, n in sorted(by_q[1000 + i])] == want


def test_linear_models_reach_their_optimum(spark):
    line = spark.createDataFrame([(float(x), 2.0 * x) for x in [1, 2, 3, 4]], "x double, label double")
    m = linear.fit_ridge(line, ["x"], "label", 0.0)
    assert m.coefficients[1] == pytest.approx(2.0) and m.intercept == pytest.approx(0.0, abs=1e-9)
    boundary = spark.createDataFrame([(float(x), y) for x, y in zip([-2, -1, 1, 2], [0, 0, 1, 1])], "x double, label int")
    lg = linear.fit_logistic(boundary, ["x"], "label", 0.01, positive_weight=1.0)
    preds = [r[0] for r in boundary.select((lg.probability() >= 0.5).cast("int")).collect()]
    assert preds == [0, 0, 1, 1]
    x = np.array([[1.0, -2.0], [1.0, -1.0], [1.0, 1.0], [1.0, 2.0]])
    y = np.array([0, 0, 1, 1.0])
    p = 1 / (1 + np.exp(-x @ lg.coefficients))
    grad = x.T @ (p - y) / 4 + np.array([0.0, 0.01 * lg.coefficients[1]])
    assert np.abs(grad).max() < 1e-9


def test_linear_svm_is_near_its_optimum(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 2))
    y = (x[:, 0] - 0.5 * x[:, 1] + 0.3 * rng.normal(size=200) > 0).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, class int")
    m = linear.fit_linear_svm(df, ["a", "b"], "class", 0.01, positive_weight=3.0)
    X = np.column_stack([np.ones(200), x])
    s = np.where(y > 0, 1.0, -1.0)
    c = np.where(s > 0, 3.0, 1.0)

    def objective(b):
        return np.mean(c * np.maximum(0, 1 - s * (X @ b))) + 0.005 * b[1:] @ b[1:]

    best = objective(m.coefficients)
    for scale in (1e-2, 1e-3, 1e-4):
        for _ in range(200):
            assert objective(m.coefficients + rng.normal(scale=scale, size=3)) >= best * (1 - 1e-6)


def test_models_of_growing_stretches_equal_separate_fits(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(240, 2))
    y = (x[:, 0] + rng.normal(size=240) > 0.5).astype(int)
    df = spark.createDataFrame([(i, *map(float, x[i]), int(y[i]), float(x[i, 1] + i)) for i in range(240)], "place long, a double, b double, class int, amount double")
    features, befores = ["a", "b"], [80, 160, None]
    stretches = [df if b is None else df.where(F.col("place") < b) for b in befores]
    together = [
        linear.fit_ridges(df, features, "amount", 0.1, befores), linear.fit_logistics(df, features, "class", 0.01, 2.0, befores),
        linear.fit_linear_svms(df, features, "class", 0.01, 2.0, befores),
    ]
    alone = [
        [linear.fit_ridge(d, features, "amount", 0.1) for d in stretches], [linear.fit_logistic(d, features, "class", 0.01, 2.0) for d in stretches],
        [linear.fit_linear_svm(d, features, "class", 0.01, 2.0) for d in stretches],
    ]
    for one, other in zip(together, alone):
        for a, b in zip(one, other):
            assert a.coefficients == pytest.approx(b.coefficients, rel=1e-5, abs=1e-7)
    for kind, label in (("classification", "class"), ("regression", "amount")):
        for tree, rows in zip(trees.grow_trees(df, features, label, [trees.TreeFit(3, 20, b) for b in befores], kind), stretches):
            assert tree.nodes == trees.grow_tree(rows, features, label, kind, 3).nodes


def test_bootstrap_draws_are_the_same_wherever_rows_lie():
    places = np.arange(20_000)
    copies = trees.drawn_copies(places, 15_000, 7)
    assert copies.sum() == 15_000 and not copies[15_000:].any()
    assert np.mean(copies[:15_000] == 0) == pytest.approx(np.exp(-1), abs=0.02)
    mixed = np.random.default_rng(0).permutation(places)
    assert (trees.drawn_copies(mixed, 15_000, 7) == copies[mixed]).all()


def test_forest_keeps_leaves_of_one_class_with_different_rates(spark):
    rng = np.random.default_rng(8)
    rows = [(i, float(i % 2), float(rng.normal()), int(rng.random() < (0.3 if i % 2 else 0.02))) for i in range(3000)]
    df = spark.createDataFrame(rows, "place long, side double, noise double, class int")
    grown = forests.fit_forest(df, ["side", "noise"], "class", "classification", 5, 3, 20)
    assert all(len(t.nodes) > 1 for t in grown)
    importances = trees.tree_importance_rows("forest", grown, ["side", "noise"])
    assert sum(v for _, _, v in importances) == pytest.approx(1.0)

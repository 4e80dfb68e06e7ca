import pytest
from pyspark.sql import functions as F

from cardlens.operators import sampling


def _rows(spark, n, classes=None):
    classes = classes or [0] * n
    return spark.createDataFrame([(i, float(i // 2), c) for i, c in zip(range(n), classes)], "source_row_id long, time_seconds double, class int")


@pytest.mark.parametrize("n,train,test", [(10, 8, 2), (2, 1, 1), (1, 1, 0)])
def test_holdout_sizes(spark, n, train, test):
    split = sampling.chronological_holdout(_rows(spark, n))
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("train", 0) == train and counts.get("test", 0) == test


def test_expanding_folds(spark):
    folds = sampling.expanding_folds(_rows(spark, 10), 3).collect()
    got = {}
    for r in folds:
        got.setdefault((r["fold"], r["role"]), []).append(r["_pos"])
    assert sorted(got[(1, "train")]) == [0, 1] and sorted(got[(1, "validate")]) == [2, 3]
    assert sorted(got[(3, "train")]) == list(range(6)) and sorted(got[(3, "validate")]) == [6, 7]
    assert sampling.expanding_folds(_rows(spark, 3), 3).count() == 0
    with pytest.raises(ValueError):
        sampling.expanding_folds(_rows(spark, 10), 1)


def test_undersample_is_exact_and_split_independent(spark):
    classes = [1 if i % 10 == 0 else (2 if i == 7 else 0) for i in range(500)]
    df = _rows(spark, 500, classes)
    a = sampling.majority_undersample(df, cap=100, seed=42)
    b = sampling.majority_undersample(df.repartition(7), cap=100, seed=42)
    ids_a = sorted(r[0] for r in a.select("source_row_id").collect())
    ids_b = sorted(r[0] for r in b.select("source_row_id").collect())
    assert ids_a == ids_b
    got = {r["class"]: r["count"] for r in a.groupBy("class").count().collect()}
    assert got == {1: 50, 0: 100}
    assert sampling.majority_undersample(df, cap=1000).count() == 500


def test_bootstrap_counts_sum_to_n(spark):
    df = _rows(spark, 300)
    counts = sampling.bootstrap_counts(df, seed=7)
    assert counts.agg(F.sum("copies")).first()[0] == 300
    assert counts.where("copies < 1").count() == 0
    again = sampling.bootstrap_counts(df.repartition(5), seed=7)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, again.collect()))


def test_stratified_sample_quota(spark):
    classes = [1 if i % 4 == 0 else 0 for i in range(400)]
    sample = sampling.stratified_cluster_sample(_rows(spark, 400, classes), size=30, seed=42)
    got = {r["class"]: r["count"] for r in sample.groupBy("class").count().collect()}
    assert sum(got.values()) == 30 and got[1] <= 10

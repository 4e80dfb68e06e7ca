import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlens.operators.features import AmountStats, engineer_features, sequence_features
from cardlens.operators.quantiles import column_quantiles
from cardlens.operators.sequence import running_sums, with_positions


def _frame(spark, n=3000, parts=5):
    rows = [(i, float((i * 7919) % 97), float((i * 31) % 113)) for i in range(n)]
    return spark.createDataFrame(rows, "source_row_id long, time_seconds double, amount double").repartition(parts)


@pytest.mark.parametrize("parts", [1, 7])
def test_positions_match_global_row_number(spark, parts):
    df = _frame(spark, parts=parts)
    got = with_positions(df, ["time_seconds", "source_row_id"], "p")
    brute = got.withColumn("rn", F.row_number().over(Window.orderBy("time_seconds", "source_row_id")) - 1)
    assert brute.where("rn != p").count() == 0


def test_running_sums_by_group(spark):
    df = _frame(spark).withColumn("g", F.col("source_row_id") % 3).withColumn("one", F.lit(1))
    got = running_sums(df, ["time_seconds", "source_row_id"], ["one", "amount"], group=["g"])
    w = Window.partitionBy("g").orderBy("time_seconds", "source_row_id")
    brute = got.withColumn("c", F.count(F.lit(1)).over(w)).withColumn("s", F.sum("amount").over(w))
    assert brute.where("c != one_cum OR abs(s - amount_cum) > 1e-6").count() == 0


@pytest.mark.parametrize("block", [60, 211, 100000])
def test_rolling_windows_do_not_depend_on_block_size(spark, block):
    df = _frame(spark, n=1500)
    got = {r["source_row_id"]: r for r in sequence_features(df, block_size=block).collect()}
    rows = sorted(((r["time_seconds"], r["source_row_id"], r["amount"]) for r in df.collect()))
    amounts = np.array([a for _, _, a in rows])
    for pos, (t, rid, a) in enumerate(rows):
        frame = amounts[max(0, pos - 49) : pos + 1]
        r = got[rid]
        if pos >= 4:
            assert r["amount_rolling_mean_50"] == pytest.approx(frame.mean())
            assert r["amount_rolling_std_50"] == pytest.approx(frame.std(), abs=1e-9)
        else:
            assert r["amount_rolling_mean_50"] == pytest.approx(amounts[:5].mean())
            assert r["amount_rolling_std_50"] == 0.0
        prev = amounts[pos - 1] if pos else a
        assert r["amount_velocity"] == pytest.approx(a - prev)


@pytest.mark.parametrize("limit", [100, 200_000])
def test_exact_quantiles_match_numpy(spark, limit):
    rng = np.random.default_rng(3)
    a = rng.normal(size=5000)
    b = np.where(rng.random(5000) < 0.4, 1.0, rng.exponential(size=5000))
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    levels = [0.1, 0.5, 0.995]
    got = column_quantiles(df, ["a", "b"], levels, exact_limit=limit)
    for c, arr in (("a", a), ("b", b)):
        for p in levels:
            assert got[(c, p)] == pytest.approx(float(np.quantile(arr, p)), rel=1e-12, abs=1e-12)


def test_quantiles_of_many_columns_take_few_jobs(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 12)).round(3)
    names = [f"c{i}" for i in range(12)]
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], ", ".join(f"{n} double" for n in names)).repartition(4).cache()
    df.count()
    spark.sparkContext.setJobGroup("quantiles", "")
    got = column_quantiles(df, names, [0.5, 0.995], exact_limit=100)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("quantiles"))
    spark.sparkContext.setJobGroup("", "")
    assert got == pytest.approx({(n, p): np.quantile(x[:, i], p) for i, n in enumerate(names) for p in (0.5, 0.995)}, abs=1e-12)
    assert jobs <= 8


def test_repeated_values_around_a_quantile_take_no_further_jobs(spark):
    x = np.random.default_rng(8).normal(50.0, 20.0, size=(6000, 3)).round()
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double").repartition(4).cache()
    df.count()
    spark.sparkContext.setJobGroup("repeated", "")
    got = column_quantiles(df, ["a", "b", "c"], [0.25, 0.3], exact_limit=20)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("repeated"))
    spark.sparkContext.setJobGroup("", "")
    assert got == pytest.approx({(n, p): np.quantile(x[:, i], p) for i, n in enumerate("abc") for p in (0.25, 0.3)}, abs=1e-12)
    assert jobs <= 6


def test_few_rows_are_placed_in_few_files(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert len(with_positions(_frame(spark), ["time_seconds", "source_row_id"], "p").inputFiles()) <= 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_blocks_are_shuffled_without_the_features_that_follow(spark, capsys):
    rows = _frame(spark).selectExpr("*", "0 AS class", *[f"amount / {i} AS v{i}" for i in range(1, 29)])
    engineer_features(rows, AmountStats(1.0, 1.0, 1.0, 90.0, 3000), place=F.col("source_row_id")).explain("formatted")
    moved = [part for part in capsys.readouterr().out.split("\n\n") if "Exchange\n" in part and "_seq_block" in part]
    assert moved and not any("log_amount" in part or "v_magnitude" in part for part in moved)

"""Scores of arriving rows from a stored model. All transactions are made up for the tests."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.schema import COMPONENTS
from cardlens.streaming.scoring import FEATURES, fit_fraud_model, start_scoring, store_model, stored_model

SCHEMA = "txn_id long, card_id long, time double, amount string, class string, " + ", ".join(f"{c} double" for c in COMPONENTS) + ", source_file string, received_at timestamp"


def feed(spark, n, seed, label=None):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        fraud = draw.random() < 0.2
        values = [draw.gauss(1.0 * fraud, 1) if draw.random() > 0.05 else draw.choice([None, float("nan")]) for _ in COMPONENTS]
        amount = draw.choice([f"{draw.random() * 90:.2f}", "oops", None, "-3.00", " 7.5 "])
        rows.append((i, 1, draw.choice([None, -5.0, draw.randrange(10**6) * 1.0]), amount, label or str(int(fraud)), *values, "f", None))
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def test_model_is_the_optimum_over_the_training_rows(spark):
    past = feed(spark, 400, 1)
    model = fit_fraud_model(past)
    rows = [r for r in model.scaled(past.select("class", *[c for c in past.columns if c != "class"]).limit(400).select(
        F.col("class").cast("int").alias("class"), F.expr("nanvl(time, null)").alias("time_seconds"),
        F.expr("try_cast(trim(amount) AS double)").alias("amount"), *[F.expr(f"nanvl({c}, null)").alias(c) for c in COMPONENTS]), "class").collect()]
    x, y = np.array([[1.0, *r[1:]] for r in rows]), np.array([r[0] for r in rows])
    assert np.allclose(x[:, 1:].mean(axis=0), 0, atol=1e-6) and np.allclose(x[:, 1:].std(axis=0), 1, atol=1e-6)
    beta = np.array(model.coefficients)
    slope = (np.where(y == 1, 35.0, 1.0) * (1 / (1 + np.exp(-x @ beta)) - y)) @ x / len(y) + 5e-4 * np.array([0, *beta[1:]])
    assert np.abs(slope).max() < 1e-6 and len(beta) == len(FEATURES) + 1


def test_restart_neither_loses_nor_repeats_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store_model(spark, fit_fraud_model(feed(spark, 300, 2)), f"{root}/model")
    drops = [feed(spark, 40, 3), feed(spark, 25, 4).withColumn("class", F.lit("junk"))]
    for number, drop in enumerate(drops):
        drop.write.parquet(f"{root}/landing/drop={number}")
        for _ in range(2):
            start_scoring(spark, f"{root}/landing/*", drop.schema, f"{root}/model", f"{root}/scores", f"{root}/progress").awaitTermination()
    want = stored_model(spark, f"{root}/model").scores(drops[0].unionByName(drops[1]))
    got = spark.read.parquet(f"{root}/scores")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.count() == 71 and got.where("score is null or score < 0 or score > 1").count() == 0


def test_one_class_and_no_training_rows(spark):
    assert {(r.score, r.prediction) for r in fit_fraud_model(feed(spark, 20, 5, "0")).scores(feed(spark, 9, 6)).collect()} == {(0.0, 0)}
    with pytest.raises(ValueError):
        fit_fraud_model(feed(spark, 5, 7, "2"))

import pytest

from cardlens.operators import metrics


def _scored(spark, rows, schema="label int, prediction int, score double"):
    return spark.createDataFrame(rows, schema).selectExpr("'m' AS model_name", "*")


def test_confusion_all_cells(spark):
    df = _scored(spark, [(0, 0, 0.0), (0, 1, 1.0), (1, 0, 0.0), (1, 1, 1.0)])
    r = metrics.confusion_counts(df).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (1, 1, 1, 1)
    m = metrics.classification_metrics(df).first()
    assert (m["accuracy"], m["precision"], m["recall"], m["f1"]) == (0.5, 0.5, 0.5, 0.5)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.5)], "label double, prediction double").selectExpr("'r' AS model_name", "*")
    r = metrics.regression_metrics(df).first()
    assert r["mse"] == pytest.approx(1 / 12) and r["rmse"] == pytest.approx(0.288675, abs=1e-6)
    assert r["mae"] == pytest.approx(1 / 6) and r["r2"] == pytest.approx(0.875)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double").selectExpr("'r' AS model_name", "*")
    assert metrics.regression_metrics(const).first()["r2"] == 0.0

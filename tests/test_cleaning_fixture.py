"""Hand-worked cleaning and feature fixture: seven raw rows, one exact repeat."""

import math

import pytest
from pyspark.sql import functions as F

from cardlens.operators import cleaning, features, summaries
from cardlens.schema import COMPONENTS, DEDUP_KEY

RAW = [
    # id, time, amount, class, v1, v2
    (0, 0.0, 10.0, 0, 3.0, 4.0),
    (1, 0.0, 10.0, 0, 3.0, 4.0),
    (2, 3600.0, None, 1, -1.0, 0.0),
    (3, 1800.0, -5.0, 0, 0.0, 0.0),
    (4, 7200.0, 30.0, 0, None, 2.0),
    (5, 90000.0, 50.0, 1, 1.0, -2.0),
    (6, 3600.0, 40.0, 0, 2.0, 2.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, 100 + i, 7, t, a, c, v1, v2, *([0.0] * 26), "feed") for i, t, a, c, v1, v2 in RAW]
    schema = "source_row_id long, txn_id long, card_id long, time_seconds double, amount double, class int, " + ", ".join(
        f"{c} double" for c in COMPONENTS
    ) + ", source_name string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def layers(raw):
    cleaned, medians = cleaning.clean_transactions(raw)
    feats = features.engineer_features(cleaned, block_size=64)
    return raw, cleaned, medians, feats


def test_feature_rows(layers):
    _, cleaned, _, feats = layers
    got = {r["source_row_id"]: r for r in feats.collect()}
    raw_ids = {r["source_row_id"]: r["raw_row_id"] for r in cleaned.collect()}
    assert [raw_ids[i] for i in range(6)] == [0, 3, 2, 6, 4, 5]
    want = [
        (10, -0.980581, 10, 0, 22, 0, 0, 0, 5),
        (0, -1.568929, 0, 0, 22, 0, -10, 1800, 0),
        (30, 0.196116, 30, 1, 22, 0, 30, 1800, 1),
        (40, 0.784465, 40, 1, 22, 0, 10, 0, 2.828427),
        (30, 0.196116, 30, 2, 22, 14.696938, -10, 3600, 2.236068),
        (50, 1.372813, 49.75, 1, 26.666667, 16.996732, 20, 82800, 2.236068),
    ]
    for i, (amount, z, clipped, bucket, rmean, rstd, vel, delta, mag) in enumerate(want):
        r = got[i]
        assert r["amount"] == pytest.approx(amount)
        assert r["amount_zscore"] == pytest.approx(z, abs=1e-6)
        assert r["amount_clipped"] == pytest.approx(clipped)
        assert r["hour_bucket"] == bucket
        assert r["amount_rolling_mean_50"] == pytest.approx(rmean, abs=1e-6)
        assert r["amount_rolling_std_50"] == pytest.approx(rstd, abs=1e-6)
        assert r["amount_velocity"] == pytest.approx(vel)
        assert r["time_delta"] == pytest.approx(delta)
        assert r["v_magnitude"] == pytest.approx(mag, abs=1e-6)


def test_summaries(layers):
    _, _, _, feats = layers
    a1 = sorted(tuple(r) for r in summaries.class_distribution(feats).collect())
    assert a1 == [(0, 4, 0.666667), (1, 2, 0.333333)]
    a2 = [tuple(r) for r in summaries.hourly_fraud(feats).collect()]
    assert a2 == [(0, 2, 0, 5.0), (1, 3, 2, 40.0), (2, 1, 0, 30.0)]


def test_short_table_keeps_mean_null_and_std_zero(spark):
    rows = [(i, float(i), float(10 * i)) for i in range(4)]
    df = spark.createDataFrame(rows, "source_row_id long, time_seconds double, amount double")
    out = features.sequence_features(df, block_size=64).collect()
    assert all(r["amount_rolling_mean_50"] is None for r in out)
    assert all(r["amount_rolling_std_50"] == 0.0 for r in out)


def test_constant_amount_gives_zero_zscore(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(5)], "source_row_id long, amount double")
    stats = features.amount_statistics(df)
    out = features.amount_features(df, stats).collect()
    assert all(r["amount_zscore"] == 0.0 for r in out)
    assert not any(math.isnan(r["amount_zscore"]) for r in out)


def test_only_rows_that_may_be_repeated_are_grouped(raw, monkeypatch):
    repeated, single = cleaning.by_repeats(raw, DEDUP_KEY)
    assert sorted(r[0] for r in repeated.select("source_row_id").collect()) == [0, 1]
    kept = sorted(r[0] for r in cleaning.exact_dedup(raw).select("source_row_id").collect())
    assert kept == [0, 2, 3, 4, 5, 6] and single.count() == 5
    # With too many repeated rows to tell every task about them, all rows are grouped.
    monkeypatch.setattr(cleaning, "MOST_SHARED", 0)
    assert sorted(r[0] for r in cleaning.exact_dedup(raw).select("source_row_id").collect()) == kept

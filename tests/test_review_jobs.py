import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.plans import data_jobs, review_jobs
from cardlens.schema import COMPONENTS


def test_duplicates_per_file(spark, tmp_path):
    # Made-up deliveries: (txn_id, seconds of arrival, amount text, file).
    rows = [
        (1, 10, "1", "a"), (1, 10, "1.0", "a"), (1, 20, "1", "b"), (2, 30, "1", "b"), (2, 30, "1", "b"), (3, 5, "7", "c"), (4, 40, None, "c"), (5, 41, "x", "d"), (4, 50, "2", "d"),
    ]
    feed = spark.createDataFrame(rows, "txn_id long, s long, amount string, source_file string").select(
        "txn_id", F.timestamp_seconds("s").alias("received_at"), "amount", "source_file", F.lit("feed").alias("source_name"),
        F.lit(1).alias("card_id"), F.lit(3.0).alias("time"), F.lit("0").alias("class"), *[F.lit(0.0).alias(c) for c in COMPONENTS],
    )
    feed.write.parquet(f"{tmp_path}/card_transactions.parquet")
    found = {r.source_file: (r.delivered_rows, r.repeat_rows, r.resent_rows) for r in review_jobs.feed_duplicate_profile(spark, str(tmp_path)).collect()}
    assert found == {"a": (2, 1, 0), "b": (3, 2, 1), "c": (2, 0, 0), "d": (2, 0, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duplicates_sum_to_the_removed_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = review_jobs.feed_duplicate_profile(spark, path).agg(F.sum(F.col("repeat_rows") + F.col("resent_rows"))).first()[0]
    assert found == data_jobs.cleaning_quality_report(spark, path).first()["duplicate_rows_removed"]


def test_drift_is_the_largest_gap_between_distributions(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = data_jobs.chronological_holdout(spark, path).select("source_row_id", "split").join(data_jobs.engineer_features(spark, path), "source_row_id").toPandas()
    found = {r.feature: r for r in review_jobs.feature_drift_report(spark, path).collect()}
    assert len(found) == 45
    for feature in ("amount", "v14", "hour_bucket", "time_delta"):
        train, test = (np.sort(rows.loc[rows["split"] == side, feature].dropna()) for side in ("train", "test"))
        at = np.union1d(train, test)
        gap = np.abs(np.searchsorted(train, at, "right") / len(train) - np.searchsorted(test, at, "right") / len(test)).max()
        assert found[feature].distance == pytest.approx(gap)
        assert found[feature].train_mean == pytest.approx(train.mean())
    assert found["amount"].distance == pytest.approx(found["log_amount"].distance)


def test_alerts_of_a_busy_card(spark, tmp_path):
    # Made-up payments of one busy and one quiet card over five days, some at the same second.
    random = np.random.default_rng(3)
    cards = np.where(random.random(3000) < 0.9, 1, 2)
    times = np.floor(random.uniform(0, 5 * 86_400, 3000) ** 2 / (5 * 86_400))
    amounts = np.round(random.exponential(10, 3000), 2) * np.where(times > 300_000, 4, 1)
    rows = [(int(c), float(t), str(a), float(i)) for i, (c, t, a) in enumerate(zip(cards, times, amounts))]
    feed = spark.createDataFrame(rows, "card_id long, time double, amount string, v1 double").select("*", F.lit("0").alias("class"), *[F.lit(0.0).alias(c) for c in COMPONENTS[1:]])
    feed.write.parquet(f"{tmp_path}/card_transactions.parquet")
    alerts = review_jobs.card_velocity_alerts(spark, str(tmp_path))
    # Frames that slide add up all recent records anew for each record.
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+), ([^)]+)\)", alerts._jdf.queryExecution().optimizedPlan().toString())
    assert frames and all(start.startswith("unboundedpreceding") or start == end for start, end in frames)
    found = {r.card_id: r for r in alerts.collect()}
    for card in (1, 2):
        t, a = times[cards == card], np.array([float(str(x)) for x in amounts[cards == card]])
        judged = []
        for now in t:
            recent, history = a[(t > now - 86_400) & (t <= now)], a[t <= now - 86_400]
            if min(len(recent), len(history)) >= 5:
                days = max((now - 86_400 - t.min()) / 86_400, 1.0)
                judged.append((recent.mean() > 3 * history.mean(), len(recent) > 3 * len(history) / days, now, len(recent), recent.mean()))
        hits = [j for j in judged if j[0] or j[1]]
        assert (card in found) == bool(hits)
        if hits:
            by_amount, by_rate, when, counts, means = map(np.array, zip(*hits))
            assert tuple(found[card])[1:6] == (by_amount.sum(), by_rate.sum(), when.min(), when.max(), counts.max())
            assert found[card].peak_mean_amount == pytest.approx(means.max())
    assert found

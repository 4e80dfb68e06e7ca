from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from cardlens.plans.layers import DataLayers
from cardlens.schema import COMPONENTS
from cardlens.session import checkpoint_dir


def test_features_follow_time_with_three_writes(spark):
    # Made-up deliveries: some times are unknown, negative, or shared by many rows.
    random = np.random.default_rng(5)
    times = [None if i % 9 == 0 else float(t) for i, t in enumerate(random.integers(-20, 60, 400))]
    feed = spark.createDataFrame([(i, t, float(i)) for i, t in enumerate(times)], "txn_id long, time double, v1 double").select(
        "*", F.timestamp_seconds("txn_id").alias("received_at"), F.lit(1).alias("card_id"), F.lit("5").alias("amount"), F.lit("0").alias("class"),
        *[F.lit(0.0).alias(c) for c in COMPONENTS[1:]], F.lit("feed").alias("source_name"), F.lit("file").alias("source_file"),
    )
    shared = Path(urlparse(checkpoint_dir(spark)).path)
    before = set(shared.iterdir())
    rows = DataLayers(feed).placed_features.select("time_seconds", "source_row_id", "position").toPandas()
    # Delivery order, time order and the features: each is written once.
    assert len(set(shared.iterdir()) - before) == 3
    assert rows.sort_values(["time_seconds", "source_row_id"])["position"].tolist() == list(range(len(times)))

"""Session helpers: checkpoint folder, rows computed once, store folder and a builder for tools."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.cardlens.store.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, in the checkpoint folder or else in the store."""
    return f"{(checkpoint_dir(spark) or store_dir(spark)).rstrip('/')}/cardlens-{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a cluster checkpoint folder the rows are written there as Parquet
    and read back (one job, and later reads prune columns); without one they
    are cached in memory and on local disk.
    """
    folder = checkpoint_dir(df.sparkSession)
    if folder is not None:
        target = f"{folder.rstrip('/')}/cardlens-{uuid.uuid4().hex}"
        df.write.parquet(target)
        return df.sparkSession.read.parquet(target)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def store_dir(spark: SparkSession) -> str:
    """Root folder of the stored layers, logs and reports.

    Taken from ``spark.cardlens.store.dir`` when set, else a ``cardlens``
    folder under the session's warehouse folder.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/cardlens"


def build_session(app_name: str = "cardlens", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )

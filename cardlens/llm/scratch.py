"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardlens.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, under the cluster's checkpoint folder.

    Only a session on one machine may leave ``spark.checkpoint.dir`` unset; it
    then gets a temporary folder of its own.
    """
    shared = checkpoint_dir(spark)
    if shared is None:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        shared = tempfile.mkdtemp(prefix="cardlens-")
        spark.sparkContext.setCheckpointDir(shared)
        shared = checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    Later steps scan the written columns they need, and lost executors cost
    no recomputation of what lies before.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions for a range shuffle whose number must not change afterwards."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

from pathlib import Path

from pyspark.sql import functions as F

from cardlens.sources.catalog import Store


def test_exports_are_small_and_read_back_exactly(spark, tmp_path):
    numbers = spark.range(2000).select("id", *[F.when(F.col("id") % 7 != i, F.randn(i)).alias(f"x{i}") for i in range(5)]).localCheckpoint()
    path = Store(spark, str(tmp_path)).write_csv("numbers", numbers)
    back = spark.read.option("header", True).schema(numbers.schema).csv(path)
    assert back.exceptAll(numbers).count() == 0 and back.count() == 2000
    text = sum(len(",".join("" if v is None else str(v) for v in row)) for row in numbers.collect())
    assert sum(f.stat().st_size for f in Path(path).glob("part-*")) < 0.6 * text

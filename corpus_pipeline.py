"""Turn a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data folder) and
returns a DataFrame, which ``run`` writes as Parquet and hands to the next one.
All but the last return documents with the columns of the input; where a step
changes texts, ``n_chars`` follows.

Null and empty texts leave with the first step. An empty table goes through all
steps and gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.line_dedup import documents_without_repeats
from cardlens.llm.mixing import mixed_documents
from cardlens.llm.near_dedup import one_of_each_group
from cardlens.llm.packing import packed_documents
from cardlens.llm.quality import good_documents
from cardlens.llm.scratch import stored


def _measured_again(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass their own rules and those of their host."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return _measured_again(documents_without_repeats(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the words that the mix of sources takes of them."""
    return _measured_again(mixed_documents(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixture", source_mixture),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

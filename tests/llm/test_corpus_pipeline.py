from collections import Counter

import pytest

import corpus_pipeline
from cardlens.llm.scratch import stored


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_documents_table_until_packing(spark, data_root, folder):
    first = docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_root), "stage")
        assert docs.dtypes == first.dtypes
        rows = docs.select("doc_id", "n_chars", "text").collect()
        assert all(r.n_chars == len(r.text) for r in rows) or name in ("quality rules", "near dedup")
        counts[name] = len(rows)
    assert first.count() > counts["quality rules"] >= counts["line dedup"] > counts["near dedup"] >= counts["source mixture"] > 0


def test_run_packs_what_is_left(spark, data_root):
    sizes = Counter()
    for piece in corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect():
        sizes[piece.sequence_id] += piece.length
    assert max(sizes.values()) == 4096
    assert all(n == 4096 or n & (n - 1) == 0 for n in sizes.values())


def test_empty_table(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

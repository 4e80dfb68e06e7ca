from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlens.llm.mixing import document_sizes, mixed_documents, mixed_sources, permuted, source_targets


def levelled(sizes, weights=(3, 1, 2)):
    """Targets by repeated sharing, as a plain loop."""
    names = sorted((s for s in sizes if s is not None), key=str) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), set()
    while True:
        open_weight = sum(weight[s] for s in names if s not in full)
        above = {s for s in names if s not in full and left * weight[s] / open_weight > 2 * sizes[s]}
        if not above:
            return {s: 2 * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        full |= above
        left -= sum(2 * sizes[s] for s in above)


@pytest.fixture
def docs(spark, tmp_path):
    # Made-up texts: one source holds most words, one is tiny, one has no words.
    rows = [(i, "src" + "bigéz"[i % 5] if i % 3 else "big", f"w{i} v\n" * (1 + i * 37 % 400), 1) for i in range(900)]
    rows += [(1000, "tiny", "a few words", 1), (1001, "none", None, 1), (1002, "none", "", 1), (1003, None, "x y z " * 500, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, target int")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    return frame


def test_targets_equal_repeated_sharing(docs):
    sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += len((row.text or "").split())
    found = {r.source: r.target for r in source_targets(document_sizes(docs)).collect()}
    assert found == pytest.approx(levelled(sizes))


def test_mix_meets_targets_within_limits(spark, docs, tmp_path):
    rows = mixed_sources(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, rel=0.02, abs=130)
    assert sorted(rows) == sorted(mixed_sources(spark, str(tmp_path)).collect())


def test_texts_hold_the_taken_words(spark, docs, tmp_path):
    taken = {r.doc_id: r.taken for r in mixed_sources(spark, str(tmp_path)).collect() if r.taken}
    found = mixed_documents(docs)
    assert found.columns == docs.columns
    original = {r.doc_id: Counter((r.text or "").split()) for r in docs.collect()}
    mixed = {r.doc_id: Counter(r.text.split()) for r in found.collect()}
    assert {d: sum(c.values()) for d, c in mixed.items()} == taken
    assert all(set(c) <= set(original[d]) for d, c in mixed.items())


def test_permutations_hit_every_number_once_and_leave_no_pattern(spark):
    sizes = [1, 2, 3, 7, 64, 1000]
    rows = spark.createDataFrame([(n, i) for n in sizes for i in range(n)], "size long, i long")
    found = {n: {key: [0] * n for key in (1, 2)} for n in sizes}
    for key in (1, 2):
        for r in rows.select("size", "i", permuted(F.col("i"), F.col("size"), F.lit(key)).alias("to")).collect():
            found[r["size"]][key][r.i] = r.to
    assert all(sorted(order) == list(range(n)) for n, keys in found.items() for order in keys.values())
    assert found[1000][1] != found[1000][2]
    steps = Counter((b - a) % 1000 for a, b in zip(found[1000][1], found[1000][1][1:]))
    assert max(steps.values()) < 10
    # The first tenth of a pass takes blocks from all over the source, some close together.
    assert len({place // 100 for place in found[1000][1][:100]}) == 10
    assert 1 in {b - a for a, b in zip(sorted(found[1000][1][:100]), sorted(found[1000][1][:100])[1:])}


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0

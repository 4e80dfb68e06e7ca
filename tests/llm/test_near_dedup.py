import random
import re
from itertools import combinations

import numpy as np
import pytest

from cardlens.llm.near_dedup import components, most_differing_bits, near_duplicates, one_of_each_group, sketches


def shingle_set(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if len(found) >= n else {tuple(found)} - {()}


def by_hand(rows, n):
    sets = {d: shingle_set(t, n) for d, t in rows}
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {d: (len(sets[d]), root(d)) for d in sets}


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: groups whose members drift apart, copies, and texts around the threshold.
    draw, texts = random.Random(3), []
    for _ in range(25):
        text = [f"w{draw.randrange(2000)}" for _ in range(draw.choice([5, 30, 120, 400]))]
        for _ in range(draw.choice([1, 2, 9])):
            texts.append(" ".join(text))
            for _ in range(draw.randrange(1 + len(text) // 18)):
                text[draw.randrange(len(text))] = f"v{draw.randrange(2000)}"
    texts += ["Same Copy é"] * 30 + ["same\tcopy \n é", "same copy É", "one", "ONE", "one two", "", " ", None, "a b a b a b", "b a b a"]
    draw.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_all_pairs_compared(spark, rows, words):
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, bucket int").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words).collect()}
    assert found == by_hand(rows, words)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, kept int")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {group for _, group in by_hand(rows, 5).values()}
    assert one_of_each_group(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(101, 100)], "a long, b long")
    assert {(r.vertex, r.component) for r in components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_sketches_of_similar_sets_stay_below_the_limit():
    draw = np.random.default_rng(1)
    first = draw.integers(0, 2**32, (4000, 200), np.uint32)
    for similarity, share in ((0.8, 0.0), (0.3, 0.99)):
        second = np.where(draw.random(first.shape) < similarity, first, draw.integers(0, 2**32, first.shape, np.uint32))
        bits = np.unpackbits((sketches(first) ^ sketches(second)).view(np.uint8), axis=1).sum(axis=1)
        assert (bits > most_differing_bits(0.8, 200)).mean() >= share
        assert share or (bits <= most_differing_bits(0.8, 200)).all()

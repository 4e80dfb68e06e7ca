import re
from collections import Counter, defaultdict

import numpy as np

from cardlens.llm.source_audit import compared_sources, gallop, source_divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([v or "" for v in row] for row in rows):
        found = [t.translate(LOWER) for t in re.findall(TERM, text)]
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def prices(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        priced, whole = {s: prices(c) for s, c in sources.items()}, prices(sum(sources.values(), Counter()))
        for s, own in priced.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), o) for o, other in priced.items() if o != s]
            terms = [(whole[t] - own[t], t) for t in kept if sources[s][t] and own[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda r: (r[0], r[1].encode()))[:most]
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return out


def test_equals_the_definition_on_odd_rows(spark):
    rng = np.random.default_rng(3)
    words = ["the", "The", "É", "été", "x1y", "naïve", "ÉTÉ", "a-b", "😀", "zz"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 12))), str(rng.choice(["en", "fr"])), f"s{rng.integers(0, 5)}") for _ in range(120)]
    # Made-up odd rows: nulls, no terms at all, a long text, repeated rows, a source of its own.
    rows += [(None, None, None), ("", "en", "empty"), ("12 ! [", "xx", "alone"), ("the zz " * 20_000, "en", "s1"), rows[0], rows[0], ("the", None, "s1")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    got = compared_sources(df, 4, 3)
    assert {tuple(r) for r in got.collect()} == by_hand(rows, 4, 3)


def test_equals_the_definition_on_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert {tuple(r) for r in source_divergence(spark, f"{data_root}/sf0.001").collect()} == by_hand(rows, 30, 50)


def test_empty_table(spark):
    assert compared_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_gallop_finds_the_places_of_a_binary_search():
    rng = np.random.default_rng(1)
    for few, many in ((0, 5), (3, 0), (10, 5000), (3000, 4000)):
        few, many = (np.unique(rng.integers(0, 10_000, n)) for n in (few, many))
        assert (gallop(few, many, 16) == np.searchsorted(many, few)).all()

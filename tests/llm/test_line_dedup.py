import random

from cardlens.llm.line_dedup import documents_without_repeats, without_repeats


def by_hand(rows):
    """Texts after removal, window by window in order of place."""
    seen, left = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            left[doc_id] = None
            continue
        lines = text.split("\n")
        places = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for a, b, c in zip(places, places[1:], places[2:], strict=False):
            window = tuple(lines[i].strip() for i in (a, b, c))
            if window in seen:
                gone |= set(range(a, c + 1))
            seen.setdefault(window, (doc_id, a))
        left[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return left


def test_equals_a_plain_removal(spark):
    # Made-up texts from few lines, so that windows repeat within and across documents.
    draw = random.Random(5)
    lines = ["a b", "c", " a b ", "", "d é", "e", "f", "  ", "g", "h", "i", "j"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(0, 14)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "same\n" * 60), (204, "same\n" * 60), (205, "x\ny\nz\n" * 40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, window int")
    found = {r.document.doc_id: (r.text, r.n_lines, r.removed_lines) for r in without_repeats(docs).collect()}
    expected = by_hand(rows)
    assert {d: t for d, (t, _, _) in found.items()} == expected
    assert all(n - gone == len(t.split("\n")) for t, n, gone in found.values() if t)


def test_shared_passage_stays_once_and_clean_text_stays(spark):
    passage = "\n".join(f"line {i} of a shared passage" for i in range(8))
    rows = [(i, f"own start {i}\n{passage}\nown end {i}", i) for i in range(50)] + [(90, passage, 0), (91, "clean\ntext\nhere\nall own", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tie int")
    found = {r.doc_id: r.text for r in documents_without_repeats(docs).collect()}
    assert found[0] == rows[0][1] and found[91] == rows[-1][1]
    assert all(found[i] == f"own start {i}\nown end {i}" for i in range(1, 50))
    assert 90 not in found


def test_repeated_rows_stay_alike_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\nd")], "doc_id long, text string")
    assert sorted((r.document.doc_id, r.text) for r in without_repeats(docs).collect()) == [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d")]
    assert documents_without_repeats(docs.where("false")).count() == 0


def test_long_passages_on_one_or_two_lines_stay_once(spark):
    # Made-up passages of 51, 2 x 26 and 50 words.
    one, half, other, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 51), ("b", 26), ("c", 26), ("d", 50)))
    rows = [(1, one), (2, f"{half}\n\n{other}"), (3, short), (4, one), (5, f"own\n {one}\nown too"), (6, f"{half}\n{other}\nown end"), (7, f"{short}\nown"), (8, half)]
    found = {r.document.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | {4: "", 5: "own\nown too", 6: "own end"}

import re
from collections import Counter

import pytest

from cardlens.llm.quality import good_documents, judged, measured

GAP = r"[^\x20\x09-\x0D]+"


def by_hand(text):
    text = text or ""
    words = re.findall(GAP, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search(GAP, line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed


# Texts made up for the tests.
PLAIN = " ".join(f"w{i}" for i in range(40))
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "x " * 9, "x " * 500, PLAIN, PLAIN + "\n" + PLAIN,
    PLAIN + " " + " ".join(f"w{i}" for i in range(9)), "a b é😀 # $ <b>\n\n a \na\n a ", "l1\nl1\n\nl1\nl2\n" + PLAIN,
    " ".join(f"w{i % 11} v{i % 7}" for i in range(300)), "\x0b\x0c" + PLAIN + "\r\n" + PLAIN[:30],
]


def test_figures_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, n_words int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in measured(docs).collect():
        assert tuple(row[n] for n in names) == by_hand(TEXTS[row.document.doc_id]), row.document.doc_id


@pytest.fixture
def hosts(spark):
    bad, good = [("junk", "short")] * 60, [("junk", PLAIN)] * 3
    usual = [(f"h{i % 20}", PLAIN if i % 10 else "short") for i in range(400)]
    small = [("tiny", "short"), ("tiny", PLAIN), (None, PLAIN), (None, "short")]
    rows = [(i, t, h, True) for i, (h, t) in enumerate(bad + good + usual + small)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean")


def test_a_failing_host_takes_all_its_documents(hosts):
    rows = judged(measured(hosts)).collect()
    assert len(rows) == hosts.count()
    for row in rows:
        expected = row.document.text == PLAIN and row.document.source != "junk"
        assert row.kept == expected, row


def test_kept_documents_have_their_own_columns(hosts):
    found = good_documents(hosts)
    assert found.columns == hosts.columns
    assert found.count() == 360 + 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert good_documents(empty).count() == 0

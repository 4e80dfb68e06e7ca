import random

import pytest
from tokenizers import Tokenizer

from cardlens.llm.encoding import tokenizer_file
from cardlens.llm.token_counts import counted, edited_token_counts, recounted

PATH = tokenizer_file("byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, edits array<struct<start: int, end: int, replacement: string>>"


def applied(text, edits):
    text = text or ""
    for edit in edits or ():
        if edit:
            start = min(max(edit[0] or 0, 0), len(text))
            end = min(max(edit[1] or 0, start), len(text))
            text = text[:start] + (edit[2] or "") + text[end:]
    return text


@pytest.fixture(scope="module")
def rows():
    # Made-up texts and edits: in words, at word ends, over whole texts and beyond them.
    draw = random.Random(8)
    parts = ["word", " ", "  ", "\n\n", "é", "'s", ",", " the", "日本", "12", " 3", " ", "x" * 30, "", "́", "?!"]
    out = []
    for i in range(220):
        text = "".join(draw.choices(parts, k=draw.choice([0, 3, 40, 900])))
        edits = []
        for _ in range(draw.randint(0, 8)):
            start = draw.randint(0, len(text) + 3)
            size = draw.choice([0, 0, 1, 5, 60, 2000])
            edits.append((start, start + size, "".join(draw.choices(parts, k=draw.choice([0, 1, 4, 30])))))
        out.append((i, text, edits))
    large = " ".join(f"w{i}" for i in range(3000))
    out += [(900, None, [(0, 5, "new text")]), (901, "a b", None), (902, "a b", [None, (None, None, None), (1, 2, None)])]
    return out + [(903, "a b", [(1, 1, large), (2000, 9000, ""), (7, 7, large), (0, 10**6, "")]), (904, large, [(6, 6, "Z")])]


def test_counts_equal_encoding_the_edited_texts(spark, rows):
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    size = lambda text: len(plain.encode(text, add_special_tokens=False))
    found = {r.doc_id: r for r in edited_token_counts(spark.createDataFrame(rows, SCHEMA), PATH).collect()}
    for doc_id, text, edits in rows:
        new = applied(text, edits)
        row = found[doc_id]
        assert (row.tokens_before, row.n_tokens, row.n_characters) == (size(text or ""), size(new), len(new)), doc_id
    assert found[904].encoded_characters < 400


def test_kept_trees_take_further_edits(spark, rows):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(rows, SCHEMA).select(F.struct("doc_id").alias("document"), "text", "edits")
    once = recounted(counted(docs, PATH), PATH)
    again = once.drop("tokens_before", "n_tokens", "encoded_characters").withColumn(
        "edits", F.array(F.struct(F.lit(3).alias("start"), F.lit(4).alias("end"), F.lit(" more").alias("replacement")))
    )
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    texts = {d: applied(applied(t, e), [(3, 4, " more")]) for d, t, e in rows}
    for row in recounted(again, PATH).collect():
        assert row.text == texts[row.document.doc_id]
        assert row.n_tokens == len(plain.encode(row.text, add_special_tokens=False))


def test_empty_table(spark):
    assert edited_token_counts(spark.createDataFrame([], SCHEMA), PATH).count() == 0

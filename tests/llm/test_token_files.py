import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardlens.llm.encoding import TextEncoder, tokenizer_file
from cardlens.llm.scratch import new_folder
from cardlens.llm.token_blocks import decode_page, encode_page
from cardlens.llm.token_files import read_token_files, write_token_files

# Texts made up for the tests: white space, accents and marks in odd places.
ODD_TEXTS = [
    "", " ", "a  b\n\n c\t\td ", "naïve café d'été it's IT'S  ", "x  y  z　 q", "日本語 テスト 12345 6",
    "<|endoftext|> hi", "hi <|endoftext|> there", "a<|startoftext|><|endoftext|>.b <|endof", "text|> x", " ́a é b", "Σας ΟΔΟΣ x", "\r\n\r\nab \x1c c", "a" * 3000 + " b", "# # #",
    "é, ñ. ×, ÷; ß! ſ? it's (a) \"b\"-c 3,5 x_y e\u0301, ...a, ,a", "ˈa. ˈ, ͡, ǀ, 1² ²,",
]


@pytest.mark.parametrize("special", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name, special):
    import pyarrow as pa

    plain = Tokenizer.from_file(tokenizer_file(name))
    plain.encode_special_tokens = not special
    texts = pa.array([None, *ODD_TEXTS, *ODD_TEXTS]).slice(1)
    ids, counts = TextEncoder(tokenizer_file(name), special).encode(texts)
    expected = [e.ids for e in plain.encode_batch(texts.to_pylist(), add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700), st.data())
def test_page_round_trip(ids, data):
    page = encode_page(np.array(ids, np.uint32))
    assert decode_page(page).tolist() == ids
    first = data.draw(st.integers(0, len(ids)))
    last = data.draw(st.integers(first, len(ids)))
    assert decode_page(page, first, last).tolist() == ids[first:last]


def test_files_hold_every_document_in_order(spark):
    texts = [None, *ODD_TEXTS, "same text", "same text"]
    rows = [(i * 7 % 101, t, "clash") for i, t in enumerate(texts)] + [(5, "a repeated id", "x"), (5, "a repeated id", "x")]
    folder = new_folder(spark, "test-token-files")
    path = tokenizer_file("byte_bpe_50k.json")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3), folder, path)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(path)
    start = 0
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    for row in found:
        ids = np.frombuffer(bytes(row.ids), "<u4").tolist()
        assert row.start == start and row.n_tokens == len(ids) and ids[-1] == 2
        assert ids[:-1] in [plain.encode(t or "", add_special_tokens=False).ids for d, t, _ in rows if d == row.doc_id]
        start += row.n_tokens


def test_empty_table(spark):
    folder = new_folder(spark, "test-token-files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_file("byte_bpe_50k.json"))
    assert read_token_files(spark, folder).count() == 0


def test_checksum_matches_zlib(spark):
    from pyspark.sql import functions as F

    data = np.arange(5, dtype="<u4").tobytes()
    assert spark.createDataFrame([(bytearray(data),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(data)

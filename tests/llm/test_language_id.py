import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlens.llm.encoding import tokenizer_file
from cardlens.llm.language_id import Lattice, Pieces, distinct_words, document_languages, fitted, piece_vocabulary, predicted

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def all_cuts(word, chance):
    """Probability of a word, and expected uses of each piece, over every segmentation."""
    if not word:
        return [(1.0, ())]
    return [
        (p * chance[word[:n]], (word[:n], *rest)) for n in range(1, len(word) + 1) if word[:n] in chance for p, rest in all_cuts(word[n:], chance)
    ]


def test_forward_pass_and_expected_uses_sum_over_all_cuts():
    words = [b"abcab", b"a", b"cab", b"bbb"]
    pieces = [b"a", b"b", b"c", b"ab", b"bc", b"cab", b"bb"]
    vocabulary, names = Pieces(pieces), sorted(pieces)
    probabilities = np.random.default_rng(0).random((len(pieces), 2))
    sizes = np.array([len(w) for w in words])
    lattice = Lattice(np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes, vocabulary)
    counts = np.array([[1.0, 0], [2, 5], [0, 3], [4, 1]])
    uses = np.zeros_like(probabilities)
    for language in range(2):
        chance = dict(zip(names, probabilities[:, language], strict=True))
        for i, word in enumerate(words):
            cuts = all_cuts(word, chance)
            total = sum(p for p, _ in cuts)
            assert np.exp(lattice.forward(np.log(probabilities))[lattice.last[i], language]) == pytest.approx(total)
            for p, cut in cuts:
                for piece in cut:
                    uses[names.index(piece), language] += counts[i, language] * p / total
    assert lattice.expected_pieces(np.log(probabilities), counts) == pytest.approx(uses)


def test_long_words_and_pieces_are_summed_whole():
    # Made-up words: one of 9,000 letters, and one that is itself a piece.
    texts = pa.array(["abc" * 3000 + " donaudampfschifffahrt", "ab"])
    words = distinct_words(texts)
    assert sorted(words.sizes.tolist()) == [2, 21, 9000]
    chance = {b"a": 0.1, b"b": 0.2, b"ab": 0.05, b"abcabcabcabc": 0.3, b"donaudampfschifffahrt": 0.25} | {bytes([c]): 0.001 for c in b"cdefhimnoprstu"}
    names = sorted(chance)
    lattice = Lattice(words.data, words.starts, words.sizes, Pieces(names))
    found = lattice.forward(np.log([[chance[p]] for p in names]))[lattice.last, 0]
    text = words.data.tobytes()
    for start, size, log in zip(words.starts, words.sizes, found, strict=True):
        word, sums = text[start : start + size], [Fraction(1)]
        for end in range(1, size + 1):
            ways = (sums[end - len(p)] * Fraction(c) for p, c in chance.items() if len(p) <= end and word[end - len(p) : end] == p)
            # Rounded to 200 binary digits, which keeps the fractions short.
            total = sum(ways)
            shift = total.denominator.bit_length() - total.numerator.bit_length() + 200
            sums.append(Fraction(int(total * 2**shift), 2**shift))
        exact = sums[-1]
        assert log == pytest.approx(math.log(exact.numerator) - math.log(exact.denominator), rel=1e-9)


def test_held_out_accuracy(spark, data_root):
    found = document_languages(spark, f"{data_root}/sf0.01").alias("f")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL")
    assert rows.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_odd_rows_and_no_labels(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "le chat et le chien", "en" if i % 2 else "fr") for i in range(40)]
    model = fitted(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file(VOCABULARY))
    assert model.languages == ["en", "fr"] and len(model.vocabulary) == len(piece_vocabulary(tokenizer_file(VOCABULARY)))
    odd = [(1, None, 1), (2, "", 1), (3, "12 — 34 !", 1), (4, "THE DOG", 1), (5, "chien" * 2000, 1), (5, "chien" * 2000, 1)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score int")
    found = sorted((r.document.doc_id, r.lang_pred) for r in predicted(docs, model).collect())
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "fr"), (5, "fr")]
    assert all(0 <= r.score <= 1 for r in predicted(docs, model).collect())
    unlabelled = fitted(spark.createDataFrame([], "doc_id long, text string, lang string"), tokenizer_file(VOCABULARY))
    assert {r.lang_pred for r in predicted(docs, unlabelled).collect()} == {"und"}

"""Language of a text by unigram models over a fixed vocabulary of word pieces.

Each language gives every piece of a public tokenizer's vocabulary a
probability. A word can be cut into pieces in many ways. Its probability is the
sum over all of them, which a forward pass along the word's bytes adds up, so no
single segmentation is preferred. A text is scored by the words' log
probabilities in each language.

The piece probabilities are fitted by expectation maximisation on words of
labelled documents, ``TRAINING_DOCUMENTS`` of each language or so; more would
hardly change them. Prediction reads every text whole.

Words and pieces may have any length. Chances are kept as logarithms, so a word
of many thousand letters, as in scripts without spaces, does not vanish.

Defined cases: a text that is null or has no letter is ``und`` with score 0, as
is every text when no document is labelled. Ties go to the language first in
code-point order. Repeated rows are predicted alike. An empty table gives an
empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.encoding import tokenizer_file
from cardlens.llm.scratch import stored

UNKNOWN = "und"
#: Expected number of labelled documents of each language that the model is fitted to.
TRAINING_DOCUMENTS = 4_000
ROUNDS = 3
#: Count that every piece has in every language besides what is found.
PRIOR_COUNT = 0.1
SLICE_BYTES = 4 << 20


class Pieces:
    """A set of word pieces, numbered in byte order, that can be followed byte by byte.

    ``steps`` holds, sorted, 256 times the number of a beginning plus the byte
    that follows it; ``ends`` the beginning that this makes, and ``found`` the
    number of the piece that it is, or -1.
    """

    def __init__(self, pieces: Iterable[bytes]):
        ordered = sorted(set(pieces))
        self.lengths = np.array([len(p) for p in ordered])
        beginnings, steps = {b"": 0}, []
        for piece in ordered:
            for size in range(1, len(piece) + 1):
                if piece[:size] not in beginnings:
                    steps.append(beginnings[piece[: size - 1]] * 256 + piece[size - 1])
                    beginnings[piece[:size]] = len(beginnings)
        numbers = np.full(len(beginnings), -1)
        numbers[[beginnings[p] for p in ordered]] = np.arange(len(ordered))
        order = np.argsort(steps)
        self.steps, self.ends = np.array(steps)[order], order + 1
        self.found = numbers[self.ends]

    def __len__(self) -> int:
        return len(self.lengths)


def piece_vocabulary(path: str) -> Pieces:
    """The letters-only pieces of a rank file in lower case, and all single bytes."""
    found = {bytes([b]) for b in range(1, 256)}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0]).strip().lower()
            if piece and all(b >= 128 or 97 <= b <= 122 for b in piece):
                found.add(piece)
    return Pieces(found)


@dataclass
class Words:
    """The distinct words of some texts."""

    data: np.ndarray  # their bytes, end to end
    starts: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray  # for each word of the texts, its number here
    before: np.ndarray  # words before each text


def distinct_words(texts: pa.Array) -> Words:
    """Runs of ASCII letters and non-ASCII characters, in lower case."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = (data >= 128) | ((data >= 97) & (data <= 122))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins_text = np.zeros(len(data) + 1, bool)
    begins_text[bounds] = True
    first |= inside & begins_text[:-1]
    starts = np.flatnonzero(first)
    kept = np.cumsum(inside) - inside
    offsets = np.append(kept[starts], inside.sum())
    coded = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])]
    ).dictionary_encode()
    distinct = coded.dictionary
    ends = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
    return Words(
        np.frombuffer(distinct.buffers()[2] or b"", np.uint8)[: ends[-1]], ends[:-1], np.diff(ends), coded.indices.to_numpy(), np.searchsorted(starts, bounds)
    )


class Lattice:
    """All cuts of some words, which lie end to end in ``data``, into vocabulary pieces.

    A node stands for a place in a word, so a word has one more than bytes. An
    edge is a piece between two nodes. Edges are sorted by how far into their
    word they start; those that start equally far end in different nodes.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Pieces):
        self.first = starts + np.arange(len(starts))
        self.last = self.first + sizes
        self.nodes = len(data) + len(starts)
        self.pieces = len(vocabulary)
        word = np.repeat(np.arange(len(starts)), sizes)
        room = (starts + sizes)[word] - np.arange(len(data))
        at, beginning, size, edges = np.arange(len(data)), np.zeros(len(data), np.int64), 0, []
        while len(at):
            step = beginning * 256 + data[at + size]
            size += 1
            place = np.minimum(np.searchsorted(vocabulary.steps, step), len(vocabulary.steps) - 1)
            known = vocabulary.steps[place] == step
            at, place = at[known], place[known]
            whole = vocabulary.found[place] >= 0
            edges.append((at[whole], np.full(int(whole.sum()), size), vocabulary.found[place[whole]]))
            longer = room[at] > size
            at, beginning = at[longer], vocabulary.ends[place[longer]]
        at, size, piece = (np.concatenate(part) for part in zip(*edges, strict=True)) if edges else np.zeros((3, 0), np.int64)
        offset = at - starts[word[at]]
        order = np.argsort(offset, kind="stable")
        self.start = (at + word[at])[order]
        self.end = self.start + size[order]
        self.piece = piece[order]
        bounds = np.cumsum(np.bincount(offset)).tolist()
        self.steps = [slice(a, b) for a, b in zip([0, *bounds], bounds)]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """For each node and language, the logarithm of the summed probability of all ways from the word's start.

        ``chances`` holds the logarithm of each piece's probability in each language.
        """
        sums = np.full((self.nodes, chances.shape[1]), -np.inf)
        sums[self.first] = 0
        for step in self.steps:
            end = self.end[step]
            sums[end] = np.logaddexp(sums[end], sums[self.start[step]] + chances[self.piece[step]])
        return sums

    def expected_pieces(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in each language, with ``counts`` of each word and language."""
        ahead, back = self.forward(chances), np.full((self.nodes, chances.shape[1]), -np.inf)
        with np.errstate(divide="ignore"):
            back[self.last] = np.log(counts) - ahead[self.last]
        for step in reversed(self.steps):
            # Pieces that start in the same node are added up one after the other.
            np.logaddexp.at(back, self.start[step], back[self.end[step]] + chances[self.piece[step]])
        uses = np.zeros_like(chances)
        for language in range(uses.shape[1]):
            through = np.exp(ahead[self.start, language] + chances[self.piece, language] + back[self.end, language])
            uses[:, language] = np.bincount(self.piece, through, self.pieces)
        return uses


@dataclass
class LanguageModel:
    """Languages, and the logarithm of each vocabulary piece's probability in each of them."""

    languages: list[str]
    vocabulary: Pieces
    chances: np.ndarray


def fitted(labelled: DataFrame, vocabulary_path: str, documents: int = TRAINING_DOCUMENTS, rounds: int = ROUNDS) -> LanguageModel:
    """Fit piece probabilities to labelled documents (doc_id, text, lang)."""
    vocabulary = piece_vocabulary(vocabulary_path)
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], vocabulary, np.zeros((len(vocabulary), 0)))
    number = F.create_map(*[F.lit(x) for pair in enumerate(languages) for x in reversed(pair)])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, documents / sizes[lang])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(draw < share[F.col("lang")]).select("text", number[F.col("lang")].alias("language"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch["language"].to_numpy()
            for row, found in word_slices(batch["text"]):
                own = np.repeat(language[row : row + len(found.before) - 1], np.diff(found.before)).astype(np.int64)
                pairs, n = np.unique(found.codes * len(languages) + own, return_counts=True)
                word = pairs // len(languages)
                text = found.data.tobytes()
                ends = found.starts + found.sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array([text[found.starts[w] : ends[w]] for w in word], pa.binary()), pa.array((pairs % len(languages)).astype(np.int32)), pa.array(n)],
                    names=["word", "language", "n"],
                )

    words = stored(
        chosen.mapInArrow(count, "word binary, language int, n long").groupBy("word", "language").agg(F.sum("n").alias("n")), "labelled-words"
    )
    # At first, a piece's probability falls with the square of what its bytes would have by themselves.
    chances = np.repeat(-np.log(len(vocabulary) * vocabulary.lengths)[:, None], len(languages), axis=1)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], now: np.ndarray = chances) -> Iterator[pa.RecordBatch]:
            uses = np.zeros_like(now)
            for batch in batches:
                if not len(batch):
                    continue
                ends = np.frombuffer(batch["word"].buffers()[1], np.int32)[batch["word"].offset :][: len(batch) + 1].astype(np.int64)
                data = np.frombuffer(batch["word"].buffers()[2], np.uint8)[ends[0] : ends[-1]]
                counts = np.zeros((len(batch), len(languages)))
                counts[np.arange(len(batch)), batch["language"].to_numpy()] = batch["n"].to_numpy()
                uses += Lattice(data, ends[:-1] - ends[0], np.diff(ends), vocabulary).expected_pieces(now, counts)
            piece, language = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(language.astype(np.int32)), pa.array(uses[piece, language])], names=["piece", "language", "uses"]
            )

        uses = np.full(chances.shape, PRIOR_COUNT)
        # At most a row per piece and language.
        for r in words.mapInArrow(expect, "piece long, language int, uses double").groupBy("piece", "language").agg(F.sum("uses").alias("uses")).collect():
            uses[r["piece"], r["language"]] += r["uses"]
        chances = np.log(uses / uses.sum(axis=0))
    return LanguageModel(languages, vocabulary, chances)


def word_slices(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """``distinct_words`` of runs of texts of bounded size, with the first row of each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_BYTES, side="right")))
        yield row, distinct_words(texts.slice(row, end - row))
        row = end


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability among the model's languages, to the documents."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for _, words in word_slices(batch["text"]):
                lattice = Lattice(words.data, words.starts, words.sizes, model.vocabulary)
                logs = lattice.forward(model.chances)[lattice.last]
                sums = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs[words.codes], axis=0)])[words.before]
                likelihood = np.diff(sums, axis=0)
                likelihood -= likelihood.max(axis=1, keepdims=True)
                best.append(likelihood.argmax(axis=1))
                scores.append(1 / np.exp(likelihood).sum(axis=1))
            if best:
                names = pa.array(model.languages).take(pa.array(np.concatenate(best)))
                columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "text"]
                yield pa.RecordBatch.from_arrays([*columns, names, pa.array(np.concatenate(scores))], names=["document", "has_letter", "lang_pred", "score"])

    shaped = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), "text"
    )
    schema = shaped.drop("text").schema.add("lang_pred", "string").add("score", "double")
    if model.languages:
        shaped = shaped.mapInArrow(predict, schema)
    else:
        shaped = shaped.select("document", F.lit(False).alias("has_letter"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return shaped.select(
        "document",
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict all documents' languages by a model of three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    )
    model = fitted(docs.where("lang IS NOT NULL AND NOT held_out"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return predicted(docs.select("doc_id", "held_out", "text"), model).select("document.doc_id", "document.held_out", "lang_pred", "score")

"""Token counts that follow edits without encoding whole texts again.

Each document has a segment tree. Its leaves are runs of pre-tokens with their
characters and tokens, and every node above has the sums of what lies below. An
edit walks down to the leaves that it touches. Only their text is encoded anew,
with a neighbour where the edit changed the context at the boundary, and the
sums above are updated. A leaf that has grown large is split again.

Defined cases: null texts count as empty ones. Edits apply in their order, to
the text as it then is; positions beyond its end mean the end, null positions
mean 0, and a null replacement is empty. Documents without edits (null or no
entries) keep their trees. Repeated rows are counted one by one. Empty tables
give empty results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cardlens.llm.encoding import text_encoder

#: Pre-token runs of a fresh leaf, and characters from which a leaf is split.
LEAF_PIECES = 32
LARGE_LEAF = 4096


def sum_tree(leaves: np.ndarray) -> np.ndarray:
    """A heap of sums: node i has the children 2i and 2i + 1, node 1 the total, the last half the leaves."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        tree[width : 2 * width] = tree[2 * width : 4 * width].reshape(-1, 2).sum(axis=1)
    return tree


def safe_boundary(before: str, after: str) -> bool:
    """Whether no pre-token can span the end of ``before`` and the start of ``after``."""
    return after[0] in " \t\n\x0b\f\r" and ("!" <= before[-1] <= "~" or "À" <= before[-1] <= "߿")


class CountedText:
    """A text with its segment tree."""

    def __init__(self, text: str, characters: np.ndarray, tokens: np.ndarray, count: Callable[[str], int], split: Callable[[str], tuple]):
        self.text, self._count, self._split = text, count, split
        self.characters, self.tokens = np.array(characters, np.int64), np.array(tokens, np.int64)
        #: Characters that were encoded again so far.
        self.encoded = 0

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position (or the last one that is not empty), and where it begins."""
        node, start, width = 1, 0, len(self.characters) // 2
        position = min(position, int(self.characters[1]) - 1)
        while node < width:
            node *= 2
            if position >= start + self.characters[node]:
                start += int(self.characters[node])
                node += 1
        return node, start

    def _set(self, node: int, characters: int, tokens: int) -> None:
        more = characters - self.characters[node], tokens - self.tokens[node]
        while node:
            self.characters[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from ``start`` up to ``end``."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        new = self.text[:start] + replacement + self.text[end:]
        grown = len(new) - len(self.text)
        if not self.text:
            first, last, lo, hi = len(self.characters) // 2, len(self.characters) // 2, 0, 0
        else:
            first, lo = self._leaf_at(start)
            last, hi = self._leaf_at(max(end - 1, start))
            hi += int(self.characters[last])
            # Where the edit reached a boundary, its other side may belong to the same pre-token now.
            while lo > 0 and (hi + grown <= lo or not safe_boundary(new[lo - 1], new[lo])):
                first, lo = self._leaf_at(lo - 1)
            while hi < len(self.text) and (hi + grown <= lo or not safe_boundary(new[hi + grown - 1], new[hi + grown])):
                last, begin = self._leaf_at(hi)
                hi = begin + int(self.characters[last])
        region = new[lo : hi + grown]
        self.text = new
        self.encoded += len(region)
        if len(region) <= LARGE_LEAF:
            for node in range(first + 1, last + 1):
                if self.characters[node]:
                    self._set(node, 0, 0)
            self._set(first, len(region), self._count(region) if region else 0)
            return
        width = len(self.characters) // 2
        characters, tokens = self._split(region)
        leaves = [np.concatenate([t[width:first], own, t[last + 1 :]]) for t, own in ((self.characters, characters), (self.tokens, tokens))]
        filled = leaves[0] > 0
        self.characters, self.tokens = (sum_tree(x[filled]) for x in leaves)


def leaves_of(characters: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of runs of ``LEAF_PIECES`` pieces."""
    if not len(characters):
        return np.zeros(1, np.int64), np.zeros(1, np.int64)
    starts = np.arange(0, len(characters), LEAF_PIECES)
    return np.add.reduceat(characters, starts), np.add.reduceat(tokens, starts)


def _with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])


def counted(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Documents (``document``, ``text``, and what else they have) with the segment trees of their texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            trees: tuple[list, list] = [], []
            for rows in encoder.runs(batch["text"]):
                characters, tokens, before = encoder.piece_counts(batch["text"].slice(rows.start, len(rows)))
                for lo, hi in zip(before[:-1], before[1:], strict=True):
                    for tree, leaves in zip(trees, leaves_of(characters[lo:hi], tokens[lo:hi]), strict=True):
                        tree.append(sum_tree(leaves))
            kind = pa.list_(pa.int64())
            yield _with_columns(batch, {"characters": pa.array(trees[0], kind), "tokens": pa.array(trees[1], kind)})

    trees = [StructField(name, ArrayType(LongType())) for name in ("characters", "tokens")]
    return docs.mapInArrow(count, StructType([*docs.schema.fields, *trees]))


def recounted(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Apply ``edits`` (array of start, end, replacement) to counted texts.

    Gives the new text and trees, ``n_tokens`` and ``tokens_before``, and how
    many characters were encoded again.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)

        def split(text: str) -> tuple[np.ndarray, np.ndarray]:
            return leaves_of(*encoder.piece_counts(pa.array([text]))[:2])

        for batch in batches:
            rows: list[tuple] = []
            for i in range(len(batch)):
                characters, tokens = (batch[c][i].values.to_numpy() for c in ("characters", "tokens"))
                text = CountedText(batch["text"][i].as_py() or "", characters, tokens, encoder.count, split)
                before = text.total
                for edit in batch["edits"][i].as_py() or ():
                    if edit is not None:
                        text.edit(edit["start"] or 0, edit["end"] or 0, edit["replacement"] or "")
                rows.append((text.text, text.characters, text.tokens, before, text.total, text.encoded))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.string(), *[pa.list_(pa.int64())] * 2, *[pa.int64()] * 3]
            names = ["text", "characters", "tokens", "tokens_before", "n_tokens", "encoded_characters"]
            yield pa.RecordBatch.from_arrays([batch["document"], *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], names=["document", *names])

    shaped = trees.select("document", "text", "characters", "tokens", "edits")
    figures = [StructField(name, LongType()) for name in ("tokens_before", "n_tokens", "encoded_characters")]
    return shaped.mapInArrow(apply, StructType([*shaped.schema.fields[:-1], *figures]))


def edited_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of documents (doc_id, text, edits) before and after their edits."""
    shaped = docs.select(F.struct("doc_id").alias("document"), "text", "edits")
    return recounted(counted(shaped, tokenizer), tokenizer).select(
        "document.doc_id", "tokens_before", "n_tokens", F.char_length("text").cast("long").alias("n_characters"), "encoded_characters"
    )

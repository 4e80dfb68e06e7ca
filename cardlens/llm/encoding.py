"""Token ids of many texts, encoding each distinct word once.

A text is cut before white space that follows a letter, digit or mark, and
before marks that follow a letter or digit. No pre-token of the supported
tokenizers crosses such a cut, and none of their patterns looks back, so the
ids of the pieces, joined, are the ids of the text. Natural text repeats its words, so most pieces come from a cache.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of text handled at once, to bound the memory of the index arrays.
SLICE_BYTES = 4 << 20
#: Known words from which a Python worker begins anew with those that it meets again; about 200 bytes each.
CACHED_WORDS = 150_000
#: Longer pieces are rare and large, so they are encoded but not kept.
CACHED_BYTES = 64

SPACE, VISIBLE, LETTER, MARK = 1, 2, 4, 8
#: What an ASCII byte is, and what a character is that begins with a certain lead byte.
BYTE_KINDS = np.array(
    [SPACE * (b == 32 or 9 <= b <= 13) | (VISIBLE | (LETTER if chr(b).isalnum() else MARK)) * (32 < b < 127) for b in range(256)], np.uint8
)
LEAD_KINDS = np.array([VISIBLE * (0xC3 <= b <= 0xDF) | LETTER * (0xC3 <= b <= 0xC9) for b in range(256)], np.uint8)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 ``data``, whether a cut before it leaves all ids as they are.

    That holds before white space that follows a printable ASCII character or a
    two-byte character from U+00C0 on, none of which is itself white space, and
    before an ASCII mark that follows a letter or digit.
    """
    kinds = BYTE_KINDS[data]
    # A lead byte tells the kind of its two-byte character, but for the signs × and ÷ among letters.
    kinds[1:] |= LEAD_KINDS[data[:-1]]
    kinds[1:][(data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))] = VISIBLE
    cut = np.empty(len(data), bool)
    cut[:1] = True
    now, before = kinds[1:], kinds[:-1]
    np.logical_or((now & SPACE != 0) & (before & VISIBLE != 0), (now & MARK != 0) & (before & LETTER != 0), out=cut[1:])
    return cut


class TextEncoder:
    """Encodes Arrow string arrays with a ``tokenizers`` file; no special tokens are added.

    Text that spells a special token is ordinary text, unless ``special_tokens``
    asks for that token's id, as a plain call of the tokenizer gives it.
    """

    def __init__(self, path: str, special_tokens: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = not special_tokens
        spelled = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()] if special_tokens else []
        self._special = [re.compile(re.escape(token)) for token in spelled]
        # Once there are many known words, those not met again since are dropped.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > CACHED_WORDS:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        found = [known.get(p) for p in pieces]
        unknown = [i for i, ids in enumerate(found) if ids is None]
        missing = []
        for i in unknown:
            if ids := older.get(pieces[i]):
                found[i] = known[pieces[i]] = ids
            else:
                missing.append(i)
        if missing:
            encoded = self._tokenizer.encode_batch_fast([pieces[i] for i in missing], add_special_tokens=False)
            for i, one in zip(missing, encoded, strict=True):
                found[i] = ids = array("I", one.ids).tobytes()
                if len(pieces[i]) <= CACHED_BYTES:
                    known[pieces[i]] = ids
        return found

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes], np.ndarray]:
        """Bytes of the texts, bounds of texts and pieces in them, ids of each distinct piece, and each piece's number among these."""
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        cut = np.append(safe_cuts(data), True)
        for token in self._special:
            for found in token.finditer(data):
                cut[found.start() + 1 : found.end()] = False
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        return data, bounds, cuts, self._ids(coded.dictionary.to_pylist()), coded.indices.to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text (null: 0)."""
        _, bounds, cuts, ids, code = self._pieces(texts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        each = sizes[code]
        before = np.concatenate([[0], np.cumsum(each)])
        starts = (np.cumsum(sizes) - sizes)[code]
        gathered = flat[np.repeat(starts - before[:-1], each) + np.arange(before[-1])]
        return gathered, np.diff(before[np.searchsorted(cuts, bounds)])

    def piece_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters and ids of each piece of the texts, and the number of pieces before each text."""
        data, bounds, cuts, ids, code = self._pieces(texts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        return np.diff(characters[cuts]), sizes[code], np.searchsorted(cuts, bounds)

    def count(self, text: str) -> int:
        """Number of ids of one text."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def runs(self, texts: pa.Array) -> Iterator[range]:
        """Runs of rows whose texts have a bounded size together."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_BYTES, side="right")))
            yield range(row, end)
            row = end

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``encode`` over such runs: first row, ids, ids of each text."""
        for rows in self.runs(texts):
            yield rows.start, *self.encode(texts.slice(rows.start, len(rows)))


@lru_cache(maxsize=2)
def text_encoder(path: str, special_tokens: bool = False) -> TextEncoder:
    """One encoder per file and Python worker, kept between tasks."""
    return TextEncoder(path, special_tokens)

"""Pack documents into training sequences along a space-filling curve.

Every token id has a fixed random direction in a few dimensions. The mean
direction of a document's ids projects its term frequencies there, so texts
with like words lie close together. Sorting by the Hilbert key of that point
puts neighbours next to each other, and sequences are cut from the documents
laid end to end in this order. A sequence thus holds texts that fit together.

Defined cases: null and empty texts are documents of only the end id. Equal
texts lie next to each other. Rows that share a doc_id are packed one by one.
An empty table gives no pieces. Other columns of the documents do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.encoding import text_encoder, tokenizer_file
from cardlens.llm.scratch import shuffle_partitions, stored
from cardlens.llm.token_files import END_ID, with_end_ids

SEQUENCE_TOKENS = 4096
DIMENSIONS = 3
#: Bits of each coordinate.
BITS = 16
SEED = 42
#: Token bytes of one batch on the way out of a task.
BATCH_BYTES = 4 << 20

ENCODED = "doc_id long, curve_key long, tie long, n_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def token_directions(vocabulary: int, dimensions: int = DIMENSIONS, seed: int = SEED) -> np.ndarray:
    """A fixed random vector for each token id."""
    return np.random.default_rng(seed).standard_normal((vocabulary, dimensions)).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point on the Hilbert curve; ``points`` holds unsigned coordinates below 2**bits.

    From the highest bit down, the point's cell is looked up in the curve's
    present frame (a rotation of the axes and a flip), and its place among the
    2**d cells, a Gray code, gives the next d bits of the key and the next frame.
    """
    count, d = points.shape
    points = points.astype(np.int64)
    mask, keys = (1 << d) - 1, np.zeros(count, np.int64)
    flip, turn = np.zeros(count, np.int64), np.zeros(count, np.int64)

    def rotated(x: np.ndarray, by: np.ndarray) -> np.ndarray:
        """Rotate d-bit numbers to the right."""
        return (x >> by | x << (d - by)) & mask

    for bit in range(bits - 1, -1, -1):
        cell = sum((points[:, axis] >> bit & 1) << axis for axis in range(d))
        gray = rotated(cell ^ flip, turn)
        place = gray.copy()
        for shift in range(1, d):
            place ^= gray >> shift
        keys = keys << d | place
        # Where the curve enters the cell, and the axis along which it crosses it.
        before = np.maximum(place - 1 & ~1, 0)
        enter = np.where(place == 0, 0, before ^ before >> 1)
        odd = np.where(place & 1 == 1, place, np.maximum(place - 1, 0))
        along = np.zeros(count, np.int64)
        for shift in range(d):
            along += (odd & (1 << shift + 1) - 1) == (1 << shift + 1) - 1
        along = np.where(place == 0, 0, along % d)
        flip ^= rotated(enter, (d - turn) % d)
        turn = (turn + along + 1) % d
    return keys


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, special_tokens: bool = True) -> DataFrame:
    """Each document's ids, with the end id, and its place on the curve.

    Without ``special_tokens``, text that spells such a token is ordinary text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, special_tokens)
        vocabulary = max(encoder.vocabulary_size, end_id + 1)
        directions = token_directions(vocabulary)
        # Two bytes hold the ids of most vocabularies, which halves what is written and sorted.
        kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        for batch in batches:
            for row, ids, counts in encoder.slices(batch["text"]):
                ids, counts = with_end_ids(ids, counts, end_id)
                starts = np.cumsum(counts) - counts
                mean = np.stack([np.add.reduceat(axis[ids], starts) for axis in directions.T.copy()], axis=1) / counts[:, None]
                # Means of long texts are small, so the scale is widened around zero.
                place = (np.arctan(4 * mean) / np.pi + 0.5) * (2**BITS - 1)
                offsets = np.append(starts, len(ids)) * kind.itemsize
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(counts)),
                        pa.array(hilbert_keys(place.astype(np.int64))),
                        batch["tie"].slice(row, len(counts)),
                        pa.array(counts),
                        pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype(kind))]),
                    ],
                    names=["doc_id", "curve_key", "tie", "n_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")).mapInArrow(encode, ENCODED)


def packed_sequences(encoded: DataFrame, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the documents, end to end in the order of their keys, into sequences of ``tokens`` ids.

    Each partition of the order is cut apart from the others. Its last ids,
    too few for a whole sequence, go to sequences whose sizes are powers of
    two, so none needs padding.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What this worker remembers from encoding is of no use here, and in the way of the batches.
        text_encoder.cache_clear()
        rows: list[tuple] = []
        held = waiting = number = part = 0
        #: (doc_id, start, doc_tokens, ids) of pieces that no sequence has yet; views, so that nothing is copied.
        open_pieces: list[tuple[int, int, int, np.ndarray]] = []

        def close(size: int) -> None:
            """Make a sequence of the first ``size`` waiting ids."""
            nonlocal open_pieces, waiting, number, held
            at, rest = 0, []
            for doc_id, start, total, ids in open_pieces:
                take = min(len(ids), size - at)
                if take:
                    rows.append((doc_id, start, take, total, part << 33 | number, at, ids[:take]))
                if take < len(ids):
                    rest.append((doc_id, start + take, total, ids[take:]))
                at += take
            open_pieces, waiting, number, held = rest, waiting - size, number + 1, held + 4 * size

        def made() -> pa.RecordBatch:
            nonlocal rows, held
            *columns, ids = zip(*rows, strict=True)
            ends = np.cumsum([0, *columns[2]]).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(4 * ends), pa.py_buffer(np.concatenate(ids).astype("<u4"))])
            rows, held = [], 0
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], ids], names=names)

        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            for doc_id, total, data in zip(batch["doc_id"].to_pylist(), batch["n_tokens"].to_pylist(), batch["ids"], strict=True):
                buffer = data.as_buffer()
                ids = np.frombuffer(buffer, f"<u{len(buffer) // total}")
                begin = 0
                while begin < total:
                    take = min(total - begin, tokens - waiting)
                    open_pieces.append((doc_id, begin, total, ids[begin : begin + take]))
                    begin, waiting = begin + take, waiting + take
                    if waiting == tokens:
                        close(tokens)
                        if held >= BATCH_BYTES:
                            yield made()
            if rows:
                yield made()
            open_pieces = [(*piece, ids.copy()) for *piece, ids in open_pieces]
        while waiting:
            close(1 << waiting.bit_length() - 1)
        if rows:
            yield made()

    # The hash and the id split keys that many documents share.
    order = ["curve_key", "tie", "doc_id"]
    return (
        encoded.repartitionByRange(shuffle_partitions(encoded.sparkSession), *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "n_tokens", "ids", F.spark_partition_id().alias("part"))
        .mapInArrow(cut, PIECES)
    )


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The sequences' pieces with their ids, as little-endian unsigned 32-bit integers."""
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    # Written once, as range partitioning reads its input twice.
    return packed_sequences(stored(encoded_documents(docs, tokenizer), "encoded-documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a check sum of its ids."""
    pieces = packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

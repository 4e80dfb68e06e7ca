"""Documents as files of token ids, for training readers.

``write_token_files`` encodes documents, closes each with an end id, and
writes the ids in ascending order of ``doc_id`` as coded pages (see
``token_blocks``). A page holds whole documents and lists them, so pages can
be decoded apart. ``read_token_files`` gives each document's ids and its place
in the whole stream.

Null texts are written as empty ones (only the end id). Rows that share a
``doc_id`` are all written, next to each other. An empty table gives a folder
without pages. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.encoding import text_encoder, tokenizer_file
from cardlens.llm.scratch import new_folder, shuffle_partitions
from cardlens.llm.token_blocks import decode_page, encode_page

END_ID = 2
#: A page is closed once it holds this many ids.
PAGE_IDS = 1 << 18

PAGES = "part int, first_id long, n_ids long, doc_ids array<long>, doc_sizes array<long>, page binary"
DOCUMENTS = "part int, doc_id long, first_id long, n_tokens long, ids binary"


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind each text's ids; new ids and counts."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, special_tokens: bool = True) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file and write coded pages to ``folder``.

    Without ``special_tokens``, text that spells such a token is ordinary text.
    """

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = text_encoder(tokenizer, special_tokens), 0
        for batch in batches:
            doc_ids, part = batch["doc_id"].to_numpy(), batch["part"]
            for row, ids, counts in encoder.slices(batch["text"]):
                ids, counts = with_end_ids(ids, counts, end_id)
                ends = np.cumsum(counts)
                first = 0
                while first < len(counts):
                    done = int(ends[first - 1]) if first else 0
                    last = min(len(counts), int(np.searchsorted(ends, done + PAGE_IDS)) + 1)
                    own = ids[done : int(ends[last - 1])]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "part": part[:1],
                            "first_id": [written],
                            "n_ids": [len(own)],
                            "doc_ids": [doc_ids[row + first : row + last]],
                            "doc_sizes": [counts[first:last]],
                            "page": [encode_page(own)],
                        },
                        schema=pa.schema(
                            [("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64())), ("page", pa.binary())]
                        ),
                    )
                    written += len(own)
                    first = last

    # The hash splits a doc_id that many rows share.
    order = ["doc_id", "tie"]
    (
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(pages, PAGES)
        .write.option("compression", "none")
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers, with the end id.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = decode_page(batch["page"][row].as_buffer())
                sizes = batch["doc_sizes"][row].values.to_numpy()
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), batch["part"][row].as_py(), np.int32)),
                        batch["doc_ids"][row].values,
                        pa.array(batch["first_id"][row].as_py() + ends - sizes),
                        pa.array(sizes),
                        pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]),
                    ],
                    names=["part", "doc_id", "first_id", "n_tokens", "ids"],
                )

    pages = spark.read.schema(PAGES).parquet(folder)
    # One row per written partition, so both the window and the broadcast stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pages.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pages.mapInArrow(documents, DOCUMENTS)
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("before") + F.col("first_id")).alias("start"), "n_tokens", "ids")
    )


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and check-sum each document's ids."""
    folder = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

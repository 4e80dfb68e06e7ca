"""Reading the card feed: tables, canonical columns, lenient parsing, provenance."""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlens.functions.parsing import label_int, lenient_double, nan_to_null
from cardlens.operators.sequence import with_positions
from cardlens.schema import COMPONENTS

# Delivery order: arrival time, then the feed's id. Rows equal on both are
# meant to be exact repeats; the further columns only make the order total
# when a feed breaks that promise.
DELIVERY_ORDER = ["received_at", "txn_id", "source_file", "card_id", "time", "amount", "class", *COMPONENTS]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Delivered files by the column names in their first line, in lower case.

    The driver gets one short list of names per layout and one path per file,
    as it does when Spark lists the folder.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value"
    )
    first = lines.where(F.col("block") == 0).groupBy("file").agg(F.min_by("value", "row").alias("header"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for header, files in first.groupBy("header").agg(F.sort_array(F.collect_list("file"))).collect():
        names = tuple(name.strip().lower() for name in next(csv.reader([header.removeprefix("\ufeff")]), []))
        # Paths come back URL-encoded, and a reader would take some of their characters for patterns.
        layouts.setdefault(names, []).extend(re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(file)) for file in files)
    return layouts


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV files as text columns, with the file order kept in ``_file_order``.

    Each file's columns are bound by its own header, whatever their order or
    case. Fields may hold commas, quotes and line breaks. Files with the same
    header are read together. A file that lacks the amount, the class or a
    component raises ``ValueError``; other missing columns are null.
    """
    parts = []
    for names, files in sorted(_files_by_header(spark, path).items()):
        missing = sorted({"amount", "class", *COMPONENTS} - set(names))
        if missing:
            raise ValueError(f"{files[0]} lacks required columns: {missing}")
        schema = StructType([StructField(name, StringType()) for name in names])
        rows = spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(files)
        order = F.struct(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")
        )
        parts.append(rows.select("*", order.alias("_file_order")))
    if not parts:
        raise ValueError(f"no delivered files with a header in {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def delivered_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as the feed table has them: its columns with their types, unreadable numbers as null."""
    rows = read_csv_feed(spark, path)
    kinds = {"txn_id": "long", "card_id": "long", "time": "double", "amount": "string", "class": "string", **dict.fromkeys(COMPONENTS, "double")}
    kinds |= {"source_name": "string", "source_file": "string", "received_at": "timestamp"}
    found = {c: _find(rows, c, "time_seconds") if c == "time" else _find(rows, c) for c in kinds}
    return rows.select(*[(F.col(found[c]) if found[c] else F.lit(None)).try_cast(kind).alias(c) for c, kind in kinds.items()])


def row_positions(feed: DataFrame, order: list[str] | None = None, position: str = "position") -> DataFrame:
    """Zero-based delivery position of every feed row (received_at, then txn_id)."""
    return with_positions(feed, order or DELIVERY_ORDER, position)


def _find(df: DataFrame, *names: str) -> str | None:
    lower = {c.lower(): c for c in df.columns}
    for n in names:
        if n.lower() in lower:
            return lower[n.lower()]
    return None


def canonical_columns(feed: DataFrame, position: str = "source_row_id", order: list[str] | None = None) -> DataFrame:
    """Map the feed's columns to the canonical names and order, values unparsed.

    Columns are found case-insensitively; ``time`` becomes ``time_seconds``
    and a feed without one gets its row position as time. A missing amount,
    class or component column raises ``ValueError``.
    """
    required = {"amount": _find(feed, "amount"), "class": _find(feed, "class")}
    for c in COMPONENTS:
        required[c] = _find(feed, c)
    missing = [k for k, v in required.items() if v is None]
    if missing:
        raise ValueError(f"feed lacks required columns: {missing}")
    time_col = _find(feed, "time", "time_seconds")
    positioned = with_positions(feed, order or DELIVERY_ORDER, position)
    time_expr = F.col(time_col).cast("double") if time_col else F.col(position).cast("double")
    return positioned.select(
        F.col(position).alias("source_row_id"),
        time_expr.alias("time_seconds"),
        F.col(required["amount"]).cast("string").alias("amount"),
        F.col(required["class"]).cast("string").alias("class"),
        *[F.col(required[c]).cast("double").alias(c) for c in COMPONENTS],
    )


def parsed_columns() -> list[Column]:
    """The record's content as typed columns: card_id, time_seconds, amount, class, v1..v28."""
    return [
        F.col("card_id").cast("long").alias("card_id"),
        nan_to_null(F.col("time")).alias("time_seconds"),
        lenient_double(F.col("amount")).alias("amount"),
        label_int(F.col("class")).alias("class"),
        *[nan_to_null(F.col(c)).alias(c) for c in COMPONENTS],
    ]


def raw_ingest(feed: DataFrame) -> DataFrame:
    """The raw layer: delivery positions, lenient numbers, defaulted labels.

    One row per feed row, repeats kept: source_row_id, txn_id, card_id,
    time_seconds, amount, class, v1..v28, source_name.
    """
    positioned = with_positions(feed, DELIVERY_ORDER, "source_row_id")
    return positioned.select("source_row_id", F.col("txn_id").cast("long"), *parsed_columns(), "source_name")


def choose_source(feed_sources: DataFrame) -> DataFrame:
    """The first available feed by priority, as a one-row (or empty) frame."""
    return feed_sources.where(F.col("available")).orderBy("priority", "source_name").limit(1).select("source_name")


def source_fallback(feed_sources: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows delivered by the chosen feed, tagged with its name.

    The chosen name is a single value, so the join against it is broadcast.
    """
    chosen = choose_source(feed_sources)
    return feed.join(F.broadcast(chosen), "source_name", "left_semi").select(
        "txn_id", "source_file", "received_at", "source_name"
    )

"""Cleaning: exact dedup, time renumbering, median imputation, flooring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.quantiles import column_quantiles
from cardlens.operators.sequence import with_positions
from cardlens.schema import COMPONENTS, DEDUP_KEY, IMPUTED

MOST_SHARED = 1_000_000  # hashes that every task can hold


def by_repeats(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that may equal another row in ``key``, and those that cannot, as no other row has their hash.

    Only hashes are shuffled to tell them apart. Where too many hashes are
    shared to be broadcast, every row counts as one that may be repeated.
    """
    content = F.xxhash64(*key)
    shared = df.groupBy(content.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash").persist()
    if shared.count() > MOST_SHARED:
        return df, df.where(F.lit(False))
    hashed, shared = df.withColumn("_hash", content), F.broadcast(shared)
    return hashed.join(shared, "_hash", "left_semi").drop("_hash"), hashed.join(shared, "_hash", "left_anti").drop("_hash")


def exact_dedup(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep the earliest delivered copy (smallest source_row_id) per content key.

    NULL equals NULL and numbers compare by value. Only rows that may be
    repeated are grouped, combined on the map side, so a key repeated by a
    large share of rows costs one row per task before the shuffle.
    """
    key = key or DEDUP_KEY
    payload = ["source_row_id"] + [c for c in raw.columns if c not in key and c != "source_row_id"]
    first = F.min(F.struct(*[F.col(c) for c in payload])).alias("_first")
    repeated, single = by_repeats(raw, key)
    grouped = repeated.groupBy(*key).agg(first)
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in payload], *key).select(*raw.columns).unionByName(single)


def time_positions(dedup: DataFrame, position: str = "position") -> DataFrame:
    """Zero-based position by time (NULL last), ties by the raw source_row_id."""
    return with_positions(dedup, [F.col("time_seconds").asc_nulls_last(), F.col("source_row_id").asc()], position)


def column_medians(df: DataFrame, columns: list[str] | None = None, **kwargs) -> dict[str, float | None]:
    """Exact medians of the given columns (None for a column with no values)."""
    columns = columns or IMPUTED
    q = column_quantiles(df, columns, [0.5], **kwargs)
    return {c: q[(c, 0.5)] for c in columns}


def median_impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill NULL cells with their column's median; other cells unchanged."""
    out = df
    for c, m in medians.items():
        if m is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(float(m))))
    return out


def floor_negatives(df: DataFrame, columns: tuple[str, ...] = ("time_seconds", "amount")) -> DataFrame:
    """Negative values of the given columns become 0; no row is dropped."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)))
    return out


def places_in_time(numbered: DataFrame, medians: dict[str, float | None]) -> Column:
    """Each cleaned row's place by time and id, from its ``source_row_id`` alone.

    The ids already count the rows by time, unknown times last, and flooring
    keeps that order. So only the rows whose time was imputed move: behind all
    rows up to the median time. This takes three counts and no sort.
    """
    median = max(medians["time_seconds"] or 0.0, 0.0)
    rows, known, early = numbered.agg(F.count(F.lit(1)), F.count("time_seconds"), F.count_if(F.col("time_seconds") <= median)).first()
    row = F.col("source_row_id")
    return F.when(row >= known, row - (known - early)).when(row >= early, row + (rows - known)).otherwise(row)


def clean_transactions(
    raw: DataFrame, medians: dict[str, float | None] | None = None, numbered: DataFrame | None = None
) -> tuple[DataFrame, dict[str, float | None]]:
    """Cleaned layer from the raw layer, and the medians used.

    Dedup, renumber by time (NULL last, ties by raw id) before imputation,
    impute medians taken over the deduplicated rows, floor time and amount.
    Columns: source_row_id, raw_row_id, card_id, time_seconds, amount, class, v1..v28.
    The deduplicated rows of ``raw`` with their ``time_positions`` may be passed as ``numbered``.
    """
    numbered = time_positions(exact_dedup(raw)) if numbered is None else numbered
    if medians is None:
        medians = column_medians(numbered)
    cleaned = floor_negatives(median_impute(numbered, medians))
    return (
        cleaned.select(
            F.col("position").alias("source_row_id"),
            F.col("source_row_id").alias("raw_row_id"),
            "card_id",
            "time_seconds",
            "amount",
            "class",
            *COMPONENTS,
        ),
        medians,
    )

"""How far the sources of a language's documents differ in the words they use.

Each language keeps the terms that occur in enough of its documents. A term's
price in a group of documents is its smoothed share of the group's kept terms,
in billionths. Two sources differ by the sum of their price differences over
all kept terms, and a source is marked by the terms that it uses more than its
language does. All arithmetic is on whole numbers, so results are exact.

Sources of a language are compared pair by pair: both lists of (term id, price),
sorted by id and cut into ranges of bounded size, meet in one task, which
gallops through the longer list. Terms that one or both sources lack have one
price each, so they are counted and not listed.

Defined cases: a null text, language or source reads as an empty one. A text
without terms adds nothing, but its source still appears. Repeated rows are
documents of their own. Very long texts are read whole. Equal values rank by
item. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.scratch import stored

#: For each byte of a UTF-8 text: ASCII letters in lower case, other ASCII characters as a space, the rest as it is.
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Distinct terms that a task gathers before it hands their counts on.
WAITING_TERMS = 250_000
LEAST_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
#: Kept terms that one task compares at a time.
RANGE = 50_000
_PAIR = ["lang", "a", "b", "range"]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, handed on whenever enough terms wait."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    waiting = 0

    def counts() -> pa.RecordBatch:
        numbers = np.repeat(np.arange(len(groups)), [len(seen) for seen, _ in groups.values()])
        columns = [pa.array([group[i] for group in groups], pa.string()).take(pa.array(numbers)) for i in range(2)]
        columns.append(pa.array([term for seen, _ in groups.values() for term in seen], pa.binary()))
        columns.append(pa.array([n for seen, _ in groups.values() for n in seen.values()], pa.int64()))
        columns.append(pa.array([n for seen, within in groups.values() for n in map(within.__getitem__, seen)], pa.int64()))
        return pa.record_batch(columns, ["lang", "source", "term", "count", "documents"])

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            seen, within = groups.setdefault((lang, source), (Counter(), Counter()))
            found, before = text.translate(LETTERS).split(), len(seen)
            seen.update(found)
            within.update(set(found))
            waiting += len(seen) - before
            if waiting >= WAITING_TERMS:
                yield counts()
                groups, waiting = {}, 0
    yield counts()


def price(count: Column, total: Column, kept: Column) -> Column:
    """1 + floor(10^9 * (count + 5) / (total + 5 * kept)), by long division three digits at a time."""
    whole, left = F.lit(0).cast("long"), count + SMOOTHING
    base = F.greatest(total + SMOOTHING * kept, F.lit(1))
    for _ in range(3):
        left = left * 1000
        whole, left = whole * 1000 + F.floor((left - left % base) / base).cast("long"), left % base
    return whole + 1


def gallop(few: np.ndarray, many: np.ndarray, step: int = 256) -> np.ndarray:
    """Where each id of a sorted list would stand in a longer one, looking ever further ahead from the last find."""
    found, start = [], 0
    for i in range(0, len(few), step):
        part, reach = few[i : i + step], step
        while start + reach < len(many) and many[start + reach] < part[-1]:
            reach *= 2
        found.append(start + np.searchsorted(many[start : start + reach + 1], part))
        start = int(found[-1][-1])
    return np.concatenate(found) if found else np.zeros(0, dtype=int)


def _compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Price differences of two sources over the terms that either has, and the number of these."""
    sides = [(s["ids"].iloc[0], s["prices"].iloc[0]) if len(s) else (np.zeros(0, int), np.zeros(0, int)) for s in (left, right)]
    known = left if len(left) else right
    absent = [int(known["a_absent"].iloc[0]), int(known["b_absent"].iloc[0])]
    if len(sides[0][0]) > len(sides[1][0]):
        sides, absent = sides[::-1], absent[::-1]
    (few, few_prices), (many, many_prices) = sides
    at = gallop(few, many)
    shared = at < len(many)
    shared[shared] = many[at[shared]] == few[shared]
    alone = np.ones(len(many), dtype=bool)
    alone[at[shared]] = False
    apart = np.abs(few_prices[shared] - many_prices[at[shared]]).sum() + np.abs(few_prices[~shared] - absent[1]).sum()
    apart += np.abs(many_prices[alone] - absent[0]).sum()
    row = {c: [known[c].iloc[0]] for c in ("lang", "a", "b")}
    return pd.DataFrame(row | {"apart": [int(apart)], "listed": [len(few) + int(alone.sum())]})


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order))
    kept = ranked if most is None else ranked.where(F.col("rank") <= most)
    return kept.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), F.col("rank").cast("int"))


def compared_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``pair`` rows: every other source of the language by its difference; ``term`` rows: the terms a source favours."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_counted, "lang string, source string, term binary, count long, documents long")
    counted = found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    counts = stored(counted, "terms")
    common = counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    common = stored(common.drop("documents"), "kept-terms")
    ranges = max(1, -(-common.count() // RANGE))
    common = common.withColumn("range", F.pmod(F.xxhash64("term"), F.lit(ranges)).cast("int"))
    numbered = common.withColumn("id", F.row_number().over(Window.partitionBy("lang", "range").orderBy("term")).cast("long"))
    used = counts.drop("documents").join(numbered, ["lang", "term"])

    langs = common.groupBy("lang").agg(F.sum("in_lang").alias("lang_total"), F.count(F.lit(1)).alias("kept"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = stored(groups.withColumn("absent", price(F.lit(0).cast("long"), F.col("total"), F.col("kept"))), "sources")
    priced = stored(used.join(groups, ["lang", "source"]).withColumn("price", price(F.col("count"), F.col("total"), F.col("kept"))), "prices")

    favoured = priced.withColumn("value", F.col("price") - price(F.col("in_lang"), F.col("lang_total"), F.col("kept"))).where(F.col("value") > 0)
    lists = priced.groupBy("lang", "range", "source").agg(F.sort_array(F.collect_list(F.struct("id", "price"))).alias("list"))
    lists = lists.select("lang", "range", "source", F.col("list.id").alias("ids"), F.col("list.price").alias("prices"))
    a = groups.select("lang", F.col("source").alias("a"), F.col("absent").alias("a_absent"), "kept")
    b = groups.select("lang", F.col("source").alias("b"), F.col("absent").alias("b_absent"))
    pairs = stored(a.join(b, "lang").where(F.col("a") < F.col("b")), "source-pairs")
    listed = [pairs.join(lists.withColumnRenamed("source", side), ["lang", side]) for side in "ab"]
    # Both sides come from the same tables; new names for old columns keep them apart.
    left, right = (side.select(*[F.col(c).alias(c) for c in side.columns]) for side in listed)
    apart = left.groupBy(*_PAIR).cogroup(right.groupBy(*_PAIR)).applyInPandas(_compared, "lang string, a string, b string, apart long, listed long")
    sums = apart.groupBy("lang", "a", "b").agg(F.sum("apart").alias("apart"), F.sum("listed").alias("listed"))
    unlisted = (F.col("kept") - F.coalesce("listed", F.lit(0))) * F.abs(F.col("a_absent") - F.col("b_absent"))
    valued = pairs.join(sums, ["lang", "a", "b"], "left").withColumn("value", F.coalesce("apart", F.lit(0)) + unlisted)
    ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    both = valued.select("lang", "value", F.inline(ways))
    return _ranked(both, "pair").unionByName(_ranked(favoured.withColumnRenamed("term", "item"), "term", top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison of all documents' sources."""
    return compared_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))

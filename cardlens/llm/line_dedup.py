"""Remove passages that repeat across documents, found as windows of three lines.

Every three consecutive lines with words form a window, and so do one or two
lines of over ``LONG_WORDS`` words together. Of all places that
hold equal windows the first one, by doc_id and line, stays. The others mark
their lines, marked runs that overlap or touch are merged, and each document
keeps what lies between them. A passage of any length thus goes whole, while
short single lines that many texts share stay.

Defined cases: lines are compared without the white space around them, and
lines without a word are skipped (one inside a removed window goes with it).
Null and empty texts, and texts without a window, stay as they are. Rows equal in doc_id and text are one place and stay alike. An empty
table gives an empty result. Other columns of the documents may have any name;
they come out inside ``document``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.scratch import stored
from cardlens.llm.words import GAP, WHITE_SPACE, with_value

WINDOW_LINES = 3
#: Fewer lines are a window too if they have more words than this.
LONG_WORDS = 50


def line_windows(docs: DataFrame, lines: int = WINDOW_LINES, long_words: int = LONG_WORDS) -> DataFrame:
    """All windows of consecutive lines with words: doc_id, tie, first_line, last_line, window (a hash)."""

    def windows(found: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(found) - (n - 1))
        if n < lines:
            starts = F.filter(starts, lambda i: sum((F.element_at(found, i + k)["words"] for k in range(n)), F.lit(0)) > long_words)
        made = F.transform(
            starts,
            lambda i: F.struct(
                F.element_at(found, i)["line"].alias("first_line"),
                F.element_at(found, i + (n - 1))["line"].alias("last_line"),
                F.xxhash64(*[F.element_at(found, i + k)["code"] for k in range(n)]).alias("window"),
            ),
        )
        return F.when(F.size(found) >= n, made)

    split = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.btrim(x, F.lit(WHITE_SPACE)).alias("x")))
    coded = F.transform(
        F.filter(split, lambda s: s["x"] != ""),
        lambda s: F.struct(s["line"], F.xxhash64(s["x"]).alias("code"), F.size(F.split(s["x"], GAP)).alias("words")),
    )
    found = with_value(coded, lambda c: F.flatten(F.array_compact(F.array(*[windows(c, n) for n in range(1, lines + 1)]))))
    return docs.select("doc_id", F.xxhash64("text").alias("tie"), F.explode(found).alias("w")).select("doc_id", "tie", "w.*")


def later_places(windows: DataFrame) -> DataFrame:
    """The windows that repeat one at an earlier place."""
    place = F.struct("doc_id", "tie", "first_line")
    repeated = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("window", "first")
    return windows.join(repeated, "window").where(place > F.col("first")).select("doc_id", "tie", "first_line", "last_line")


def _between(lines: Column, marked: Column) -> Column:
    """The lines outside the marked runs (sorted by first_line)."""
    ends = F.struct(F.size(lines).alias("first_line"), F.size(lines).alias("last_line"))
    runs = F.concat(F.array(F.struct(F.lit(-1).alias("first_line"), F.lit(-1).alias("last_line"))), marked, F.array(ends))

    def gaps(all_runs: Column) -> Column:
        return F.flatten(
            F.transform(
                F.slice(all_runs, 1, F.size(all_runs) - 1),
                lambda run, i: F.slice(lines, run["last_line"] + 2, F.greatest(F.get(all_runs, i + 1)["first_line"] - run["last_line"] - 1, F.lit(0))),
            )
        )

    return with_value(runs, gaps)


def without_repeats(docs: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """The documents as ``document`` with ``text`` after removal, ``n_lines`` before it and ``removed_lines``."""
    windows = stored(line_windows(docs, lines), "line-windows")
    marked = later_places(windows).groupBy("doc_id", "tie").agg(F.sort_array(F.collect_set(F.struct("first_line", "last_line"))).alias("marked"))
    return (
        docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("tie"))
        .join(marked, ["doc_id", "tie"], "left")
        .withColumn("lines", F.split("document.text", "\n"))
        .withColumn("left", F.when(F.col("marked").isNotNull(), _between(F.col("lines"), F.col("marked"))))
        .select(
            "document",
            F.when(F.col("marked").isNull(), F.col("document.text")).otherwise(F.array_join("left", "\n")).alias("text"),
            F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.when(F.col("marked").isNull(), 0).otherwise(F.size("lines") - F.size("left")).cast("long").alias("removed_lines"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their texts after removal of repeated passages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("document.doc_id", "text", "n_lines", "removed_lines")


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed; those of which no word is left go."""
    columns = [F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns]
    emptied = (F.col("removed_lines") > 0) & (F.btrim("text", F.lit(WHITE_SPACE)) == "")
    return without_repeats(docs).where(~emptied).select(*columns)

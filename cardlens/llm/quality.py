"""Quality rules for documents and for the hosts they come from.

Each document is measured and judged by itself. The share of failed documents
of every host is then shrunk towards what hosts usually have, by a beta prior
fitted to all hosts, and a host whose shrunk share is too high takes its other
documents with it. A host with few documents is thus judged mildly.

Defined cases: a null or empty text has no words and fails. A document without
a host keeps its own verdict. Repeated rows count, and come out, as often as
they are there. An empty table gives an empty result. Other columns of the
documents may have any name; they come out inside ``document``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.scratch import stored
from cardlens.llm.words import WHITE_SPACE, with_value, words

#: Words of a window; windows that a text repeats mark boilerplate.
WINDOW = 8
LEAST_WORDS = 20
#: Percentage of words in repeated windows above which a document fails.
MOST_REPEATED = 30
#: Shrunk share of failed documents above which a whole host is rejected.
MOST_FAILED = 0.75


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """Words that lie in windows of ``window`` words found twice or more in the text."""

    def covered(places: Column) -> Column:
        # Places are sorted, so a window adds the words up to the next one's start.
        steps = F.transform(places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1), p + window) - p))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
        again = with_value(
            placed,
            lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))),
        )
        return with_value(F.sort_array(F.transform(again, lambda x: x["p"])), covered)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeats(hashes)).otherwise(0)

    def windows(codes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(codes) - (window - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, window)))

    codes = F.transform(word_list, lambda w: F.xxhash64(w))
    found = with_value(codes, lambda c: with_value(windows(c), count))
    return F.when(F.size(word_list) > window, found).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measured(docs: DataFrame, text: str = "text", host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """The documents (``keep``: only these columns) as ``document``, their host and their own rules' figures."""
    kept = docs.columns if keep is None else keep
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"), F.col(host).alias("host"), F.col(text).alias("text"))
        .withColumn("words", words(F.col("text")))
        .select(
            "document",
            "host",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            repeated_lines(F.col("text")).alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    )


def host_failures(rated: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure share of each host.

    The prior's mean and spread are those of the hosts' shares, after taking
    off the spread that chance gives hosts of their sizes.
    """
    hosts = rated.where(F.col("host").isNotNull()).groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    share = F.col("failed") / F.col("n")
    prior = (
        hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("spread"), F.avg(1 / F.col("n")).alias("by_size"))
        .withColumn("chance", F.col("mean") * (1 - F.col("mean")))
        .withColumn("own_spread", F.greatest(F.col("spread") - F.col("chance") * F.col("by_size"), F.col("chance") * 1e-3))
        .select("mean", F.when(F.col("own_spread") > 0, F.greatest(F.col("chance") / F.col("own_spread") - 1, F.lit(0.1))).otherwise(1000.0).alias("weight"))
    )
    # The prior is one row.
    return hosts.crossJoin(F.broadcast(prior)).select(
        "host", "n", "failed", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("failure_share")
    )


def judged(rated: DataFrame, most_failed: float = MOST_FAILED) -> DataFrame:
    """Add the host's shrunk failure share and the final verdict ``kept`` to measured documents."""
    hosts = stored(host_failures(rated).select("host", "failure_share"), "host-failures")
    return rated.join(hosts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("failure_share", F.lit(0.0)) <= most_failed)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rated = stored(measured(docs, keep=["doc_id"]), "document-figures")
    return judged(rated).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("host").alias("source"), "failure_share",
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass their own rules and their host's, with the columns they came with."""
    return judged(stored(measured(docs), "measured-documents")).where("kept").select("document.*")

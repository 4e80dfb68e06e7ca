"""Mix sources to target weights, in blocks of a fixed number of words.

The words of each source form one stream, cut into blocks. A source's target
says how many of its blocks the mix takes. Each taken block is a slot, and each
slot falls into one output shard at random, so the source counts of a shard are
a multinomial draw, given that every source meets its target. Slots are mapped
to blocks by a permutation of the source's block numbers, one for each pass
over the source, and joined to the blocks by number. Every draw is a hash, so
reruns agree.

Defined cases: null and empty texts have no words, so the mix takes nothing of
them. Documents without a source form a source of their own, the last one.
Rows equal in doc_id and text are one document. An empty table gives an empty
mix. Other columns of the documents do not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.scratch import shuffle_partitions, stored
from cardlens.llm.words import GAP, WORD, with_value, word_count

BLOCK_WORDS = 128
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix per word of the corpus, and the most that it may take of a source.
SHARE = 1.5
MOST_PASSES = 2
SHARD_BLOCKS = 8192
SEED = 42

#: Documents whose words are summed in one group; slots made from one row.
GROUP_ROWS = 10_000
SLOT_RUN = 8_192
#: Rounds of swaps that make up a permutation.
SWAPS = 20


def document_sizes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, tie (hash of the text), source, size in words."""
    return (
        docs.select("doc_id", F.xxhash64("text").alias("tie"), "source", word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "tie")
        .agg(F.min("source").alias("source"), F.first("size").alias("size"))
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """Size, target and numbers of blocks and slots of each source.

    Targets follow the weights up to ``most`` times a source's size. What lies
    above is shared out again by weight, which ends at one common level of
    words per weight for the sources below their limit. A source is at its
    limit if its limit per weight is below that level, so the level follows
    from running sums in the order of the limits per weight.
    """
    every = Window.partitionBy(F.lit(0))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    below = Window.partitionBy(F.lit(0)).orderBy("limit_per_weight", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    )
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    return (
        # One row per source, so a single task numbers them.
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit_per_weight") * (1 + 1e-12), F.col("level"))).over(every))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("limit")))
        .select(
            "source", "source_no", "source_size", "target", blocks.alias("blocks"),
            F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0).cast("long").alias("slots"),
        )
    )


def placed_documents(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Documents with their source's figures and ``start``, the words before them in their source.

    A hash deals the documents to groups of even size whatever the ids are.
    Sums run inside the groups and over the groups' totals.
    """
    groups = -(-sizes.count() // GROUP_ROWS) or 1
    dealt = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(groups)))
    own = Window.partitionBy("source_no", "group").orderBy("doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("source_no", "group").agg(F.sum("size").alias("n")).select(
        "source_no", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return (
        dealt.withColumn("start", F.coalesce(F.sum("size").over(own), F.lit(0)))
        .join(before, ["source_no", "group"])
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("group", "before")
    )


def permuted(number: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0..size-1, chosen by ``key``, puts a number.

    Each round pairs the numbers up by a random sum and swaps a pair or leaves
    it, by a hash of its larger number. Both see the same hash, so no two
    numbers ever meet, whatever the size is.
    """

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - x, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), number.cast("long"), swap)


def drawn_slots(targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix as slots: shard, source_no, pass_no and the block that fills the slot."""
    shards = F.greatest(F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / SHARD_BLOCKS), F.lit(1))
    runs = targets.withColumn("shards", shards).where(F.col("slots") > 0).select(
        "source_no", "blocks", "slots", "shards", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOT_RUN))).alias("run")
    )
    first = F.col("run") * SLOT_RUN
    slots = runs.repartition(shuffle_partitions(runs.sparkSession), "source_no", "run").select(
        "*", F.explode(F.sequence(first, F.least(first + SLOT_RUN, F.col("slots")) - 1)).alias("slot")
    )
    return slots.withColumn("pass_no", F.floor(F.col("slot") / F.col("blocks"))).select(
        F.pmod(F.xxhash64("source_no", "slot", F.lit(seed)), F.col("shards")).alias("shard"),
        "source_no",
        "slot",
        "pass_no",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source_no"), F.col("pass_no"), F.lit(seed)).alias("block"),
    )


def mixture(documents: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix: for each shard and slot, the pieces of documents that fill it.

    ``first_word`` and ``n_words`` say which words of the document a piece holds.
    """
    end = F.col("start") + F.col("size")
    pieces = documents.where(F.col("size") > 0).select(
        "doc_id", "tie", "source", "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"),
    )
    first = F.greatest(F.col("block") * BLOCK_WORDS, F.col("start"))
    last = F.least((F.col("block") + 1) * BLOCK_WORDS, end)
    pieces = pieces.select("doc_id", "tie", "source", "source_no", "block", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words"))
    # Spark takes the slots for as small as the sources they come from, and would broadcast them.
    return drawn_slots(targets, seed).hint("merge").join(pieces, ["source_no", "block"]).select(
        "shard", "source", "slot", "pass_no", "block", "doc_id", "tie", "first_word", "n_words"
    )


def _mixed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    sizes = stored(document_sizes(docs), "document-sizes")
    targets = stored(source_targets(sizes), "source-targets")
    documents = placed_documents(sizes, targets)
    return documents, mixture(documents, targets)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    documents, pieces = _mixed(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = pieces.groupBy("doc_id", "tie").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, ["doc_id", "tie"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents with the words that the mix takes of them as text, pass after pass.

    Documents of which it takes nothing go.
    """
    _, pieces = _mixed(docs)
    taken = pieces.groupBy("doc_id", "tie").agg(F.sort_array(F.collect_list(F.struct("pass_no", "first_word", "n_words"))).alias("pieces"))
    whole = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("tie"))
    spaced = F.regexp_extract_all(F.concat("document.text", F.lit("\n")), F.lit(WORD + GAP), F.lit(0))
    text = with_value(
        spaced, lambda found: F.array_join(F.transform("pieces", lambda p: F.array_join(F.slice(found, p["first_word"] + 1, p["n_words"]), "")), "")
    )
    columns = [F.regexp_replace("text", r"\n$", "").alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns]
    return whole.join(taken, ["doc_id", "tie"]).select("document", text.alias("text")).select(*columns)

"""Find near-duplicate documents with MinHash bands and odd sketches.

A document is the set of its shingles (runs of consecutive words). Documents
are linked when their sets' Jaccard similarity reaches a threshold, and linked
documents form groups. The steps:

1. Texts with equal sets are one class, so copies cost nothing further.
2. Each class has MinHash samples. Classes that agree on all samples of a band
   share a bucket; at the threshold two of them miss every bucket with a
   chance of about one in ten million.
3. The samples are also folded into an odd sketch, a bitmap in which each
   sample flips one bit. Equal samples cancel when two sketches are XORed, so
   the bits that are left tell how many samples differ. Pairs whose count is
   out of reach for a similar pair are dropped before their sets are fetched.
4. The shingle sets confirm the other pairs exactly.

A bucket may hold a large share of all documents. Its classes are first
compared with one leader only. Classes that are still apart from their bucket's
largest group then meet a few members of it. Those apart after that are compared
with all classes of other groups with which they share one of their rarest
shingles, as all similar sets do. Thus neither a large group of copies nor a
passage common to many texts is spread into all pairs, and no link between
different groups is lost.

Defined cases: null texts and texts without words have empty sets and are
linked with nothing. A text with fewer words than a shingle is one shingle.
Rows that share a doc_id count as one document with several texts. An empty
table gives an empty result. Other columns of the documents do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.scratch import stored

SHINGLE_WORDS = 5
#: Percentage that the intersection must reach of the union.
SIMILARITY = 80
BANDS = 40
BAND_SAMPLES = 5
SKETCH_BITS = 512
#: Standard deviations of the sketches' difference that a pair at the threshold may lie above its mean.
TOLERANCE = 6.0
#: Members of a bucket's largest group that those still apart from it meet before they meet all.
DRAWN_MEMBERS = 3
SEED = 42

_BASE = 0x9E3779B97F4A7C15
_WRAP = 1 << 64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in UTF-8 ``data``, A-Z in lower case, and the number of words before each text.

    A word's hash is the polynomial of its bytes, read off running sums.
    """
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    visible = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = visible.copy()
    first[1:] &= ~visible[:-1]
    begins_text = np.zeros(len(data) + 1, bool)
    begins_text[bounds] = True
    first |= visible & begins_text[:-1]
    last = visible.copy()
    last[:-1] &= ~visible[1:] | begins_text[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    values = _mixed(np.arange(1, 257, dtype=np.uint64))[data]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:-1], dtype=np.uint64)])
    back = np.full(len(data) + 1, pow(_BASE, -1, _WRAP), np.uint64)
    back[0] = 1
    back = np.cumprod(back, dtype=np.uint64)
    return _mixed((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words: int, slice_bytes: int = 4 << 20) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1)
        own = bounds[row : end + 1]
        if own[0] == own[-1]:
            hashes, before = np.empty(0, np.uint64), np.zeros(len(own), np.int64)
        else:
            hashes, before = word_hashes(np.frombuffer(texts.buffers()[2], np.uint8)[own[0] : own[-1]], own - own[0])
        joined = np.zeros(len(hashes), np.uint64)
        for k in range(words):
            joined[: len(hashes) - k] = joined[: len(hashes) - k] * np.uint64(_BASE) + hashes[k:]
        joined = _mixed(joined)
        for lo, hi in zip(before[:-1], before[1:], strict=True):
            if hi - lo >= words:
                shingles = np.sort(joined[lo : hi - words + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
            elif hi > lo:
                whole = 0
                for h in hashes[lo:hi]:
                    whole = (whole * _BASE + int(h) + 1) % _WRAP
                yield np.array([whole], np.uint64)
            else:
                yield np.empty(0, np.uint64)
        row = end


def samples(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for row in range(0, len(short), 256):
        np.minimum(least, (short[row : row + 256] * factors).min(axis=0), out=least)
    return least


def sketches(least: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Odd sketches, as 64-bit words, of rows of MinHash samples."""
    place = _mixed(least.astype(np.uint64) + (np.arange(least.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)
    flat = (np.arange(len(least))[:, None] * bits + place.astype(np.int64)).ravel()
    odd = (np.bincount(flat, minlength=len(least) * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(len(least), bits), axis=1, bitorder="little").view(np.int64)


def most_differing_bits(similarity: float, count: int, bits: int = SKETCH_BITS, tolerance: float = TOLERANCE) -> int:
    """Differing sketch bits that a pair of this similarity exceeds only by rare chance."""
    differing = count * (1 - similarity) + tolerance * (count * similarity * (1 - similarity)) ** 0.5
    expected = bits / 2 * (1 - (1 - 2 / bits) ** (2 * differing))
    return int(expected + tolerance * (bits / 4 * (1 - (1 - 2 / bits) ** (4 * differing))) ** 0.5 / 2) + 1


def signatures(docs: DataFrame, words: int, seed: int = SEED) -> DataFrame:
    """Per document: n_shingles, a 128-bit key of its set, band keys and its odd sketch."""
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 2**31, BANDS * BAND_SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sizes, sums, xors, least = [], [], [], []
            for shingles in shingle_sets(batch["text"], words):
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                xors.append(np.bitwise_xor.reduce(_mixed(shingles)))
                least.append(samples(shingles, factors))
            least = np.stack(least)
            bands = np.zeros((len(least), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_SAMPLES):
                bands = _mixed(bands * np.uint64(_BASE) + least[:, k::BAND_SAMPLES])
            sketch = sketches(least)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(xors, np.uint64).view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    pa.FixedSizeListArray.from_arrays(pa.array(sketch.ravel()), sketch.shape[1]).cast(pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "sketch"],
            )

    schema = "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def shingled(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its set of shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held, first = [], 0, 0
            for shingles in shingle_sets(batch["text"], words):
                rows.append(shingles.view(np.int64))
                held += len(shingles)
                if held > 1 << 20 or first + len(rows) == len(batch):
                    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(rows)), lists], names=["doc_id", "shingles"])
                    rows, held, first = [], 0, first + len(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def differing_bits(a: Column, b: Column) -> Column:
    """Set bits of the XOR of two sketches."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, SKETCH_BITS // 64)), F.bit_count(a[0].bitwiseXOR(b[0])))


def components(links: DataFrame) -> DataFrame:
    """The least vertex that each vertex of ``links`` (a, b) reaches: vertex, component.

    Each round takes the least label of the neighbours and then the label of
    that label, so labels travel ever further.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        onward = labels.select(F.col("a").alias("label"), F.col("label").alias("next"))
        labels = stored(lower.join(onward, "label").select("a", F.least("label", "next").alias("label"), "old"), "labels")
        if labels.where("label < old").isEmpty():
            return labels.select(F.col("a").alias("vertex"), F.col("label").alias("component"))
        labels = labels.drop("old")


def mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one group, with their component and the largest one there."""
    placed = members.join(groups.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    counted = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("groups"))
    return stored(placed.join(largest.where("groups > 1").drop("groups"), "bucket"), "mixed-buckets")


def drawn_members(mixed: DataFrame) -> DataFrame:
    """Pairs of each member outside its bucket's largest group with a few drawn from that group."""
    draws = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed))) for seed in range(DRAWN_MEMBERS)]
    drawn = mixed.where("component = largest").groupBy("bucket").agg(F.array_distinct(F.array(*draws)).alias("drawn"))
    return _pairs(mixed.where("component <> largest").join(drawn, "bucket").select("doc_id", F.explode("drawn").alias("other")))


def rare_shingles(sets: DataFrame, mixed: DataFrame, similarity: int) -> DataFrame:
    """The rarest shingles of each member of ``mixed`` as new buckets: bucket, doc_id, n (set size), left.

    Sets of this similarity share so much that they still share a shingle when
    each keeps only its rarest ones, one more than it may have alone. ``left``
    counts the shingles from this one on, which bounds what two sets can share
    if it is the first that they have in common.
    """
    found = sets.join(mixed.select("doc_id").distinct(), "doc_id").select("doc_id", F.explode("shingles").alias("shingle"))
    counts = found.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = found.join(counts, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    alone = F.size("ranked") - F.ceil(F.size("ranked") * similarity / 100)
    rarest = F.slice("ranked", F.lit(1), (alone + 1).cast("int"))
    return ranked.select("doc_id", F.size("ranked").alias("n"), F.posexplode(rarest).alias("place", "r")).select(
        F.col("r.shingle").alias("bucket"), "doc_id", "n", (F.col("n") - F.col("place")).alias("left")
    )


def similar_enough(mixed: DataFrame, similarity: int) -> DataFrame:
    """Pairs of each member outside its bucket's largest group with all members of other groups that may share enough.

    ``mixed`` comes from ``rare_shingles``.
    """
    outside = mixed.where("component <> largest").select("bucket", "doc_id", "component", "n", "left")
    inside = mixed.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("component", "n", "left")], F.col("doc_id").alias("other"))
    shared = F.least("left", "other_left") * (100 + similarity) >= similarity * (F.col("n") + F.col("other_n"))
    return _pairs(outside.join(inside, "bucket").where((F.col("component") != F.col("other_component")) & shared))


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (least doc_id of its group) and whether it is kept."""
    key = ["n_shingles", "set_sum", "set_xor"]
    signed = stored(signatures(docs, words), "signatures")
    classes = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first"))
    classes = stored(classes, "text-classes")
    profiles = signed.join(classes.withColumnRenamed("first", "doc_id"), ["doc_id", *key])

    in_bands = profiles.select("doc_id", F.explode("bands").alias("bucket"))
    leaders = in_bands.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    members = stored(in_bands.join(leaders.drop("last"), "bucket"), "bucket-members")
    shared = members.select("doc_id").distinct()
    sets = stored(shingled(docs.select("doc_id", "text").join(shared, "doc_id"), words), "shingle-sets")
    sketch = stored(profiles.select("doc_id", "n_shingles", "sketch").join(shared, "doc_id"), "sketches")
    limit = most_differing_bits(similarity / 100, BANDS * BAND_SAMPLES)

    def of(frame: DataFrame, end: str) -> DataFrame:
        return frame.select(*[F.col(c).alias(end if c == "doc_id" else f"{c}_{end}") for c in frame.columns])

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar."""
        sizes = [F.col("n_shingles_a"), F.col("n_shingles_b")]
        likely = pairs.join(of(sketch, "a"), "a").join(of(sketch, "b"), "b").where(
            (100 * F.least(*sizes) >= similarity * F.greatest(*sizes)) & (differing_bits(F.col("sketch_a"), F.col("sketch_b")) <= limit)
        )
        both = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - both
        return likely.select("a", "b").join(of(sets, "a"), "a").join(of(sets, "b"), "b").where(100 * both >= similarity * union).select("a", "b")

    links = stored(linked(members.where("doc_id > leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()), "links")
    groups = components(links)
    apart = mixed_buckets(members, groups)
    for last in (False, True):
        pairs = similar_enough(mixed_buckets(rare_shingles(sets, apart, similarity), groups), similarity) if last else drawn_members(apart)
        more = stored(linked(pairs), "links")
        if not more.isEmpty():
            links = links.union(more)
            groups = components(links)
            apart = apart if last else mixed_buckets(members, groups)

    found = classes.join(groups, classes["first"] == groups["vertex"], "left").select(*key, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", *key).join(found, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document, by shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=2)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: the one with the least doc_id of each group stays."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)

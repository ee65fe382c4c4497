"""Near-duplicate documents by ProbMinHash over weighted five-word shingles.

Each shingle of a text sends arrivals at a rate equal to its weight; each arrival
falls into a random register, which keeps its first visitor. A shingle stops once
its next arrival comes after every register of the text is taken. Two texts agree in
a register with a chance equal to their probability Jaccard similarity. Links are
defined on sets, so every distinct shingle weighs one here, and that chance is the
share of common shingles. Bands of registers then name candidates, and the whole
shingle sets decide. Texts of similarity 0.8 share a band with a chance of 0.9996.

Texts of equal words form a class, and one document stands for it. In a bucket
of candidates all are compared with one centre instead of with each other. Where a
bucket then still holds several groups, its texts are compared wherever they
share one of their rarest shingles, so no link between them is lost.
"""

from __future__ import annotations

from itertools import count
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks, repeats, vectors
from churnlens.llm.components import components
from churnlens.llm.window_dedup import word_codes
from churnlens.sources import store

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
HASH_BITS = 44
#: Bytes of text that are sketched at once.
BLOCK_BYTES = 1 << 19
#: Counters of shingles, all in one broadcast array, and how many of them make a row when tasks add theirs up.
COUNTERS, COUNTERS_A_ROW = 1 << 20, 256
#: Bits to mark documents with.
MOST_MARKS = 1 << 27


def shingles(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each text's distinct shingles, in order.
    A text of one to four words has one shingle, all its words."""
    n = np.diff(bounds)
    each = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), each)
    start = blocks.ranges(bounds[:-1], each)
    found = repeats.Fingerprints(codes)(start, start + np.minimum(SHINGLE, n[text]))
    key = np.sort(text.astype(np.uint64) << np.uint64(HASH_BITS) | found >> np.uint64(64 - HASH_BITS))
    key = key[np.r_[True, key[1:] != key[:-1]][:len(key)]]
    return (key >> np.uint64(HASH_BITS)).astype(np.int64), key & np.uint64((1 << HASH_BITS) - 1)


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """The first visitor of every register of every text."""
    first = np.full(n_texts * REGISTERS, np.inf)
    visitor = np.zeros(n_texts * REGISTERS, np.uint64)
    now, number = np.zeros(len(text)), 0
    while len(text):
        number += 1
        random = blocks.mix(shingle + np.uint64(number * int(repeats.BASE) % 2**64))
        now = now - np.log1p(-((random >> np.uint64(11)) * 2.0 ** -53)) / weight
        register = text * REGISTERS + ((random & np.uint64(0x7FF)) * np.uint64(REGISTERS) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(first, register, now)
        won = now == first[register]
        visitor[register[won]] = shingle[won]
        active = now < first.reshape(n_texts, REGISTERS).max(1)[text]
        text, shingle, weight, now = text[active], shingle[active], weight[active], now[active]
    return visitor.reshape(n_texts, REGISTERS)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, content (a hash of all words), bands[] and shingles[] (sorted, distinct) of texts with words."""
    def run(batches):
        for batch in blocks.by_size(batches, "text", BLOCK_BYTES):
            codes, bounds = word_codes(batch.column("text"))
            text, shingle = shingles(codes, bounds)
            registers = signatures(text, shingle, np.ones(len(text)), batch.num_rows).reshape(-1, BANDS, ROWS)
            band = np.zeros(registers.shape[:2], np.uint64)
            for i in range(ROWS):
                band = blocks.mix(band * repeats.BASE + registers[:, :, i])
            content = repeats.Fingerprints(codes)(bounds[:-1], bounds[1:]) ^ np.diff(bounds).astype(np.uint64)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(content.view(np.int64)), repeats.lists(band.ravel().view(np.int64), np.arange(batch.num_rows + 1) * BANDS, pa.int64()),
                 repeats.lists((shingle >> np.uint64(HASH_BITS - 32)).astype(np.uint32).view(np.int32), cuts, pa.int32())],
                ["doc_id", "content", "bands", "shingles"]).filter(pa.array(np.diff(bounds) > 0))

    return docs.mapInArrow(run, "doc_id bigint, content bigint, bands array<bigint>, shingles array<int>")


def among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in `ids`, and a few others, without an exchange of rows.

    The ids are marked in bitmaps, which take 64 bits an id and 16 MB at most; once those
    are full, more and more other rows pass."""
    bits = 1 << min(MOST_MARKS.bit_length() - 1, (64 * ids.count()).bit_length())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    maps = ids.select(place.alias("__place")).groupBy(F.bitmap_bucket_number("__place").alias("__map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__place")).alias("__marks"))
    at = F.bitmap_bit_position("__place")
    byte = F.conv(F.hex(F.substring("__marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("__place", place).withColumn("__map", F.bitmap_bucket_number("__place"))
            .join(F.broadcast(maps), "__map").where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns))


def similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets are at least so similar."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"s{name}"))
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(both >= similarity * (F.size("sa") + F.size("sb") - both)).select("a", "b"))


def occurrences(sets: DataFrame) -> np.ndarray:
    """How often each shingle occurs in all sets, or more: shingles share a fixed
    number of counters, so the result takes 4 MB for any input."""
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(counter(batch.column("shingles").flatten()), minlength=COUNTERS)
        parts = np.arange(COUNTERS // COUNTERS_A_ROW + 1)
        yield pa.RecordBatch.from_arrays([pa.array(parts[:-1]), repeats.lists(total, parts * COUNTERS_A_ROW, pa.int64())], ["part", "n"])

    def add(table: pa.Table) -> pa.Table:
        total = vectors.matrix(table["n"].combine_chunks()).sum(0)
        return pa.table({"part": table["part"][:1], "n": repeats.lists(total, np.array([0, len(total)]), pa.int64())})

    kind = "part bigint, n array<bigint>"
    rows = sets.select("shingles").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).orderBy("part").toArrow()
    total = rows["n"].combine_chunks().flatten().to_numpy() if rows.num_rows else np.zeros(COUNTERS)
    return np.minimum(total, np.iinfo(np.int32).max).astype(np.int32)


def counter(shingles: pa.Array) -> np.ndarray:
    return shingles.to_numpy(zero_copy_only=False).view(np.uint32) % COUNTERS


def rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each document: shingle, doc_id, size (of its set) and rest.

    Put the shingles of all documents in one order, rare ones first. From the first
    one that two sets share, `rest` shingles of a set are left, and no more than those can
    be shared; so similar sets share one of those returned, and most that share
    just a common passage can be told apart there. Shingles that only one document
    has are left out.
    """
    counts = sets.sparkSession.sparkContext.broadcast(occurrences(sets))

    def run(batches):
        for batch in batches:
            column = batch.column("shingles")
            n = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            text = np.repeat(np.arange(len(n)), n)
            shingle, seen = column.flatten().to_numpy(zero_copy_only=False), counts.value[counter(column.flatten())]
            order = np.lexsort((shingle, seen, text))
            place = blocks.ranges(np.zeros(len(n), np.int64), n)
            size = n[text]
            kept = np.flatnonzero((size - place >= similarity * size - 1e-9) & (seen[order] > 1))
            yield pa.RecordBatch.from_arrays([pa.array(shingle[order][kept]), batch.column("doc_id").take(pa.array(text[kept])), pa.array(size[kept]), pa.array((size - place)[kept])],
                                             ["shingle", "doc_id", "size", "rest"])

    return sets.select("doc_id", "shingles").mapInArrow(run, "shingle int, doc_id bigint, size bigint, rest bigint")


def with_component(members: DataFrame, group: DataFrame) -> DataFrame:
    return (members.join(group.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))


def join_groups(sets: DataFrame, group: DataFrame, similarity: float) -> DataFrame:
    """Connect what belongs together but is not connected through a bucket's centre.

    sets: the documents to connect; group: node and component as found so far.
    Documents meet again where they share a rare shingle. There, documents
    outside the main group are compared with all that are in
    other groups. If that is much, as in a large group whose members differ a little
    each, they first meet one centre, as long as this at least halves the work.
    """
    spark, before = sets.sparkSession, None
    rare = store.materialize(spark, rare_shingles(sets, similarity), "rare-shingles")
    shared = rare.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    rare = store.materialize(spark, rare.join(shared, "shingle", "left_semi"), "shared-shingles")
    n_rare = rare.count()
    for number in count():
        placed = with_component(rare, group)
        head = F.min(F.struct(F.xxhash64("doc_id", F.lit(number)), "doc_id", "component"))
        heads = placed.groupBy("shingle").agg(head.alias("head"), F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        placed = store.materialize(spark, placed.join(heads.where("low < high"), "shingle")
                                   .select("shingle", "doc_id", "size", "rest", "component", "n", F.col("head.doc_id").alias("centre"), F.col("head.component").alias("main")), "placed")
        apart = placed.where("component != main")
        work = apart.agg(F.sum("n")).first()[0] or 0
        if not work:
            return group
        last = work <= n_rare or (before is not None and 2 * work > before)
        if last:
            others = apart.select(F.col("shingle").alias("same"), F.col("doc_id").alias("a"), F.col("component").alias("other"), F.col("size").alias("other_size"), F.col("rest").alias("other_rest"))
            can_reach = F.least("rest", "other_rest") >= similarity / (1 + similarity) * (F.col("size") + F.col("other_size")) - 1e-6
            pairs = (placed.join(others, (F.col("shingle") == F.col("same")) & (F.col("component") != F.col("other")) & can_reach)
                     .select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")))
        else:
            pairs = apart.select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
        more = similar(pairs.distinct(), sets, similarity)
        group = components(group.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
        if last:
            return group
        before = work


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document: doc_id, class_id (smallest document with the same
    words), group_id (smallest document connected by links) and kept (is it that one?).

    Letter case and white space don't matter. Documents are linked if at least
    `similarity` of the five-word shingles in either are in both. A null text,
    or one without words, is linked with nothing. The key is a unique integer; repeated
    rows are returned as often as they occur, and a null key has no group.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col(key).cast("long").alias("doc_id"), F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    sketch = store.materialize(spark, sketches(ids), "sketches")
    classes = sketch.groupBy("content").agg(F.min("doc_id").alias("class_id"))
    own = store.materialize(spark, sketch.select("doc_id", "content").join(classes, "content").groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "classes")

    # Buckets of two classes or more; the smallest document of a bucket is its centre.
    members = (sketch.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
               .select("doc_id", F.posexplode("bands").alias("band", "hash")))
    buckets = members.groupBy("band", "hash").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = store.materialize(spark, members.join(buckets, ["band", "hash"]), "buckets")
    sets = store.materialize(spark, among(sketch.select("doc_id", "shingles"), members.select("doc_id").distinct()), "shingles")
    pairs = members.where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    group = components(similar(pairs, sets, similarity))
    several = with_component(members, group).groupBy("band", "hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = members.join(several, ["band", "hash"], "left_semi").select("doc_id").distinct()
    group = join_groups(store.materialize(spark, sets.join(apart, "doc_id", "left_semi"), "apart"), group, similarity)
    group = group.select(F.col("node").alias("class_id"), "component")
    return (ids.select("doc_id").join(own, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
            .join(group, "class_id", "left").select("doc_id", "class_id", F.coalesce("component", "class_id").alias("group_id"))
            .withColumn("kept", F.col("doc_id") == F.col("group_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

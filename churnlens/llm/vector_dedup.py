"""Near-duplicate vectors by Euclidean p-stable hashing.

Normalised vectors are projected on random directions and each projection is
cut into steps; vectors that agree in all steps of a table share a bucket, and
buckets are compared by exact cosine. Several tables find a link at the
threshold with the chance asked for. A pair counts in the first table where it
shares a bucket, so numbers of links add up without a list of all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks, vectors
from churnlens.llm.components import components
from churnlens.sources import store

COSINE = 0.9
#: Width of a step, for vectors of length 1. About 2 takes the fewest tables.
STEP = 2.0
#: Vectors in a comparison block; a larger bucket is compared block by block.
BLOCK = 32_768
#: Unrelated vectors that a bucket holds on average, at most. Every table moves all
#: vectors once, so buckets are as large as matrix products compare with ease.
STRANGERS = 8192
PART_ROWS = 20_000
#: Products of two vectors held at once.
PRODUCTS = 1 << 22


def agreement(distance: float) -> float:
    """Chance that two vectors at this distance fall into the same step of one projection."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def tables_for(n: int, cosine: float, recall: float) -> tuple[int, int]:
    """Number of tables and of projections in each, for n vectors."""
    far, near = agreement(math.sqrt(2)), agreement(math.sqrt(2 - 2 * cosine))
    projections = max(1, math.ceil(math.log(max(n, 1) / STRANGERS) / -math.log(far)))
    return math.ceil(math.log(1 - recall) / math.log(1 - near ** projections)), projections


def unit_vectors(column, length) -> np.ndarray:
    """The vectors of an Arrow list column, divided by their lengths in double precision."""
    return vectors.matrix(column).astype(np.float64) / length.to_numpy()[:, None]


def hashed(df: DataFrame, tables: int, projections: int, dim: int, seed: int = 5) -> DataFrame:
    """Adds codes: the bucket of each vector in every table."""
    def run(batches):
        rng = np.random.default_rng(seed)
        directions, shifts = rng.normal(size=(dim, tables * projections)), rng.uniform(0, STEP, tables * projections)
        for batch in batches:
            v = unit_vectors(batch.column("vector"), batch.column("length"))
            steps = np.floor((v @ directions + shifts) / STEP).astype(np.int64).astype(np.uint64).reshape(-1, tables, projections)
            code = np.zeros(steps.shape[:2], np.uint64)
            for i in range(projections):
                code = blocks.mix(code * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, i])
            code = pa.array((code >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1) * tables, pa.int32()), code)],
                                             [*batch.schema.names, "codes"])

    return df.mapInArrow(run, f"vec_id bigint, copies bigint, vector {df.schema['vector'].dataType.simpleString()}, length double, codes array<int>")


def linked(v: np.ndarray, codes: np.ndarray, table: int, side: np.ndarray, cosine: float):
    """Pairs (i, j) of one unit with this cosine or more that share no bucket in an earlier
    table. side: 0 and 1 for the two blocks of the unit; all 0 if it is one block."""
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    alone = not len(second)
    second = first if alone else second
    step = max(1, PRODUCTS // max(len(second), 1))
    for at in range(0, len(first), step):
        rows = first[at:at + step]
        i, j = np.nonzero(v[rows] @ v[second].T >= cosine)
        i, j = rows[i], second[j]
        if alone:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 100_000):
            a, b = i[part:part + 100_000], j[part:part + 100_000]
            new = ~(codes[a, :table] == codes[b, :table]).any(1)
            yield a[new], b[new]


def compare(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("table", "ascending"), ("code", "ascending"), ("low", "ascending"), ("high", "ascending")])
        unit = np.stack([table[c].to_numpy().astype(np.int64) for c in ("table", "code", "low", "high")], 1)
        ids, copies, own = (table[c].to_numpy() for c in ("vec_id", "copies", "own"))
        v = unit_vectors(table["vector"].combine_chunks(), table["length"])
        codes = vectors.matrix(table["codes"].combine_chunks())
        cuts = np.r_[0, np.flatnonzero((unit[1:] != unit[:-1]).any(1)) + 1, len(ids)]
        counts, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start, stop in zip(cuts, cuts[1:], strict=False):
            number, _, low, high = unit[start]
            if stop - start < 2:
                continue
            group = slice(start, stop)
            here = np.arange(stop - start)
            for a, b in linked(v[group], codes[group], number, (own[group] != low).astype(int), cosine):
                counts[group] += np.bincount(a, copies[group][b], stop - start).astype(np.int64) + np.bincount(b, copies[group][a], stop - start).astype(np.int64)
                # Of the pairs, only a forest that connects the same vectors goes on.
                while (here[a] != here[b]).any():
                    least = np.minimum(here[a], here[b])
                    np.minimum.at(here, here[a], least)
                    np.minimum.at(here, here[b], least)
                    here = here[here]
            label[group] = start + here
        told = (counts > 0) | (label != np.arange(len(ids)))
        return pa.table({"vec_id": ids[told], "n": counts[told], "other": ids[label[told]]})

    return run


def near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE, recall: float = 0.98) -> DataFrame:
    """One row for each vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest one reachable by links, itself included) and kept.

    Vectors are linked at this cosine or more, in double precision. A link exactly at the
    threshold is found with chance `recall`, closer ones more surely. Equal vectors are
    compared once. Null, zero and non-finite vectors are linked with nothing. The
    key is a unique, non-null integer.
    """
    spark = df.sparkSession
    valid = vectors.usable(df, key, vector)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    own = store.materialize(spark, valid.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    # Single-precision vectors travel as such, which loses nothing.
    kind = "array<float>" if df.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    plain = own.select(F.col("first").alias("vec_id"), "copies", F.col("vector").cast(kind).alias("vector"), length.alias("length"))
    tables, projections = tables_for(own.count(), cosine, recall)
    coded = store.materialize(spark, hashed(plain, tables, projections, vectors.dimension(own)), "vector-codes")

    # Buckets beyond one block become units of two blocks each.
    sizes = coded.select(F.posexplode("codes").alias("table", "code")).groupBy("table", "code").count().where("count > 1")
    sizes = sizes.select("table", "code", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    parts = max(1, math.ceil(own.count() * tables / PART_ROWS))
    units = (coded.select("*", F.posexplode("codes").alias("table", "code")).join(sizes, ["table", "code"])
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", "copies", "vector", "length", "codes", "table", "code", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
             .withColumn("part", F.pmod(F.xxhash64("table", "code", "low", "high"), F.lit(parts))))
    found = store.materialize(spark, units.groupBy("part").applyInArrow(compare(cosine), "vec_id bigint, n bigint, other bigint"), "vector-links")
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n").alias("n"))
    group = components(found, "vec_id", "other").select(F.col("node").alias("first"), "component")
    placed = (valid.join(own, "vector").select("vec_id", "first", "copies").join(counts, "first", "left").join(group, "first", "left")
              .select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    return (df.select(F.col(key).cast("long").alias("vec_id")).join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

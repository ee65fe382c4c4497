"""Repeatable stratified splitting, fold assignment, class weights and
minority oversampling (SMOTE).

Randomness comes from `xxhash64(key, seed, ...)`, never from `rand()`, so a
recomputed partition (after a lost executor) draws the same values and the
result depends only on the rows and the seed.

Positions within a class are running counts in hash order, computed with
bucketed prefix sums (operators.metrics.prefix_sums): no window ever holds a
whole class.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.metrics import prefix_sums
from churnlens.operators.neighbours import nearest_neighbours

HASH_BUCKET_SHIFT = 48  # 2^16 buckets over the signed 64-bit hash range


def _hash_order(key: str, seed: int, salt: str) -> F.Column:
    return F.xxhash64(F.col(key), F.lit(seed), F.lit(salt))


def class_positions(df: DataFrame, key: str, label: str, seed: int, salt: str) -> DataFrame:
    """Add `pos` (1-based position within the label class in hash order,
    ties by key) and `class_rows` (size of the class)."""
    h = _hash_order(key, seed, salt)
    with_h = df.withColumn("__h", h).withColumn("__one", F.lit(1))
    ranked = prefix_sums(with_h, [label], F.struct(F.col("__h"), F.col(key)),
                         F.shiftright(F.col("__h"), HASH_BUCKET_SHIFT), ["__one"])
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("class_rows"))
    return (ranked.join(F.broadcast(sizes), label)
            .withColumnRenamed("cum___one", "pos").drop("__h", "__one"))


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add `split`: per class exactly round(test_share * n) rows (halves up)
    are 'test', chosen by hash order, the rest 'train'. The class-size
    table broadcast into the join has one row per class."""
    pos = class_positions(df, key, label, seed, "split")
    n_test = F.floor(F.col("class_rows") * F.lit(test_share) + F.lit(0.5))
    return pos.select(*df.columns, F.when(F.col("pos") <= n_test, "test").otherwise("train")
                      .alias("split"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add `fold` in 0..k-1: consecutive positions in hash order cycle
    through the folds, so per class the fold sizes differ by at most one."""
    pos = class_positions(df, key, label, seed, "fold")
    return pos.select(*df.columns, ((F.col("pos") - 1) % k).cast("int").alias("fold"))


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    row = df.agg(F.count(F.when(F.col(label) == 0, True)).alias("n0"),
                 F.count(F.when(F.col(label) == 1, True)).alias("n1")).collect()[0]
    return row.n0, row.n1


def oversampled_counts(n0: int, n1: int, ratio: float = 0.5) -> dict[int, int]:
    """Class sizes after oversampling the minority to `ratio` x majority."""
    if n1 <= n0:
        return {0: n0, 1: max(n1, int(np.floor(ratio * n0)))}
    return {1: n1, 0: max(n0, int(np.floor(ratio * n1)))}


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    n = sum(counts.values())
    return {c: (n / (2.0 * m) if m else 0.0) for c, m in counts.items()}


# ----------------------------------------------------------------- SMOTE

def smote(minority: DataFrame, key: str, count: int, k: int = 5, seed: int = 42) -> DataFrame:
    """`count` synthetic rows: synthetic_id, base_id, neighbor_id, gap,
    features = base + gap * (neighbor - base).

    Draw j picks its base row uniformly (by hash of (seed, j) over the dense
    positions of the minority rows), one of the base's k nearest neighbours
    uniformly, and gap uniform in [0, 1) from 53 hash bits. The draws are a
    `spark.range(count)` joined to the minority by position, so they are
    spread over the cluster."""
    spark = minority.sparkSession
    schema = "synthetic_id bigint, base_id string, neighbor_id string, gap double, features array<double>"
    n1 = minority.count()
    if count <= 0 or n1 < 2:
        return spark.createDataFrame([], schema)
    nn = nearest_neighbours(minority, key, k)
    ranked = class_positions(minority.withColumn("__c", F.lit(0)), key, "__c", seed, "smote-base")
    base = ranked.select(F.col("pos").alias("base_pos"), F.col(key).alias("base_id"),
                         F.col("features").alias("base_f")).join(
        nn.withColumnRenamed(key, "base_id"), "base_id")
    draws = spark.range(count).select(
        F.col("id").alias("synthetic_id"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("base")), F.lit(n1)) + 1).alias("base_pos"),
        F.xxhash64(F.lit(seed), F.col("id"), F.lit("nbr")).alias("hn"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("gap")), F.lit(1 << 53))
         / F.lit(float(1 << 53))).alias("gap"))
    picked = draws.join(base, "base_pos").withColumn(
        "neighbor_id", F.element_at("neighbours", (F.pmod("hn", F.size("neighbours")) + 1).cast("int")))
    feats = minority.select(F.col(key).alias("neighbor_id"), F.col("features").alias("nb_f"))
    out = picked.join(feats, "neighbor_id")
    return out.select("synthetic_id", "base_id", "neighbor_id", "gap",
                      F.zip_with("base_f", "nb_f", lambda b, n: b + F.col("gap") * (n - b))
                      .alias("features"))

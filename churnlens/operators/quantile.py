"""Exact quantiles (linear interpolation between order statistics) in
bounded memory.

Spark's exact `percentile` keeps a map of every distinct value of a column
in its aggregation buffer, and the final merge runs in one task: unbounded
for continuous columns. This module finds the same order statistics from
running sums over value ranges:

1. Count how often each value of each column occurs. Map tasks add up
   repeated values first, so a value that fills a third of the rows is no
   hot spot. The counts are cached for the passes that follow.
2. Each requested probability p needs the values at ranks floor(p (n - 1))
   and the next one. While the value range holding a wanted rank still has
   more than `max_exact` distinct values, one pass builds a `bins`-bucket
   histogram of that range for every unresolved rank of every column at
   once (the small table of open ranges is broadcast); running sums tell
   the bucket containing the rank, which becomes the new range. Each pass
   shrinks a range by about `bins` times.
3. When a range holds at most `max_exact` values, these and their counts
   reach the driver and the rank is read off exactly.

Memory per task and on the driver is bounded by `bins` and `max_exact`,
whatever the table size.
"""

from __future__ import annotations

import math
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024
MAX_EXACT = 1024
#: Values beyond it count as infinite, and as it while ranges narrow: so the width of any range is a finite number.
LARGEST = 8e307
#: The smallest positive double, so that no bucket has a width of 0.
LEAST_WIDTH = 5e-324


def _value_counts(df: DataFrame, columns: list[str], weight: str | None) -> DataFrame:
    """c (index of the column), v (value) and w (rows that have it)."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pairs = F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v"))
                      for i, c in enumerate(columns)])
    return (df.select(F.explode(pairs).alias("e"), w.alias("w"))
            .filter(F.col("e.v").isNotNull() & ~F.isnan("e.v") & (F.col("w") > 0))
            .groupBy(F.col("e.c").alias("c"), F.greatest(F.least("e.v", F.lit(LARGEST)), F.lit(-LARGEST)).alias("v"))
            .agg(F.sum("w").alias("w")))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], weight: str | None = None,
                    bins: int = BINS, max_exact: int = MAX_EXACT) -> dict:
    """{(column, p): value} with linear interpolation at p (n - 1); NULL
    values (and NaN) are skipped; a column without values gives None.
    `weight` names an integer column counting how many rows a row stands for."""
    counted = _value_counts(df, columns, weight).persist()
    try:
        totals, found = _order_statistics(counted, probs, bins, max_exact)
    finally:
        counted.unpersist()
    out = {}
    for i, c in enumerate(columns):
        for p in probs:
            if i not in totals:
                out[(c, p)] = None
                continue
            position, low, high = _ranks(p, totals[i])
            v0, v1 = (math.copysign(math.inf, v) if abs(v) >= LARGEST else v for v in (found[(i, low)], found[(i, high)]))
            out[(c, p)] = v0 if v0 == v1 or position == low or math.isinf(v0) else v0 + (position - low) * (v1 - v0)
    return out


def _ranks(p: float, n: int) -> tuple[float, int, int]:
    """The position of a quantile among n rows, and the ranks on both sides."""
    position = p * (n - 1)
    low = int(math.floor(position))
    return position, low, min(low + 1, n - 1)


def _order_statistics(counted: DataFrame, probs: list[float], bins: int, max_exact: int) -> tuple[dict, dict]:
    """Rows of each column, and the value at each wanted (column, rank)."""
    spark = counted.sparkSession
    stats = counted.groupBy("c").agg(F.sum("w").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                                     F.count(F.lit(1)).alias("values")).collect()
    totals = {r.c: r.n for r in stats}
    # open_[(c, rank)] = [lowest, highest, rows below, distinct values]
    open_ = {(r.c, k): [r.lo, r.hi, 0, r["values"]] for r in stats for p in probs for k in _ranks(p, r.n)[1:]}
    found = {}
    while open_:
        # ranges that are single values are resolved without a pass
        for key, (a, b, _below, _values) in list(open_.items()):
            if a == b:
                found[key] = a
                del open_[key]
        small = {k: v for k, v in open_.items() if v[3] <= max_exact}
        big = {k: v for k, v in open_.items() if v[3] > max_exact}
        if small:
            _resolve_small(spark, counted, small, found)
            for k in small:
                del open_[k]
        if big:
            _narrow(spark, counted, big, bins)
            open_.update(big)
    return totals, found


def _ranges_frame(spark, ranges: dict):
    rows = [(tid, k[0], float(v[0]), float(v[1])) for tid, (k, v) in enumerate(ranges.items())]
    return spark.createDataFrame(rows, "tid int, c int, a double, b double"), list(ranges)


def _narrow(spark, counted: DataFrame, big: dict, bins: int) -> None:
    """One pass: histogram of every open range; keep the bucket holding the rank."""
    frame, keys = _ranges_frame(spark, big)
    width = F.greatest((F.col("b") - F.col("a")) / bins, F.lit(LEAST_WIDTH))
    joined = counted.join(F.broadcast(frame), "c").filter((F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b")))
    bucket = F.least(F.floor((F.col("v") - F.col("a")) / width), F.lit(bins - 1)).cast("int")
    hist = (joined.groupBy("tid", bucket.alias("bk"))
            .agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("values"),
                 F.min("v").alias("lo"), F.max("v").alias("hi"))
            .collect())
    by_tid = {}
    for r in hist:
        by_tid.setdefault(r.tid, []).append(r)
    for tid, key in enumerate(keys):
        a, b, below, _values = big[key]
        rank = key[1]
        acc = below
        for r in sorted(by_tid.get(tid, []), key=lambda r: r.bk):
            if acc + r.w > rank:
                big[key] = [r.lo, r.hi, acc, r["values"]]
                break
            acc += r.w


def _resolve_small(spark, counted: DataFrame, small: dict, found: dict) -> None:
    """Collect (value, weight) of every small range and read the ranks off."""
    frame, keys = _ranges_frame(spark, small)
    joined = counted.join(F.broadcast(frame), "c").filter((F.col("v") >= F.col("a")) & (F.col("v") <= F.col("b")))
    vals = joined.select("tid", "v", "w").collect()
    by_tid = {}
    for r in vals:
        by_tid.setdefault(r.tid, []).append((r.v, r.w))
    for tid, key in enumerate(keys):
        _a, _b, below, _values = small[key]
        pairs = sorted(by_tid.get(tid, []))
        cum, acc = [], below
        for _v, w in pairs:
            acc += w
            cum.append(acc)
        found[key] = pairs[bisect_right(cum, key[1])][0]

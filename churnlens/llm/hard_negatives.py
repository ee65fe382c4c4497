"""Hard negatives for contrastive training, from exact integer products of packed numbers.

Vector components become integers. Two candidates are biased to be non-negative and
packed into separate fields of one wide number, so that one multiplication for each
component of an anchor serves both; the fields of the sum are unpacked into exact inner
products. The wide numbers are doubles with 53 exact bits, which matrix products take.

Anchors meet all candidates in blocks, twice: once for the positives, the closest rows
of the same label, and once for the closest rows of other labels whose scores lie in a
range below each positive's.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive.
LOWEST, HIGHEST = 50, 95
ANCHOR_BLOCK, CANDIDATE_BLOCK = 4096, 16384
SLICE = 256


class PackedCandidates:
    """Integer vectors, packed for exact inner products with others."""

    def __init__(self, v: np.ndarray, largest: int):
        """largest: a bound of the components of both sides, in absolute value."""
        self.n, self.dim = v.shape
        self.bias = largest
        # Biased components lie between 0 and 2 * bias on both sides.
        self.field = max(1, (self.dim * (2 * largest) ** 2).bit_length())
        exact, kind = (53, np.float64) if self.field <= 53 else (63, np.int64)
        if self.field > exact:
            raise ValueError(f"components up to {largest / SCALE} are too large for exact products of {self.dim} dimensions")
        self.fields = exact // self.field
        biased = np.zeros((-(-self.n // self.fields) * self.fields, self.dim), kind)
        biased[:self.n] = v + self.bias
        # Field f holds the f-th part of the rows.
        parts = biased.reshape(self.fields, -1, self.dim)
        self.packed = sum(part * kind(1 << self.field * f) for f, part in enumerate(parts)).T
        self.sums = v.sum(1)

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of integer anchors (rows) with all candidates (columns)."""
        wide = ((anchors + self.bias).astype(self.packed.dtype) @ self.packed).astype(np.int64)
        mask = (1 << self.field) - 1
        biased = np.concatenate([wide >> self.field * f & mask for f in range(self.fields)], 1)[:, :self.n]
        return biased - self.bias * (anchors.sum(1)[:, None] + self.sums) - self.dim * self.bias ** 2


def best(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k highest allowed scores in each row, ties to the smaller id."""
    if score.shape[1] > k:
        masked = np.where(allowed, score, np.iinfo(np.int64).min)
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -score[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def one_per_id(ids: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Which rows to use: of rows with one id, the one with the smallest components."""
    unique, first = np.unique(ids, return_index=True)
    return first if len(unique) == len(ids) else (order := np.lexsort((*v.T[::-1], ids)))[np.unique(ids[order], return_index=True)[1]]


class Blocks:
    """Anchors and candidates of a table, which meet in blocks of bounded size."""

    def __init__(self, df: DataFrame, is_anchor: Column, key: str, vector: str, label: str):
        v = F.col("vector")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = (df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
                .where(F.col("id").isNotNull() & F.col("label").isNotNull() & v.isNotNull() & finite))
        size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.coalesce(F.max(F.size(v)), F.lit(0)).alias("dim"),
                        F.coalesce(F.max(F.array_max(F.transform(v, F.abs))).cast("double"), F.lit(0.0)).alias("largest")).first()
        self.dim, self.largest = size.dim, math.floor(SCALE * size.largest) + 1
        self.across, self.down = max(1, math.ceil(size.rows / CANDIDATE_BLOCK)), max(1, math.ceil(size.anchors / ANCHOR_BLOCK))
        missing = F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(self.dim) - F.size(v))
        self.rows = rows.withColumn("vector", F.concat(v, missing))

    def meet(self, anchors: DataFrame, find, columns: list[str]) -> DataFrame:
        """The long `columns` that find(anchors, rows, products) gives as arrays for every block
        of anchors and of rows. Both are data frames with id and code, the latter equal where
        labels are, and anchors also with their further columns; products has an anchor a row."""
        place = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        both = (anchors.withColumn("anchor", F.lit(True)).withColumns({"y": place(self.down), "x": each(self.across)})
                .unionByName(self.rows.withColumn("anchor", F.lit(False)).withColumns({"x": place(self.across), "y": each(self.down)}), allowMissingColumns=True))
        dim, largest = self.dim, self.largest

        def run(table: pa.Table) -> pa.Table:
            v = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["vector"].chunks]).astype(np.float64)
            v = np.floor(SCALE * v).astype(np.int64).reshape(len(table), dim)
            frame = table.drop_columns(["vector", "x", "y"]).to_pandas()
            frame["code"] = pd.factorize(frame["label"])[0]
            asked, ids = frame["anchor"].to_numpy(), frame["id"].to_numpy()
            a, c = (rows[one_per_id(ids[rows], v[rows])] for rows in (np.flatnonzero(asked), np.flatnonzero(~asked)))
            found = [[np.empty(0, np.int64)] * len(columns)]
            if len(a) and len(c):
                packed = PackedCandidates(v[c], largest)
                found += [find(frame.iloc[part], frame.iloc[c], packed.products(v[part])) for part in np.split(a, range(SLICE, len(a), SLICE))]
            return pa.table([np.concatenate(parts) for parts in zip(*found, strict=True)], columns)

        return both.groupBy("x", "y").applyInArrow(run, ", ".join(f"{c} bigint" for c in columns))


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, products: np.ndarray) -> list[np.ndarray]:
    ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
    same = anchors["code"].to_numpy()[:, None] == rows["code"].to_numpy()
    a, c = best(products, same & (own[:, None] != ids), ids, POSITIVES)
    return [own[a], ids[c], products[a, c]]


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, products: np.ndarray) -> list[np.ndarray]:
    ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
    other = anchors["code"].to_numpy()[:, None] != rows["code"].to_numpy()
    found = []
    for i in range(POSITIVES):
        known = np.array([i < len(p) for p in anchors["positives"]])
        positive = [np.array([p[i][name] if k else 0 for p, k in zip(anchors["positives"], known, strict=True)], np.int64)
                    for name in ("positive_id", "positive_score")]
        score = positive[1][:, None]
        # Whole-number bounds of LOWEST % and HIGHEST % of the positive's score.
        within = (products >= -(-LOWEST * score // 100)) & (products <= HIGHEST * score // 100)
        a, c = best(products, other & within & known[:, None], ids, NEGATIVES)
        found.append([own[a], positive[0][a], ids[c], positive[1][a], products[a, c]])
    return [np.concatenate(parts) for parts in zip(*found, strict=True)]


def mine(df: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    An anchor's positives are the POSITIVES other rows of its label with the highest scores;
    for each, the NEGATIVES rows of other labels follow that have the highest scores among
    those between LOWEST and HIGHEST percent of the positive's. Where there are fewer, all
    are returned. Scores are inner products of the vectors' components times SCALE, rounded
    down; ties go to the smaller id.

    is_anchor: boolean column over `df` that names the anchors. Rows take no part if their
    id, label, vector or a component of it is null or not finite. A shorter vector counts
    as filled up with zeros. Of rows that share an id, one counts.
    """
    met = Blocks(df, is_anchor, key, vector, label)
    found = met.meet(met.rows.where("anchor").select("id", "label", "vector"), _positives, ["anchor_id", "positive_id", "positive_score"])
    closest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (found.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= POSITIVES)
                 .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    anchors = met.rows.where("anchor").select("id", "label", "vector").join(positives, "id")
    found = met.meet(anchors, _negatives, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

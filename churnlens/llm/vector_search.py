"""Nearest neighbours by inner product with randomly rotated one-bit codes.

After a random rotation, a vector is coded as one sign bit for each dimension and
a scale. What this leaves of the vector is coded in the same way again, a few times.
The inner product with a query follows from the codes, with a known error. Only
vectors whose upper bound reaches the best ones found so far are scored exactly.
Queries and vectors meet in blocks: every block of the one with every block of
the other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm import vectors

NEIGHBOURS = 20
VECTOR_BLOCK, QUERY_BLOCK = 8192, 4096
#: One-bit codes of each vector, and standard errors that a bound allows for.
CODES, SIGMAS = 4, 3.0
SLICE = 64


def rotation(dim: int, seed: int = 9) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]


class OneBitIndex:
    """Some vectors as their codes give them; estimates inner products with queries, and their error."""

    def __init__(self, v: np.ndarray, turn: np.ndarray):
        turned = v @ turn
        rest = turned.copy()
        for _ in range(CODES):
            rest -= np.where(rest > 0, 1.0, -1.0) * np.abs(rest).mean(1, keepdims=True)
        coded = turned - rest
        # At this length, a code's product with its own vector is exact; what is off is at right angles to it.
        square = (turned ** 2).sum(1)
        self.coded = coded * (square / (coded * turned).sum(1))[:, None]
        off = np.maximum((self.coded ** 2).sum(1) - square, 0)
        self.error = SIGMAS * np.sqrt(off / max(v.shape[1] - 1, 1)) + 1e-9 * np.sqrt(square)

    def estimate(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries (rotated) x vectors: estimated inner product and its bound."""
        return turned @ self.coded.T, np.linalg.norm(turned, axis=1)[:, None] * self.error


def nearest(query_ids, queries, ids, v, turn, k: int):
    """The k best vectors of a block for each query, without the query's own row."""
    index = OneBitIndex(v, turn)
    for at in range(0, len(queries), SLICE):
        q, own = queries[at:at + SLICE], query_ids[at:at + SLICE]
        estimate, error = index.estimate(q @ turn)
        themselves = own[:, None] == ids[None, :]
        estimate[themselves] = -np.inf
        if len(ids) > k:
            # The exact score of the k-th best estimate is a floor that the rest must be able to reach.
            likely = np.argpartition(-estimate, k, axis=1)[:, :k]
            score = np.einsum("qkd,qd->qk", v[likely], q)
            score[np.take_along_axis(themselves, likely, 1)] = -np.inf
            wanted = estimate + error >= score.min(1, keepdims=True)
        else:
            wanted = np.ones(estimate.shape, bool)
        row, column = np.nonzero(wanted & ~themselves)
        score = np.concatenate([np.einsum("pd,pd->p", v[column[i:i + 50_000]], q[row[i:i + 50_000]]) for i in range(0, len(row), 50_000)] or [np.empty(0)])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        yield own[row[place < k]], ids[column[place < k]], score[place < k]


def search(df: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k vectors with the largest inner
    product with each query, ties to the smaller id; all, if there are fewer.

    is_query: boolean column over `key` that names the queries; every other row is a
    candidate, and so are the other queries. Scores are exact, in double precision.
    Null, zero and non-finite vectors take no part. The key is a unique, non-null integer.
    """
    valid = vectors.usable(df, key, vector)
    queries = valid.where(is_query)
    n, n_queries, dim = valid.count(), queries.count(), vectors.dimension(valid)
    vector_blocks, query_blocks = max(1, math.ceil(n / VECTOR_BLOCK)), max(1, math.ceil(n_queries / QUERY_BLOCK))
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    other = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    met = (valid.select("vec_id", "vector", F.lit(False).alias("query"), place(vector_blocks).alias("x"), other(query_blocks).alias("y"))
           .unionByName(queries.select("vec_id", "vector", F.lit(True).alias("query"), place(query_blocks).alias("y"), other(vector_blocks).alias("x"))))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        v, ids = vectors.matrix(table["vector"].combine_chunks()), table["vec_id"].to_numpy()
        asks = table["query"].to_numpy()
        found = list(nearest(ids[asks], v[asks], ids[~asks], v[~asks], rotation(dim), k)) if asks.any() and not asks.all() else []
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = met.groupBy("x", "y").applyInArrow(run, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all."""
    return search(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

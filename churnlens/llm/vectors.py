"""Columns of embedding vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """vec_id and vector (array<double>) of the rows whose vector is not null, empty or
    zero and has finite components only. Vectors must all have one length."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col("vector")
    return (df.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0)))


def matrix(column) -> np.ndarray:
    """The vectors of an Arrow list column, one a row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def dimension(df: DataFrame) -> int:
    """Length of the vectors, 0 if there are none."""
    row = df.select(F.size("vector")).first()
    return row[0] if row else 0

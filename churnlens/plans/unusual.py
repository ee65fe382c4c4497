"""How far each customer's usage lies from what is usual, all inputs taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import preprocess
from churnlens.plans.feed import current_wide_table
from churnlens.sources import store, tables

#: A covariance matrix whose eigenvalues differ by more than this factor has no usable inverse.
WIDEST_SPREAD = 1e12


def distances(rows: DataFrame, key: str, inputs: list[str]) -> DataFrame:
    """key, distance (Mahalanobis, from the mean of all rows) and top_input, the one that
    lies most standard deviations from its mean, ties by name.

    Usage is skewed, so values count by their logarithm, and negative ones as 0. Nulls take
    the median. Inputs without any value or without variance are left out; distance is null
    if the others depend on each other, and both are null if none is left."""
    logs = rows.select(key, *(F.log1p(F.greatest(F.col(c).cast("double"), F.when(F.col(c).isNotNull(), 0.0))).alias(c) for c in inputs))
    filled = store.materialize(rows.sparkSession, preprocess.MedianImputer(inputs).fit(logs).transform(logs), "usage-logs")
    spread = filled.agg(*(F.stddev_samp(c).alias(c) for c in inputs)).first()
    used = [c for c in inputs if spread[c]]
    if not used:
        return rows.select(key, F.lit(None).cast("double").alias("distance"), F.lit(None).cast("string").alias("top_input"))
    # Along the principal components, the inverse covariance is a division by the variances.
    parts = preprocess.PCA(used, variance=1.0).fit(filled)
    parts.k = len(used)
    solid = min(parts.eigenvalues) * WIDEST_SPREAD > max(parts.eigenvalues)
    squares = sum((F.col(f"pc{i}") ** 2 / v for i, v in enumerate(parts.eigenvalues, 1)), F.lit(0.0)) if solid else F.lit(None).cast("double")
    by_name = sorted(used, reverse=True)
    off = F.array_max(F.array(*(F.struct((F.abs(F.col(c) - m) / spread[c]).alias("off"), F.lit(by_name.index(c)).alias("order"), F.lit(c).alias("input"))
                                for c, m in zip(used, parts.means, strict=True))))
    return parts.transform(filled, keep=[key, off["input"].alias("top_input")]).select(key, F.sqrt(squares).alias("distance"), "top_input")


def unusual_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every customer's usage of months 6 to 8 from the usual, for fraud checks."""
    return distances(current_wide_table(spark, tables_dir), "customer_id", list(tables.REQUEST_INPUTS))

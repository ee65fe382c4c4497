"""Column statistics used for exploration and for fitting preprocessing.

Every statistic over many columns is one `agg` (one scan). Matrices of
pairwise statistics (p x p for p columns) are small and are brought to the
driver only as those p x p numbers, never as rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.quantile import exact_quantiles

MOMENTS_SCHEMA = T.StructType([T.StructField(n, T.IntegerType() if n in ("i", "j") else T.DoubleType())
                               for n in ("i", "j", "n", "sa", "sb", "saa", "sbb", "sab")])


def pairwise_moments(df: DataFrame, cols: list[str], means: list[float] | None = None) -> DataFrame:
    """i, j (i <= j), n, sa, sb, saa, sbb, sab: pairwise-complete moments of
    every column pair, over the rows where both are present.

    Each partition reduces its Arrow batches with numpy matrix products
    (mask' mask, x' mask, x^2' mask, x' x) to p x p figures, so a task emits
    p(p+1)/2 rows whatever its size; a grouped sum merges the partitions.
    Values are shifted by the column means first (one small aggregation),
    which keeps the sums of squares free of cancellation; callers that
    already know the means pass them and save that pass."""
    p = len(cols)
    if means is None:
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
        means = [row[f"m{i}"] for i in range(p)]
    shift = np.array([float(m or 0.0) for m in means])
    iu, ju = np.triu_indices(p)

    def kernel(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - shift
            m = (~np.isnan(x)).astype(float)
            z = np.where(m > 0, x, 0.0)
            parts = (m.T @ m, z.T @ m, (z * z).T @ m, z.T @ z)
            acc = parts if acc is None else tuple(a + b for a, b in zip(acc, parts))
        if acc is not None:
            n, s, ss, sxy = acc
            yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "n": n[iu, ju],
                                "sa": s[iu, ju], "sb": s[ju, iu], "saa": ss[iu, ju],
                                "sbb": ss[ju, iu], "sab": sxy[iu, ju]})

    projected = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    return (projected.mapInPandas(kernel, MOMENTS_SCHEMA)
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")]))


def _corr_from_moments():
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    cxx = F.col("saa") - sa * sa / n
    cyy = F.col("sbb") - sb * sb / n
    cxy = F.col("sab") - sa * sb / n
    constant = (cxx <= 1e-12 * F.greatest(F.col("saa"), F.lit(1e-300))) | \
        (cyy <= 1e-12 * F.greatest(F.col("sbb"), F.lit(1e-300)))
    return F.when((n >= 2) & ~constant, cxy / F.sqrt(cxx * cyy))


def covariance_matrix(df: DataFrame, cols: list[str], means: list[float] | None = None) -> np.ndarray:
    """Sample covariance matrix (pairwise-complete) as a p x p numpy array."""
    p = len(cols)
    cov = np.zeros((p, p))
    for r in pairwise_moments(df, cols, means).collect():
        v = (r.sab - r.sa * r.sb / r.n) / (r.n - 1) if r.n and r.n > 1 else 0.0
        cov[r.i, r.j] = cov[r.j, r.i] = v
    return cov


def numeric_columns(df: DataFrame, exclude=(), drop_suffixes=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType)
            and f.name not in exclude
            and not any(f.name.endswith(s) for s in drop_suffixes)]


def _nan_safe(c: F.Column) -> F.Column:
    """Spark returns NaN for a correlation with a constant side; read it as NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def pairwise_corr(df: DataFrame, cols: list[str]) -> dict:
    """{(a, b): (n, corr)} for every unordered pair a before b, over the rows
    where both are not NULL (pairwise-complete); corr is None when a side
    is constant there or fewer than two rows remain."""
    if len(cols) < 2:
        return {}
    rows = (pairwise_moments(df, cols).filter(F.col("i") < F.col("j"))
            .select("i", "j", "n", _corr_from_moments().alias("c")).collect())
    return {(cols[r.i], cols[r.j]): (int(r.n), r.c) for r in rows}


def corr_pairs_frame(spark: SparkSession, df: DataFrame, cols: list[str]) -> DataFrame:
    """col_a, col_b, n, correlation for every unordered pair (a before b),
    pairwise-complete, from the moment kernel."""
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "k int, name string")
    m = pairwise_moments(df, cols).filter(F.col("i") < F.col("j"))
    a, b = F.broadcast(names.alias("a")), F.broadcast(names.alias("b"))
    out = (m.join(a, m["i"] == F.col("a.k")).join(b, m["j"] == F.col("b.k"))
           .select(F.col("a.name").alias("col_a"), F.col("b.name").alias("col_b"),
                   F.col("n").cast("long").alias("n"), _corr_from_moments().alias("correlation"),
                   "i", "j"))
    return out.orderBy("i", "j").drop("i", "j")


def corr_with(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """column_name, correlation of each column with `target` (NULL rows of
    the column skipped; NULL when a side is constant)."""
    aggs = [F.corr(F.col(c).cast("double"), F.col(target).cast("double")).alias(f"c{i}")
            for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    out = one.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, correlation)")
    return out.withColumn("correlation", _nan_safe(F.col("correlation")))


def medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, median (exact, linear interpolation), imputed_cells.
    Medians come from the bounded-memory exact quantile search."""
    q = exact_quantiles(df, cols, [0.5])
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), True))
                     .alias(f"z{i}") for i, c in enumerate(cols)]).collect()[0]
    rows = [(c, q[(c, 0.5)], int(nulls[f"z{i}"])) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column_name string, median double, imputed_cells bigint")


def quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, median, q25, q75, scale (q75 - q25, or 1 when 0)."""
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        q25, med, q75 = q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)]
        iqr = None if q25 is None else q75 - q25
        rows.append((c, med, q25, q75, None if iqr is None else (1.0 if iqr == 0 else iqr)))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, median double, q25 double, q75 double, scale double")


def equi_width_histogram(spark: SparkSession, values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """bin, lower, upper, rows over `bins` equal-width bins of the non-null
    values; the last bin is closed. Empty bins appear with 0 rows.

    The bin of a value is floor((v - lo) / w), corrected by one where
    floating-point rounding disagrees with `lower <= v < upper`, so the
    counts follow the stated bounds exactly."""
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    # The range enters as one scalar subquery (a struct), evaluated once.
    rng = v.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi")).alias("r")).scalar()
    v = v.select("v", rng.getField("lo").alias("lo"), rng.getField("hi").alias("hi"))
    v = v.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    lo, w = F.col("lo"), F.col("w")
    raw = F.when(w > 0, F.floor((F.col("v") - lo) / w)).otherwise(F.lit(0)).cast("int")
    b1 = F.when(F.col("v") < lo + raw * w, raw - 1).otherwise(raw)
    b2 = F.when((w > 0) & (F.col("v") >= lo + (b1 + 1) * w), b1 + 1).otherwise(b1)
    binned = v.select(F.least(F.greatest(b2, F.lit(0)), F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    spine = (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
             .select("bin", rng.getField("lo").alias("lo"), rng.getField("hi").alias("hi"))
             .withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    return (spine.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * w).alias("lower"),
                    (lo + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def box_stats(values: DataFrame, group: str, col: str) -> DataFrame:
    """Box-plot figures per group: n, quartiles, iqr, whiskers, outliers.

    Pass 1 finds exact quartiles per group with the bounded quantile search
    (groups are few: they are listed first); pass 2 joins the quartile
    table (one row per group) back, broadcast, to find the whiskers and
    count outliers."""
    v = values.select(group, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = {r[group]: r["n"] for r in v.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for g, n in counts.items():
        part = v.filter(F.col(group).eqNullSafe(F.lit(g)))
        q = exact_quantiles(part, ["v"], [0.25, 0.5, 0.75])
        q1, med, q3 = q[("v", 0.25)], q[("v", 0.5)], q[("v", 0.75)]
        rows.append((g, n, q1, med, q3, q3 - q1))
    gtype = values.schema[group].dataType.simpleString()
    q = values.sparkSession.createDataFrame(
        rows, f"{group} {gtype}, n bigint, q1 double, median double, q3 double, iqr double")
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # A value below the lower whisker is exactly a value below the lower
    # fence (and likewise above), so whiskers and outliers share one pass.
    return (v.join(F.broadcast(q), group)
            .groupBy(group, "n", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
                 F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
                 F.count(F.when((F.col("v") < lo) | (F.col("v") > hi), True)).alias("outliers")))

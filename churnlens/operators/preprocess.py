"""Fitted preprocessing: median imputation, feature selection, robust
scaling and principal components.

Each estimator is fitted with Spark aggregations over the whole table and
yields a small fitted state (one figure per column, or a p x p matrix for p
features). The state is saved as a Parquet table next to the model so that
later tables are transformed with exactly the fitted figures, never refitted.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import stats
from churnlens.sources import store


def _state_frame(spark: SparkSession, rows: list[dict], schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


# ---------------------------------------------------------------- imputer

@dataclass
class MedianImputerModel:
    medians: dict[str, float | None]
    imputed_cells: dict[str, int] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
            for c, m in self.medians.items() if c in df.columns})

    def save(self, spark: SparkSession, path: str) -> None:
        schema = T.StructType([T.StructField("column_name", T.StringType()),
                               T.StructField("median", T.DoubleType()),
                               T.StructField("imputed_cells", T.LongType())])
        rows = [{"column_name": c, "median": m, "imputed_cells": self.imputed_cells.get(c)}
                for c, m in self.medians.items()]
        store.write_table(_state_frame(spark, rows, schema).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MedianImputerModel":
        rows = store.read_table(spark, path).collect()
        return cls({r.column_name: r.median for r in rows},
                   {r.column_name: r.imputed_cells for r in rows})


class MedianImputer:
    """Replace NULL by the column's exact median (linear interpolation, so
    the median of 1, 2, 3, 4 is 2.5)."""

    def __init__(self, columns: list[str]):
        self.columns = list(columns)

    def fit_frame(self, df: DataFrame) -> DataFrame:
        return stats.medians(df, self.columns)

    def fit(self, df: DataFrame) -> MedianImputerModel:
        rows = self.fit_frame(df).collect()
        return MedianImputerModel({r.column_name: r.median for r in rows},
                                  {r.column_name: r.imputed_cells for r in rows})


# ----------------------------------------------------------------- scaler

@dataclass
class RobustScalerModel:
    figures: dict[str, tuple[float, float, float, float]]  # median, q25, q75, scale

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: (F.col(c).cast("double") - F.lit(med)) / F.lit(scale)
            for c, (med, _q25, _q75, scale) in self.figures.items() if c in df.columns})

    def save(self, spark: SparkSession, path: str) -> None:
        schema = T.StructType([T.StructField(n, T.DoubleType() if n != "column_name" else T.StringType())
                               for n in ("column_name", "median", "q25", "q75", "scale")])
        rows = [{"column_name": c, "median": f[0], "q25": f[1], "q75": f[2], "scale": f[3]}
                for c, f in self.figures.items()]
        store.write_table(_state_frame(spark, rows, schema).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RobustScalerModel":
        return cls({r.column_name: (r.median, r.q25, r.q75, r.scale)
                    for r in store.read_table(spark, path).collect()})


class RobustScaler:
    """(x - median) / (q75 - q25), the interquartile range 0 read as 1.
    Quartiles are exact, not approximate."""

    def __init__(self, columns: list[str]):
        self.columns = list(columns)

    def fit_frame(self, df: DataFrame) -> DataFrame:
        return stats.quartiles(df, self.columns)

    def fit(self, df: DataFrame) -> RobustScalerModel:
        return RobustScalerModel({r.column_name: (r.median, r.q25, r.q75, r.scale)
                                  for r in self.fit_frame(df).collect()})


# ----------------------------------------------------------- standardiser

@dataclass
class StandardizerModel:
    figures: dict[str, tuple[float, float]]  # mean, sample standard deviation (0 read as 1)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                               for c, (m, s) in self.figures.items() if c in df.columns})


class Standardizer:
    """(x - mean) / sample standard deviation, a zero deviation read as 1;
    one aggregation."""

    def __init__(self, columns: list[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> StandardizerModel:
        aggs = []
        for i, c in enumerate(self.columns):
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                     F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}")]
        row = df.agg(*aggs).collect()[0]
        figures = {}
        for i, c in enumerate(self.columns):
            m, s = row[f"m{i}"], row[f"s{i}"]
            s = 1.0 if s is None or np.isnan(s) or s == 0 else s
            figures[c] = (m or 0.0, s)
        return StandardizerModel(figures)


# --------------------------------------------------------------- selector

@dataclass
class FeatureSelectorModel:
    report: list[dict]

    @property
    def kept(self) -> list[str]:
        return [r["column_name"] for r in self.report if r["status"] == "kept"]

    def transform(self, df: DataFrame, keep=()) -> DataFrame:
        return df.select(*keep, *self.kept)

    def save(self, spark: SparkSession, path: str) -> None:
        store.write_table(spark.createDataFrame(self.report, FEATURE_SELECTION_SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSelectorModel":
        return cls([r.asDict() for r in store.read_table(spark, path).collect()])


FEATURE_SELECTION_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("null_ratio", T.DoubleType()),
    T.StructField("variance", T.DoubleType()),
    T.StructField("max_abs_corr", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


class FeatureSelector:
    """Drop mostly-missing (null share >= max_null_ratio), near-constant
    (sample variance <= min_variance) and highly correlated (abs Pearson >
    max_corr with any earlier surviving column) features, in column order.

    Null shares and variances are one aggregation; the pairwise
    correlations of the survivors are a second one. Only the p x p figures
    reach the driver, where the ordered elimination runs."""

    def __init__(self, columns: list[str], max_null_ratio=0.5, min_variance=0.01, max_corr=0.95):
        self.columns = list(columns)
        self.max_null_ratio = max_null_ratio
        self.min_variance = min_variance
        self.max_corr = max_corr

    def fit(self, df: DataFrame) -> FeatureSelectorModel:
        cols = self.columns
        aggs = [F.count(F.lit(1)).alias("__n")]
        for i, c in enumerate(cols):
            aggs.append(F.count(F.when(F.col(c).isNull(), True)).alias(f"z{i}"))
            aggs.append(F.var_samp(F.col(c).cast("double")).alias(f"v{i}"))
        row = df.agg(*aggs).collect()[0]
        n = row["__n"]
        report, remaining = [], []
        for i, c in enumerate(cols):
            ratio = (row[f"z{i}"] / n) if n else None
            var = row[f"v{i}"]
            if var is not None and np.isnan(var):
                var = None
            rec = {"column_name": c, "null_ratio": ratio, "variance": var, "max_abs_corr": None}
            if ratio is None or ratio >= self.max_null_ratio:
                rec["status"] = "missing"
            elif var is None or var <= self.min_variance:
                rec["status"] = "variance"
            else:
                rec["status"] = "kept"
                remaining.append(c)
            report.append(rec)
        corr = stats.pairwise_corr(df, remaining)
        by_name = {r["column_name"]: r for r in report}
        for j, c in enumerate(remaining):
            vals = [abs(corr[(remaining[i], c)][1]) for i in range(j)
                    if corr[(remaining[i], c)][1] is not None]
            best = max(vals) if vals else None
            by_name[c]["max_abs_corr"] = best
            if best is not None and best > self.max_corr:
                by_name[c]["status"] = "correlated"
        return FeatureSelectorModel(report)


# -------------------------------------------------------------------- PCA

@dataclass
class PCAModel:
    """Centred principal-component projection: pc_k = (x - mean) . v_k."""
    columns: list[str]
    means: list[float]
    eigenvalues: list[float]
    components: list[list[float]]  # rows: components, in descending eigenvalue order
    k: int

    def table(self, spark: SparkSession) -> DataFrame:
        ev = np.array(self.eigenvalues)
        total = ev.sum()
        ratio = ev / total if total > 0 else np.zeros_like(ev)
        cum = np.cumsum(ratio)
        rows = [(i + 1, float(ev[i]), float(ratio[i]), float(cum[i]), i < self.k)
                for i in range(len(ev))]
        return spark.createDataFrame(rows, PCA_SCHEMA)

    def transform(self, df: DataFrame, prefix: str = "pc", keep=()) -> DataFrame:
        """Add pc1..pcK as plain Column arithmetic (no UDF)."""
        centred = [F.col(c).cast("double") - F.lit(m) for c, m in zip(self.columns, self.means)]
        pcs = []
        for k in range(self.k):
            terms = [x * F.lit(float(w)) for x, w in zip(centred, self.components[k])]
            expr = terms[0]
            for t in terms[1:]:
                expr = expr + t
            pcs.append(expr.alias(f"{prefix}{k + 1}"))
        return df.select(*keep, *pcs)

    def save(self, spark: SparkSession, path: str) -> None:
        doc = json.dumps({"columns": self.columns, "means": self.means,
                          "eigenvalues": self.eigenvalues, "components": self.components,
                          "k": self.k})
        store.write_table(spark.createDataFrame([(doc,)], "state string").coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PCAModel":
        d = json.loads(store.read_table(spark, path).collect()[0].state)
        return cls(d["columns"], d["means"], d["eigenvalues"], d["components"], d["k"])


PCA_SCHEMA = T.StructType([
    T.StructField("component", T.IntegerType()),
    T.StructField("explained_variance", T.DoubleType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("cumulative", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])


class PCA:
    """Principal components of centred (not scaled) features, keeping the
    smallest number whose cumulative explained variance exceeds `variance`.

    The sample covariance matrix comes from the pairwise-moment kernel
    (numpy matrix products per partition, a grouped sum across them); only
    the p x p matrix reaches the driver for the eigen-decomposition."""

    def __init__(self, columns: list[str], variance: float = 0.95):
        self.columns = list(columns)
        self.variance = variance

    def fit(self, df: DataFrame) -> PCAModel:
        cols = self.columns
        p = len(cols)
        means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
        cov = stats.covariance_matrix(df, cols, [means[f"m{i}"] for i in range(p)])
        row = {f"m{i}": means[f"m{i}"] for i in range(p)}
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1]
        vals = np.clip(vals[order], 0.0, None)
        vecs = vecs[:, order]
        total = vals.sum()
        cum = np.cumsum(vals / total) if total > 0 else np.zeros(p)
        over = np.nonzero(cum > self.variance)[0]
        k = int(over[0]) + 1 if len(over) else p
        return PCAModel(cols, [float(row[f"m{i}"] or 0.0) for i in range(p)],
                        [float(v) for v in vals], [list(map(float, vecs[:, i])) for i in range(p)], k)

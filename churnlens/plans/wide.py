"""Jobs over the wide per-subscriber table: profiling, exploration,
fitted preprocessing and the high-value cohort."""

from __future__ import annotations

import logging
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import label, preprocess, profile, segment, stats
from churnlens.plans.segmentation import labelled_wide
from churnlens.sources import store, tables

log = logging.getLogger(__name__)

ID = "mobile_number"


def _wide(spark, tables_dir, clean_nan=True):
    return tables.subscriber_wide(spark, tables_dir, clean_nan=clean_nan)


def model_feature_columns(wide: DataFrame) -> list[str]:
    """Numeric columns except the id and churn-month (_9) columns, in table
    order: churn-month values define the label, so they must not be inputs."""
    return stats.numeric_columns(wide, exclude=(ID,), drop_suffixes=("_9",))


# ------------------------------------------------------------- profiling

def null_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per column, with the share of rows."""
    return profile.null_counts(_wide(spark, tables_dir, clean_nan=False))


def duplicate_keys_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile numbers with two or more rows, their copies and distinct versions."""
    wide = _wide(spark, tables_dir, clean_nan=False)
    return (wide.groupBy(ID)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct(*wide.columns)).alias("versions"))
            .filter(F.col("copies") >= 2)
            .withColumn("conflicting", F.col("versions") > 1))


def circle_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per service region, share of all rows and rank (largest first).

    The windows run over the aggregated table (one row per region), not over
    subscriber rows."""
    counts = _wide(spark, tables_dir).groupBy("circle_id").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("rows").desc(), F.col("circle_id").asc())
    return counts.select("circle_id", "rows",
                         (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
                         F.row_number().over(ranked).alias("rank"))


def recharge_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty equal-width bins of the action-month recharge amount."""
    return stats.equi_width_histogram(spark, _wide(spark, tables_dir), "total_rech_amt_8", 50)


def recharge_box_stats_by_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of action-month recharge for churned and retained."""
    wide = _wide(spark, tables_dir).withColumn("churned", label.wide_churn_flag())
    return stats.box_stats(wide, "churned", "total_rech_amt_8")


def label_correlation_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k numeric columns most positively and most negatively correlated
    with churn. The ranking runs on the p-row correlation table."""
    wide = _wide(spark, tables_dir).withColumn("churned", label.wide_churn_flag())
    cols = stats.numeric_columns(wide, exclude=(ID, "churned"))
    corr = stats.corr_with(wide, cols, "churned").filter(F.col("correlation").isNotNull())
    top = Window.orderBy(F.col("correlation").desc(), F.col("column_name").asc())
    bottom = Window.orderBy(F.col("correlation").asc(), F.col("column_name").desc())
    ranked = corr.select("column_name", "correlation",
                         F.row_number().over(top).alias("rt"),
                         F.row_number().over(bottom).alias("rb"))
    # Both sides come out of one pass: each column yields a 'top' and a
    # 'bottom' candidate and keeps those within the first k of their side.
    sides = F.array(F.struct(F.lit("top").alias("side"), F.col("rt").alias("rank")),
                    F.struct(F.lit("bottom").alias("side"), F.col("rb").alias("rank")))
    return (ranked.select("column_name", "correlation", F.explode(sides).alias("s"))
            .filter(F.col("s.rank") <= k)
            .select(F.col("s.side").alias("side"), F.col("s.rank").cast("int").alias("rank"),
                    "column_name", "correlation"))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of month 6-8 double columns."""
    wide = _wide(spark, tables_dir)
    cols = [f.name for f in wide.schema.fields if isinstance(f.dataType, T.DoubleType)
            and f.name.rsplit("_", 1)[-1] in ("6", "7", "8")]
    return stats.corr_pairs_frame(spark, wide, cols)


# ---------------------------------------------------- fitted preprocessing

def median_impute_values(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Exact median of every numeric column and how many cells it fills;
    the fitted medians are saved for reuse on later tables."""
    wide = _wide(spark, tables_dir)
    imputer = preprocess.MedianImputer(stats.numeric_columns(wide, exclude=(ID,)))
    model = imputer.fit(wide)
    path = save_to or store.run_dir(spark, "median_imputer", tables_dir) + "/state"
    model.save(spark, path)
    return store.read_table(spark, path)


def feature_selection(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Each candidate feature's null share, variance, largest correlation
    with an earlier survivor and fate; the kept list is saved."""
    wide = _wide(spark, tables_dir)
    model = preprocess.FeatureSelector(model_feature_columns(wide)).fit(wide)
    path = save_to or store.run_dir(spark, "feature_selector", tables_dir) + "/state"
    model.save(spark, path)
    return store.read_table(spark, path)


def imputed_features(spark: SparkSession, tables_dir: str):
    wide = _wide(spark, tables_dir)
    cols = model_feature_columns(wide)
    imputer = preprocess.MedianImputer(cols).fit(wide)
    return imputer.transform(wide.select(*cols)), cols


def robust_scaler_fit(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Median, quartiles and scale of every model feature after median
    imputation; the figures are saved for scoring time."""
    imputed, cols = imputed_features(spark, tables_dir)
    model = preprocess.RobustScaler(cols).fit(imputed)
    path = save_to or store.run_dir(spark, "robust_scaler", tables_dir) + "/state"
    model.save(spark, path)
    return store.read_table(spark, path)


def pca_components(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Variance explained by each principal component of the imputed,
    centred features and which are kept to pass 95 percent.

    Medians and projection are saved; `projected` applies them to other rows."""
    wide = _wide(spark, tables_dir)
    cols = model_feature_columns(wide)
    imputer = preprocess.MedianImputer(cols).fit(wide)
    model = preprocess.PCA(cols).fit(imputer.transform(wide.select(*cols)))
    path = save_to or store.run_dir(spark, "pca", tables_dir) + "/state"
    imputer.save(spark, f"{path}/medians")
    model.save(spark, path)
    return model.table(spark)


def projected(spark: SparkSession, rows: DataFrame, state: str) -> DataFrame:
    """Subscriber rows (test rows or rows to score) on the kept components, with the
    medians and the projection that pca_components saved at `state`; nothing is fitted."""
    imputed = preprocess.MedianImputerModel.load(spark, f"{state}/medians").transform(rows)
    return preprocess.PCAModel.load(spark, state).transform(imputed, keep=[ID])


# ------------------------------------------------------------ rename plan

# Keywords that suggest a column's role, by role in reporting order.
ROLE_KEYWORDS = {
    "id": ["id", "customer", "user", "subscriber", "msisdn", "phone"],
    "month": ["month", "date", "period", "time", "m6", "m7", "m8", "m9"],
    "recharge": ["recharge", "amount", "balance", "topup"],
    "call": ["call", "voice", "minutes", "duration"],
    "data": ["data", "internet", "mb", "gb", "usage"],
}


def rename_plan(spark: SparkSession, columns: list[str], aliases: DataFrame) -> DataFrame:
    """Apply an alias table to column names and suggest roles.

    Aliases are matched exactly; repeated alias rows count once; a source
    name with two different targets is not applied. `conflict` marks
    columns sharing a target name; `missing_required` is set on every row
    when no target is customer_id or none is month."""
    names = spark.createDataFrame(list(enumerate(columns, start=1)),
                                  "position int, source_name string")
    usable = (aliases.dropDuplicates(["source_name", "target_name"])
              .groupBy("source_name")
              .agg(F.count(F.lit(1)).alias("targets"), F.first("target_name").alias("alias"))
              .filter(F.col("targets") == 1).select("source_name", "alias"))
    lower = F.lower(F.col("source_name"))
    roles = F.filter(F.array(*[
        F.when(reduce(lambda a, b: a | b, [lower.contains(k) for k in kws]), F.lit(role))
        for role, kws in ROLE_KEYWORDS.items()]), lambda x: x.isNotNull())
    planned = (names.join(F.broadcast(usable), "source_name", "left")
               .select("position", "source_name",
                       F.coalesce("alias", "source_name").alias("target_name"),
                       roles.alias("roles")))
    per_target = Window.partitionBy("target_name")
    everything = Window.partitionBy()

    def has(name):
        return F.max((F.col("target_name") == name).cast("int")).over(everything)

    return planned.select(
        "position", "source_name", "target_name", "roles",
        (F.count(F.lit(1)).over(per_target) > 1).alias("conflict"),
        ((has("customer_id") == 0) | (has("month") == 0)).alias("missing_required"))


def column_rename_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename plan for the wide table's columns from the alias table."""
    wide = spark.read.parquet(tables.table_path(tables_dir, "subscriber_wide"))
    return rename_plan(spark, wide.columns, tables.column_aliases(spark, tables_dir))


def distinct_names(renames: list[tuple[str, str]]) -> list[str]:
    """New column names from (source name, target name): where several columns would share
    a name, those of them that were renamed keep their source name, until all names differ."""
    names = [target for _, target in renames]
    while len(set(names)) < len(names):
        shared = {n for n, uses in Counter(names).items() if uses > 1}
        names = [source if name in shared else name for name, (source, _) in zip(names, renames, strict=True)]
    return names


def missing_information(columns: list[str]) -> list[str]:
    """What later jobs need and a table with these columns lacks."""
    has_months = "month" in columns or any(c.endswith(("_6", "_m6")) for c in columns)
    return [need for need, found in (("customer_id", "customer_id" in columns), ("month", has_months)) if not found]


def value_counts_by_column(df: DataFrame) -> DataFrame:
    """position (from 1), filled and distinct_values of every column, exact, in one pass."""
    # Adding 0.0 turns a negative zero into zero.
    text = [(F.col(f"`{f.name}`") + 0.0 if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")).cast("string").alias(str(i))
            for i, f in enumerate(df.schema.fields, 1)]
    values = df.select(*text).unpivot([], [str(i) for i in range(1, len(text) + 1)], "position", "value")
    return (values.groupBy("position", "value").agg(F.count("value").alias("rows"))
            .groupBy(F.col("position").cast("int").alias("position")).agg(F.sum("rows").alias("filled"), F.count("value").alias("distinct_values")))


def adapt_raw_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rename the raw wide table's columns by the alias table and write it for later jobs.

    Nothing is written if customer_id or month information is missing; a warning then
    names it. Returns one row for each column: its old and new name and how many values
    it holds. The raw table stays as it is."""
    raw = tables.nan_to_null(spark.read.parquet(tables.table_path(tables_dir, "subscriber_wide")))
    plan = rename_plan(spark, raw.columns, tables.column_aliases(spark, tables_dir)).orderBy("position").collect()
    names = distinct_names([(r.source_name, r.target_name) for r in plan])
    adapted, missing = raw.toDF(*names), missing_information(names)
    if missing:
        log.warning("the adapted table is not written, it lacks %s", ", ".join(missing))
    else:
        path = target or f"{store.run_dir(spark, 'adapted_wide', tables_dir)}/table"
        store.write_table(adapted, path)
        adapted = store.read_table(spark, path)
    columns = spark.createDataFrame([(i, c, n) for i, (c, n) in enumerate(zip(raw.columns, names, strict=True), 1)],
                                    "position int, source_name string, column_name string")
    counts = value_counts_by_column(adapted)
    return columns.join(counts, "position", "left").select(
        "position", "source_name", "column_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filled", "distinct_values")),
        F.lit(not missing).alias("written"))


# ----------------------------------------------------------------- cohort

def check_wide_table(wide: DataFrame) -> dict:
    """Fail on an empty table, a missing id column or no month columns;
    report duplicate ids and null counts."""
    id_col = ID if ID in wide.columns else ("customer_id" if "customer_id" in wide.columns else None)
    if id_col is None:
        raise ValueError("wide table lacks an id column (mobile_number or customer_id)")
    if not any(c.endswith("_6") for c in wide.columns):
        raise ValueError("wide table has no month columns")
    if wide.isEmpty():
        raise ValueError("wide table is empty")
    dups = wide.groupBy(id_col).count().filter(F.col("count") > 1).count()
    if dups:
        log.warning("wide table has %d ids that occur more than once", dups)
    nulls = {r.column_name: r.null_count for r in profile.null_counts(wide).collect()}
    return {"duplicate_ids": dups, "null_counts": nulls}


def cohort_wide(wide: DataFrame) -> DataFrame:
    lw = labelled_wide(wide)
    out = lw.filter(F.col("high_value") == 1).withColumnRenamed(ID, "customer_id")
    return out.select("customer_id", *[c for c in wide.columns if c != ID],
                      "customer_value", "high_value", "churned")


def prepare_wide_cohort(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Validate the wide table, mark high value and churn, write the
    high-value cohort (mobile_number renamed customer_id) and return it."""
    wide = _wide(spark, tables_dir)
    report = check_wide_table(wide.drop(*tables.missing_columns(spark, tables_dir, "subscriber_wide")))
    log.info("wide cohort: duplicate ids=%s nulls=%s", report["duplicate_ids"], report["null_counts"])
    source = tables.table_path(tables_dir, "subscriber_wide")
    target = target or store.run_dir(spark, "wide_cohort", tables_dir, store.input_fingerprint(spark, [source]))
    return store.stage_table(spark, lambda: cohort_wide(wide), f"{target}/cohort")


# ------------------------------------------------------------ oracle SQL

def _clean(c):
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


NULL_COUNTS_WIDE_SQL = profile.null_counts_sql("subscriber_wide", tables.SUBSCRIBER_WIDE)

DUPLICATE_KEYS_WIDE_SQL = """
SELECT mobile_number, CAST(count(*) AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_wide d WHERE d.mobile_number = w.mobile_number)) AS BIGINT) AS versions,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_wide d WHERE d.mobile_number = w.mobile_number)) > 1 AS conflicting
FROM subscriber_wide w GROUP BY mobile_number HAVING count(*) >= 2
"""

CIRCLE_FREQUENCY_SQL = """
SELECT circle_id, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, circle_id) AS INTEGER) AS rank
FROM subscriber_wide GROUP BY circle_id
"""

RECHARGE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_clean('total_rech_amt_8')} AS v FROM subscriber_wide),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin, lo + range * w AS lower, lo + (range + 1) * w AS upper, hi, w
      FROM range(50), r)
SELECT bin, lower, upper,
  CAST((SELECT count(*) FROM v WHERE v.v IS NOT NULL AND
        CASE WHEN b.w = 0 THEN b.bin = 0
             WHEN b.bin = 49 THEN v.v >= b.lower AND v.v <= b.hi
             ELSE v.v >= b.lower AND v.v < b.upper END) AS BIGINT) AS rows
FROM b
"""

RECHARGE_BOX_STATS_BY_CHURN_SQL = f"""
WITH v AS (SELECT {label.WIDE_CHURN_SQL_EXPR} AS churned, {_clean('total_rech_amt_8')} AS v FROM subscriber_wide),
q AS (SELECT churned, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v WHERE v IS NOT NULL GROUP BY churned)
SELECT q.churned, CAST(q.n AS BIGINT) AS n, q1, median, q3, q3 - q1 AS iqr,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM v JOIN q USING (churned) WHERE v IS NOT NULL
GROUP BY q.churned, q.n, q1, median, q3
"""


def _numeric_wide(exclude=(ID,), drop_suffixes=()):
    return [f.name for f in tables.SUBSCRIBER_WIDE.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude
            and not any(f.name.endswith(s) for s in drop_suffixes)]


def _val(c):
    dt = tables.SUBSCRIBER_WIDE[c].dataType
    return _clean(c) if isinstance(dt, T.DoubleType) else f"CAST({c} AS DOUBLE)"


LABEL_CORRELATION_TOP_SQL = f"""
WITH w AS (SELECT *, {label.WIDE_CHURN_SQL_EXPR} AS churned FROM subscriber_wide),
c AS (
{chr(10).join(("  UNION ALL " if i else "  ") + f"SELECT '{c}' AS column_name, corr({_val(c)}, CAST(churned AS DOUBLE)) AS correlation FROM w"
              for i, c in enumerate(_numeric_wide()))}
), k AS (SELECT * FROM c WHERE correlation IS NOT NULL AND NOT isnan(correlation))
SELECT 'top' AS side, CAST(rank AS INTEGER) AS rank, column_name, correlation FROM
  (SELECT *, row_number() OVER (ORDER BY correlation DESC, column_name) AS rank FROM k) WHERE rank <= 10
UNION ALL
SELECT 'bottom', CAST(rank AS INTEGER), column_name, correlation FROM
  (SELECT *, row_number() OVER (ORDER BY correlation ASC, column_name DESC) AS rank FROM k) WHERE rank <= 10
"""

_CORR_COLS = [f.name for f in tables.SUBSCRIBER_WIDE.fields
              if isinstance(f.dataType, T.DoubleType) and f.name.rsplit("_", 1)[-1] in ("6", "7", "8")]

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count(*) FILTER (WHERE {_val(a)} IS NOT NULL AND {_val(b)} IS NOT NULL) AS BIGINT) AS n, "
    f"CASE WHEN isnan(corr({_val(a)}, {_val(b)})) THEN NULL ELSE corr({_val(a)}, {_val(b)}) END AS correlation FROM subscriber_wide"
    for i, a in enumerate(_CORR_COLS) for b in _CORR_COLS[i + 1:])

MEDIAN_IMPUTE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(median({_val(c)}) AS DOUBLE) AS median, "
    f"CAST(count(*) FILTER (WHERE {_val(c)} IS NULL) AS BIGINT) AS imputed_cells FROM subscriber_wide"
    for c in _numeric_wide())

_FEATURES = _numeric_wide(drop_suffixes=("_9",))

ROBUST_SCALER_FIT_SQL = "WITH m AS (SELECT " + ", ".join(
    f"median({_val(c)}) AS m_{c}" for c in _FEATURES) + " FROM subscriber_wide),\n" + \
    "i AS (SELECT " + ", ".join(f"coalesce({_val(c)}, m_{c}) AS {c}" for c in _FEATURES) + \
    " FROM subscriber_wide, m)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.25) AS q25, "
    f"quantile_cont({c}, 0.75) AS q75, CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 "
    f"THEN 1.0 ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS scale FROM i"
    for c in _FEATURES)

PREPARE_WIDE_COHORT_SQL = segment.WIDE_VALUE_SQL + f"""
SELECT mobile_number AS customer_id, circle_id,
  {', '.join(_clean(f.name) + ' AS ' + f.name if isinstance(f.dataType, T.DoubleType) else f.name
             for f in tables.SUBSCRIBER_WIDE.fields if f.name not in (ID, 'circle_id'))},
  customer_value, 1 AS high_value, {label.WIDE_CHURN_SQL_EXPR} AS churned
FROM v WHERE customer_value >= (SELECT threshold FROM thr)
"""

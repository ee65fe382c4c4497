"""Segmentation and labelling jobs over the long feed and the wide table.

Each job takes (spark, tables_dir) and returns a DataFrame; only the
high-value thresholds are computed when the job is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.rowwise import all_zero, flag
from churnlens.operators import label, segment
from churnlens.sources import tables


# ---------------------------------------------------------------- long feed

def high_value_threshold_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-weighted exact 70th-percentile threshold of the good-phase
    recharge value, with how many rows and customers reach it (from the
    per-customer segments table, materialised once per feed version)."""
    seg = customer_segments_table(spark, tables_dir)
    hv = F.col("high_value") == 1
    return seg.agg(
        F.coalesce(F.sum(F.when(F.col("customer_value").isNotNull(), F.col("rows"))), F.lit(0))
        .cast("long").alias("rows_with_value"),
        F.first("threshold", ignorenulls=True).alias("threshold"),
        F.coalesce(F.sum(F.when(hv, F.col("rows"))), F.lit(0)).cast("long").alias("high_value_rows"),
        F.count(F.when(hv, True)).cast("long").alias("high_value_customers"))


def high_value_flag_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customer_id, customer_value, high_value for every customer of the feed."""
    return customer_segments_table(spark, tables_dir).select("customer_id", "customer_value", "high_value")


def high_value_long_calls_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High value by good-phase call volume, for feeds without recharge data."""
    feed = tables.subscriber_months(spark, tables_dir)
    hv = segment.high_value_long(feed, segment.calls_value_expr())
    return hv.select("customer_id", "customer_value", "high_value")


def churn_label_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn from the current month-9 row: no incoming, outgoing or data."""
    return customer_segments_table(spark, tables_dir).select("customer_id", "has_month9", "churned")


def churn_label_long_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As churn_label_long, a customer without a month-9 row being a churner."""
    seg = customer_segments_table(spark, tables_dir)
    return seg.select("customer_id", F.when(F.col("has_month9"), F.col("churned"))
                      .otherwise(F.lit(1)).cast("int").alias("churned"))


def churn_label_long_usage_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn when all month-9 usage of the current row sums to 0."""
    return label.churn_label_long_usage(tables.subscriber_months(spark, tables_dir))


def customer_segments(feed: DataFrame) -> DataFrame:
    """customer_id, rows, customer_value, threshold, high_value, has_month9,
    churned: one row per customer of the long feed.

    Value, row count and the current month-9 row come out of *one* grouped
    aggregation (one scan, one shuffle by customer_id, partial aggregates so
    a hot id is reduced map-side); the row-weighted threshold is computed
    from that same per-customer table and attached as a constant, so no join
    on customer_id is needed."""
    good = F.col("month").isin(*tables.GOOD_MONTHS)
    others = [c for c in feed.columns if c != "loaded_at"]
    m9 = F.when(F.col("month") == tables.CHURN_MONTH,
                F.struct(F.col("loaded_at"), *[F.col(c) for c in others]))
    per_customer = feed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(good, F.col("recharge_amount"))).alias("customer_value"),
        F.max(m9).alias("m9"))
    threshold = segment.threshold(per_customer, weight_col="rows")
    has9 = F.col("m9").isNotNull()
    churned = F.when(has9, flag(all_zero([F.col(f"m9.{c}") for c in label.LONG_DIRECTION_COLUMNS])))
    return (per_customer.withColumn("threshold", threshold)
            .select("customer_id", "rows", "customer_value", "threshold",
                    segment.high_value_flag().alias("high_value"),
                    has9.alias("has_month9"), churned.cast("int").alias("churned")))


def customer_segments_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customer_segments of the feed, materialised once per version of the
    feed and shared by the cohort and training jobs."""
    from churnlens.sources import store
    src = tables.table_path(tables_dir, "subscriber_months")
    path = store.run_dir(spark, "customer_segments", tables_dir, store.input_fingerprint(spark, [src]))
    return store.stage_table(
        spark, lambda: customer_segments(tables.subscriber_months(spark, tables_dir)), path)


def segment_labels_long(feed: DataFrame) -> DataFrame:
    """customer_id, customer_value, high_value, churned (one row per customer)."""
    return customer_segments(feed).select("customer_id", "customer_value", "high_value", "churned")


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, churners and churn rate for high-value and other customers."""
    seg = customer_segments_table(spark, tables_dir)
    return (seg.filter(F.col("churned").isNotNull())
            .groupBy("high_value")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("churned") == 1, True)).alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("customers")))


# --------------------------------------------------------------- wide table

def high_value_flag_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wide row with its good-phase recharge value, the exact
    threshold and the high-value flag."""
    hv = segment.high_value_wide(tables.subscriber_wide(spark, tables_dir))
    return hv.select("mobile_number", "customer_value", "threshold", "high_value")


def high_value_minutes_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High value by good-phase minutes of use, for tables without recharges."""
    hv = segment.high_value_wide(tables.subscriber_wide(spark, tables_dir),
                                 segment.wide_minutes_value())
    return hv.select("mobile_number", "customer_value", "high_value")


def high_value_threshold_approx(spark: SparkSession, tables_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Bounded-memory threshold estimate and the exact count of rows above it."""
    vals = (tables.subscriber_wide(spark, tables_dir)
            .select(segment.wide_recharge_value().alias("customer_value"))
            .filter(F.col("customer_value").isNotNull()))
    estimate = vals.agg(F.percentile_approx("customer_value", F.lit(segment.PERCENTILE),
                                            F.lit(accuracy)).alias("t")).scalar()
    marked = vals.select("customer_value", estimate.alias("threshold_estimate"))
    return marked.agg(
        F.count(F.lit(1)).alias("n"),
        F.first("threshold_estimate").alias("threshold_estimate"),
        F.count(F.when(F.col("customer_value") >= F.col("threshold_estimate"), True))
        .alias("high_value_rows"))


def churn_label_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn when month-9 incoming and outgoing minutes and 2G/3G data are 0."""
    wide = tables.subscriber_wide(spark, tables_dir)
    return wide.select("mobile_number", label.wide_churn_flag().alias("churned"))


def churn_label_wide_keyword_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn when the summed month-9 usage columns (found by name) are 0."""
    return label.churn_label_wide_keyword(tables.subscriber_wide(spark, tables_dir))


def labelled_wide(wide: DataFrame) -> DataFrame:
    """Every wide row plus customer_value, threshold, high_value, churned."""
    return segment.high_value_wide(wide).withColumn("churned", label.wide_churn_flag())


def churn_by_circle_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate by service region and value segment of the wide table."""
    lw = labelled_wide(tables.subscriber_wide(spark, tables_dir))
    return (lw.groupBy("circle_id", "high_value")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("churned") == 1, True)).alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("rows")))


# ------------------------------------------------------------ oracle SQL

CHURN_RATE_BY_SEGMENT_SQL = segment.HIGH_VALUE_LONG_BASE_SQL.rstrip() + """,
m9 AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    loaded_at DESC, recharge_amount DESC NULLS LAST, recharge_count DESC NULLS LAST,
    total_calls DESC NULLS LAST, total_duration DESC NULLS LAST, incoming_calls DESC NULLS LAST,
    outgoing_calls DESC NULLS LAST, data_usage DESC NULLS LAST, data_sessions DESC NULLS LAST,
    onnet_mou DESC NULLS LAST, offnet_mou DESC NULLS LAST,
    days_since_last_recharge DESC NULLS LAST) AS rn
  FROM subscriber_months WHERE month = 9
), lab AS (
  SELECT customer_id,
    CASE WHEN coalesce(incoming_calls = 0 AND outgoing_calls = 0 AND data_usage = 0 AND NOT isnan(data_usage), false) THEN 1 ELSE 0 END AS churned
  FROM m9 WHERE rn = 1
), seg AS (
  SELECT cv.customer_id, CASE WHEN cv.customer_value >= (SELECT threshold FROM thr) THEN 1 ELSE 0 END AS high_value, lab.churned
  FROM cv JOIN lab USING (customer_id)
)
SELECT high_value, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churners,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate
FROM seg GROUP BY high_value
"""

CHURN_BY_CIRCLE_SEGMENT_SQL = segment.WIDE_VALUE_SQL + f"""
SELECT circle_id, high_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(churned) AS BIGINT) AS churners, sum(churned) / count(*) AS churn_rate
FROM (SELECT circle_id,
        CASE WHEN customer_value >= (SELECT threshold FROM thr) THEN 1 ELSE 0 END AS high_value,
        {label.WIDE_CHURN_SQL_EXPR} AS churned
      FROM v)
GROUP BY circle_id, high_value
"""


# ------------------------------------------------- shape-agnostic cohort

def _first_matching(columns, *fragments, any_of=()):
    for c in columns:
        low = c.lower()
        if all(f in low for f in fragments) and (not any_of or any(a in low for a in any_of)):
            return c
    return None


def long_value_expr(df: DataFrame):
    """Good-phase value of a long row: the mean of its recharge_amount_m6/_m7
    columns; else recharge_amount; else the row's call volume."""
    from churnlens.functions.rowwise import row_mean, row_sum
    per_month = [c for c in (f"recharge_amount_m{m}" for m in tables.GOOD_MONTHS) if c in df.columns]
    if per_month:
        return row_mean(per_month)
    if "recharge_amount" in df.columns:
        return F.col("recharge_amount")
    calls = [c for c in df.columns if "call" in c.lower()]
    if calls:
        return row_sum(calls)
    raise ValueError("no recharge or call columns to value customers by")


def long_churn_flag(df: DataFrame):
    """Churn test on a churn-month row: the first incoming-call, outgoing-call
    and data/usage columns all 0; else the summed calls/duration/usage is 0."""
    from churnlens.functions.rowwise import row_sum
    inc = _first_matching(df.columns, "incoming", "call")
    out = _first_matching(df.columns, "outgoing", "call")
    data = _first_matching(df.columns, any_of=("data", "internet", "usage"))
    if inc and out and data:
        return flag(all_zero([inc, out, data]))
    usage = [c for c in df.columns if any(k in c.lower() for k in ("call", "duration", "usage"))]
    if usage:
        return flag(row_sum(usage) == 0)
    raise ValueError("no usage columns to define churn by")


def prepare_cohort(df: DataFrame, identify_high_value: bool = True, define_churn: bool = True,
                   high_value_only: bool = True) -> DataFrame:
    """Validate, segment and label a usage table of either shape, each step
    optional: the composite preparation the training input is made with.

    Wide tables: value = mean of the first present recharge-like column per
    good month, else the summed good-phase minutes; churn = the standard or
    alternative churn-month columns all 0, else the keyword fallback. Long
    tables: value per customer from its good-phase rows, threshold over
    rows; churn from the customer's latest churn-month row, joined back;
    customers without one stay, with an unknown (null) label."""
    from churnlens.sources import schema as sch
    from churnlens.functions.rowwise import row_mean
    fmt = sch.detect_format(df)
    sch.id_column(df)
    df = sch.normalise_id(tables.nan_to_null(df))
    if fmt == "wide":
        if identify_high_value:
            vcols = sch.wide_value_columns(df)
            value = row_mean(vcols) if vcols else segment.wide_minutes_value()
            df = segment.high_value_wide(df, value).drop("threshold")
        if define_churn:
            cols = sch.wide_churn_columns(df)
            if cols:
                df = df.withColumn("churned", flag(all_zero(cols)))
            else:
                df = df.withColumn("churned", flag(
                    label.row_sum_keyword(df) == 0))
    else:
        per_customer = df.select("customer_id").distinct()
        if identify_high_value:
            hv = segment.high_value_long(df, long_value_expr(df)).select(
                "customer_id", "customer_value", "high_value")
            per_customer = per_customer.join(hv, "customer_id", "left")
        if define_churn:
            rows9 = df.filter(F.col("month") == tables.CHURN_MONTH)
            order = (["loaded_at"] if "loaded_at" in df.columns else []) + [
                c for c in df.columns if c not in ("customer_id", "loaded_at")]
            lab = (rows9.withColumn("__f", long_churn_flag(df))
                   .groupBy("customer_id")
                   .agg(F.max_by("__f", F.struct(*[F.col(c) for c in order])).alias("churned")))
            per_customer = per_customer.join(lab, "customer_id", "left")
        df = df.join(per_customer, "customer_id", "left")
    if high_value_only:
        if "high_value" not in df.columns:
            raise ValueError("high_value flag missing: identify high-value customers first")
        df = df.filter(F.col("high_value") == 1)
    return df


# Age-on-network bands in days: lower bound (inclusive) and label, in order.
TENURE_BANDS = [(0, "0-6m"), (181, "6-12m"), (366, "1-2y"), (731, "2-4y"), (1461, "4y+")]


def tenure_band(aon_col: str = "aon"):
    aon = F.col(aon_col)
    expr = F.when(aon.isNull() | (aon < 0), F.lit(None).cast("string"))
    for lower, name in reversed(TENURE_BANDS):
        expr = expr.when(aon >= lower, F.lit(name))
    return expr


def churn_by_tenure_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of the wide table by age-on-network band and value
    segment: whether recently joined subscribers churn more, and whether
    that holds for high-value subscribers too."""
    lw = labelled_wide(tables.subscriber_wide(spark, tables_dir))
    return (lw.groupBy(tenure_band().alias("tenure_band"), "high_value")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("churned") == 1, True)).alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("rows")))


CHURN_BY_TENURE_BAND_SQL = segment.WIDE_VALUE_SQL + f"""
SELECT tenure_band, high_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(churned) AS BIGINT) AS churners, sum(churned) / count(*) AS churn_rate
FROM (SELECT CASE WHEN aon IS NULL OR aon < 0 THEN NULL WHEN aon >= 1461 THEN '4y+'
                  WHEN aon >= 731 THEN '2-4y' WHEN aon >= 366 THEN '1-2y'
                  WHEN aon >= 181 THEN '6-12m' ELSE '0-6m' END AS tenure_band,
        CASE WHEN customer_value >= (SELECT threshold FROM thr) THEN 1 ELSE 0 END AS high_value,
        {label.WIDE_CHURN_SQL_EXPR} AS churned
      FROM v)
GROUP BY tenure_band, high_value
"""

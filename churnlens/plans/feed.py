"""Jobs over the long customer-month usage feed.

The feed is delivered with re-sent and corrected records. The *current*
table keeps one row per (customer_id, month), latest delivery winning; the
summaries, the pivot and the training cohort read it or the raw feed, as
each job states.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.rowwise import all_zero, flag
from churnlens.operators import current, label, pivot, profile, segment
from churnlens.sources import store, tables
from churnlens.sources.current_table import CurrentTable

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ upsert

def customer_months(spark: SparkSession, target: str) -> CurrentTable:
    """The current customer-month table stored at `target`, shared by batch and stream upserts."""
    return CurrentTable(spark, f"{target}/current", tables.SUBSCRIBER_MONTHS, ["customer_id", "month"], "loaded_at")


def upsert(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge `batch` into the current customer-month table stored at
    `target` and return the new current table.

    Only the parts of the table in which a row changes are written anew.
    Rows with a bad month go to `target/quarantine` with their reason.
    Merging is idempotent: rows already merged change nothing."""
    table = customer_months(spark, target)
    valid, quarantined = current.split_valid_months(tables.nan_to_null(batch))
    table.merge(valid)
    store.write_table(quarantined, f"{target}/quarantine")
    return table.read()


def upsert_customer_months(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the usage feed into the current customer-month table (one row
    per customer and month, latest delivery wins, bad months quarantined)."""
    target = target or store.run_dir(spark, "customer_months", tables_dir)
    feed = tables.read_table(spark, tables_dir, "subscriber_months")
    return upsert(spark, feed, target)


def current_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current customer-month rows of the whole feed, materialised once
    per version of the feed (keyed by its fingerprint) and shared by the
    jobs that read it."""
    src = tables.table_path(tables_dir, "subscriber_months")
    path = store.run_dir(spark, "current_months", tables_dir, store.input_fingerprint(spark, [src]))
    return store.stage_table(
        spark, lambda: current.merge_current(None, tables.read_table(spark, tables_dir, "subscriber_months")),
        path).select(*tables.SUBSCRIBER_MONTHS.fieldNames())


def current_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rows pivoted to one row per customer (`{measure}_m{month}`),
    materialised once per version of the feed: feature, scoring and
    training jobs all read this one table instead of re-aggregating the
    feed, and multi-pass fits (exact quantiles) scan it, not the feed."""
    src = tables.table_path(tables_dir, "subscriber_months")
    path = store.run_dir(spark, "current_wide", tables_dir, store.input_fingerprint(spark, [src]))
    return store.stage_table(
        spark, lambda: pivot.current_wide(tables.read_table(spark, tables_dir, "subscriber_months")), path)


# --------------------------------------------------------------- summaries

def monthly_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: customers, recharge sum and mean, calls, mean data and the
    number of customers with no incoming, outgoing or data usage."""
    cur = current_months(spark, tables_dir)
    return (cur.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recharge_amount").alias("recharge_sum"),
        F.avg("recharge_amount").alias("recharge_mean"),
        F.sum("total_calls").alias("calls_sum"),
        F.avg("data_usage").alias("data_mean"),
        F.count(F.when(all_zero(label.LONG_DIRECTION_COLUMNS), True)).alias("zero_usage_customers")))


def long_to_wide_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with every measure suffixed by month (_m6.._m9)."""
    return current_wide_table(spark, tables_dir)


def validate_customer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validation row: emptiness, keys, repeats and month range."""
    report = profile.validate_customer_months(
        tables.read_table(spark, tables_dir, "subscriber_months"))
    lacking = {"customer_id", "month"} & set(tables.missing_columns(spark, tables_dir, "subscriber_months"))
    return report.withColumn("passed", F.lit(False)) if lacking else report


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, nulls, distinct values and basic statistics of every column."""
    return profile.column_profile(tables.read_table(spark, tables_dir, "subscriber_months"))


def distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and exact distinct customers per month value (null month included)."""
    feed = tables.read_table(spark, tables_dir, "subscriber_months")
    return feed.groupBy("month").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("customer_id").alias("customers"))


# Groups whose estimate is below this are recounted exactly: counts of small groups are promised to be exact.
EXACT_BELOW = 1000


def distinct_customers_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month by HyperLogLog++ (relative standard
    error `rsd`), recounted exactly for small groups where a sketch's
    absolute error would matter. Only rows of small groups take part in the
    exact recount, so its cost is bounded by EXACT_BELOW per group."""
    feed = tables.read_table(spark, tables_dir, "subscriber_months").select("month", "customer_id")
    est = feed.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", rsd).alias("estimate"))
    small = est.filter(F.col("estimate") < EXACT_BELOW).select("month")
    exact = (feed.join(F.broadcast(small), feed["month"].eqNullSafe(small["month"]), "left_semi")
             .groupBy("month").agg(F.count_distinct("customer_id").alias("exact")))
    joined = est.join(exact, est["month"].eqNullSafe(exact["month"]), "left")
    return joined.select(est["month"], est["rows"],
                         F.coalesce(exact["exact"], est["estimate"]).cast("long")
                         .alias("customers_estimate"))


def mean_calls_by_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly calls of churned versus retained customers, months 6-9.

    The label is read from the current month-9 row, which is the same row
    churn_label_long selects, so one current table feeds both sides."""
    cur = current_months(spark, tables_dir)
    lab = (cur.filter(F.col("month") == tables.CHURN_MONTH)
           .select("customer_id", flag(all_zero(label.LONG_DIRECTION_COLUMNS)).alias("churned")))
    return (cur.join(lab, "customer_id")
            .groupBy("month", "churned")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("total_calls").alias("mean_total_calls")))


# ------------------------------------------------------------------ cohort

class ValidationError(ValueError):
    pass


def check_long_feed(feed: DataFrame) -> dict:
    """Fail on an empty feed or missing key columns; report duplicates and
    nulls. Returns the figures for the run report."""
    missing_cols = [c for c in ("customer_id", "month") if c not in feed.columns]
    if missing_cols:
        raise ValidationError(f"feed lacks required columns {missing_cols}")
    v = profile.validate_customer_months(feed).collect()[0].asDict()
    if v["rows"] == 0:
        raise ValidationError("feed is empty")
    if v["duplicate_key_rows"]:
        log.warning("feed has %d duplicate (customer_id, month) rows", v["duplicate_key_rows"])
    nulls = {r.column_name: r.null_count for r in profile.null_counts(feed).collect()}
    return {"validation": v, "null_counts": nulls}


def cohort_long(feed: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Every feed row of a high-value customer with a known churn label,
    with customer_value, high_value and churned attached.

    The per-customer table (one aggregation, see customer_segments; pass a
    materialised one as `segments`) is joined back to the rows on
    customer_id; a hot customer id on the row side is split across tasks by
    adaptive query execution's skew-join handling."""
    from churnlens.plans.segmentation import customer_segments
    feed = tables.nan_to_null(feed)
    segments = segments if segments is not None else customer_segments(feed)
    per_customer = (segments
                    .filter((F.col("high_value") == 1) & F.col("churned").isNotNull())
                    .select("customer_id", "customer_value", "high_value", "churned"))
    return feed.join(per_customer, "customer_id").select(
        *feed.columns, "customer_value", "high_value", "churned")


def prepare_long_cohort(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Validate the feed, mark high value and churn, write the high-value
    labelled cohort table and return it."""
    feed = tables.read_table(spark, tables_dir, "subscriber_months")
    report = check_long_feed(feed.drop(*tables.missing_columns(spark, tables_dir, "subscriber_months")))
    source = tables.table_path(tables_dir, "subscriber_months")
    target = target or store.run_dir(spark, "long_cohort", tables_dir, store.input_fingerprint(spark, [source]))
    path = f"{target}/cohort"
    from churnlens.plans.segmentation import customer_segments_table
    segments = customer_segments_table(spark, tables_dir)
    cohort = store.stage_table(spark, lambda: cohort_long(feed, segments), path)
    summary = segments.agg(
        F.first("threshold").alias("threshold"),
        F.sum("high_value").alias("high_value_customers"),
        F.avg("churned").alias("churn_rate")).collect()[0]
    log.info("cohort: threshold=%s high_value_customers=%s churn_rate=%s rows=%s nulls=%s",
             summary.threshold, summary.high_value_customers, summary.churn_rate,
             report["validation"]["rows"], report["null_counts"])
    return cohort


# ------------------------------------------------------------ oracle SQL

UPSERT_CUSTOMER_MONTHS_SQL = current.CURRENT_MONTHS_SQL

MONTHLY_USAGE_SUMMARY_SQL = f"""
WITH cur AS ({current.CURRENT_MONTHS_SQL})
SELECT month, CAST(count(*) AS BIGINT) AS customers, sum(recharge_amount) AS recharge_sum,
       avg(recharge_amount) AS recharge_mean, CAST(sum(total_calls) AS BIGINT) AS calls_sum,
       avg(data_usage) AS data_mean,
       CAST(count(*) FILTER (WHERE incoming_calls = 0 AND outgoing_calls = 0 AND data_usage = 0) AS BIGINT) AS zero_usage_customers
FROM cur GROUP BY month
"""

LONG_TO_WIDE_PIVOT_SQL = pivot.pivot_sql(current_sql=current.CURRENT_MONTHS_SQL)

VALIDATE_CUSTOMER_MONTHS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, month FROM subscriber_months)) AS BIGINT) AS duplicate_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_months)) AS BIGINT) AS exact_repeat_rows,
       CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS null_month_rows,
       CAST(count(*) FILTER (WHERE month NOT IN (6, 7, 8, 9)) AS BIGINT) AS out_of_range_month_rows,
       CAST(count(*) FILTER (WHERE recharge_amount < 0) AS BIGINT) AS negative_recharge_rows,
       count(*) > 0 AS passed
FROM subscriber_months
"""

COLUMN_PROFILE_SQL = profile.column_profile_sql("subscriber_months", tables.SUBSCRIBER_MONTHS)

DISTINCT_CUSTOMERS_BY_MONTH_SQL = """
SELECT month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM subscriber_months GROUP BY month
"""

MEAN_CALLS_BY_CHURN_SQL = f"""
WITH cur AS ({current.CURRENT_MONTHS_SQL}),
lab AS (
  SELECT customer_id, CASE WHEN coalesce(incoming_calls = 0 AND outgoing_calls = 0 AND data_usage = 0, false) THEN 1 ELSE 0 END AS churned
  FROM cur WHERE month = 9)
SELECT month, churned, CAST(count(*) AS BIGINT) AS customers, avg(total_calls) AS mean_total_calls
FROM cur JOIN lab USING (customer_id) GROUP BY month, churned
"""

PREPARE_LONG_COHORT_SQL = segment.HIGH_VALUE_LONG_BASE_SQL.rstrip() + """,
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
), pc AS (
  SELECT cv.customer_id, cv.customer_value, 1 AS high_value, lab.churned
  FROM cv JOIN lab USING (customer_id) WHERE cv.customer_value >= (SELECT threshold FROM thr)
)
SELECT s.customer_id, s.month,
  CASE WHEN isnan(s.recharge_amount) THEN NULL ELSE s.recharge_amount END AS recharge_amount,
  s.recharge_count, s.total_calls,
  CASE WHEN isnan(s.total_duration) THEN NULL ELSE s.total_duration END AS total_duration,
  s.incoming_calls, s.outgoing_calls,
  CASE WHEN isnan(s.data_usage) THEN NULL ELSE s.data_usage END AS data_usage,
  s.data_sessions,
  CASE WHEN isnan(s.onnet_mou) THEN NULL ELSE s.onnet_mou END AS onnet_mou,
  CASE WHEN isnan(s.offnet_mou) THEN NULL ELSE s.offnet_mou END AS offnet_mou,
  s.days_since_last_recharge, s.loaded_at, pc.customer_value, pc.high_value, pc.churned
FROM subscriber_months s JOIN pc USING (customer_id)
"""

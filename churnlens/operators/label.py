"""Churn labels from churn-month (month 9) usage.

A churner shows no usage in the churn month. Comparisons are null-safe in
the "missing is not zero" sense: a NULL (or NaN, read as NULL) never equals
0, so a missing measurement does not make a customer a churner. The keyword
fallbacks instead *sum* usage with NULL counting as 0, so an all-missing
month is churn.

Long feed: the label comes from the customer's current month-9 row (latest
`loaded_at`, see operators.current). All customers are labelled in one
grouped aggregation over the feed; the month-9 candidate struct is wrapped
in `when(month = 9)` so customers without one keep a NULL label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.rowwise import all_zero, flag, row_sum
from churnlens.operators.current import latest_per_key
from churnlens.sources.tables import CHURN_MONTH

LONG_DIRECTION_COLUMNS = ("incoming_calls", "outgoing_calls", "data_usage")
LONG_USAGE_COLUMNS = ("total_calls", "total_duration", "incoming_calls", "outgoing_calls",
                      "data_usage")
WIDE_CHURN_COLUMNS = ("total_ic_mou", "total_og_mou", "vol_2g_mb", "vol_3g_mb")
# Name fragments marking a churn-month usage column in the keyword fallback.
USAGE_KEYWORDS = ("call", "usage", "data", "mou", "og", "ic", "vol", "recharge", "amt")


def churn_month_rows(feed: DataFrame, churn_month: int = CHURN_MONTH) -> DataFrame:
    """Every distinct customer_id with its current churn-month row fields, or
    NULLs (and has_month9 false) when it has none."""
    latest = latest_per_key(feed, ["customer_id"], where=F.col("month") == churn_month)
    return latest.withColumn("has_month9", F.col("loaded_at").isNotNull())


def churn_label_long(feed: DataFrame, absent_is_churned: bool = False) -> DataFrame:
    """customer_id, has_month9, churned (NULL without a month-9 row unless
    `absent_is_churned`)."""
    rows = churn_month_rows(feed)
    label = flag(all_zero(LONG_DIRECTION_COLUMNS))
    if absent_is_churned:
        label = F.when(~F.col("has_month9"), 1).otherwise(label)
    else:
        label = F.when(F.col("has_month9"), label)
    return rows.select("customer_id", "has_month9", label.cast("int").alias("churned"))


def churn_label_long_usage(feed: DataFrame) -> DataFrame:
    """Fallback: churned when the summed churn-month usage is 0."""
    rows = churn_month_rows(feed).filter(F.col("has_month9"))
    usage = row_sum(LONG_USAGE_COLUMNS)
    return rows.select("customer_id", usage.alias("usage_9"),
                       flag(usage == 0).alias("churned"))


def wide_churn_flag(churn_month: int = CHURN_MONTH):
    return flag(all_zero([f"{c}_{churn_month}" for c in WIDE_CHURN_COLUMNS]))


def keyword_usage_columns(df: DataFrame, churn_month: int = CHURN_MONTH):
    suffix = f"_{churn_month}"
    return [f.name for f in df.schema.fields
            if f.name.endswith(suffix)
            and isinstance(f.dataType, T.NumericType)
            and any(k in f.name.lower() for k in USAGE_KEYWORDS)]


def row_sum_keyword(wide: DataFrame, churn_month: int = CHURN_MONTH):
    """Summed churn-month usage over the keyword-matched columns (NULL as 0)."""
    return row_sum(keyword_usage_columns(wide, churn_month))


def churn_label_wide_keyword(wide: DataFrame) -> DataFrame:
    usage = row_sum(keyword_usage_columns(wide))
    return wide.select("mobile_number", usage.alias("usage_9"), flag(usage == 0).alias("churned"))


# ------------------------------------------------------------ oracle SQL

_LATEST_M9_SQL = """
WITH m9 AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    loaded_at DESC, recharge_amount DESC NULLS LAST, recharge_count DESC NULLS LAST,
    total_calls DESC NULLS LAST, total_duration DESC NULLS LAST, incoming_calls DESC NULLS LAST,
    outgoing_calls DESC NULLS LAST, data_usage DESC NULLS LAST, data_sessions DESC NULLS LAST,
    onnet_mou DESC NULLS LAST, offnet_mou DESC NULLS LAST,
    days_since_last_recharge DESC NULLS LAST) AS rn
  FROM subscriber_months WHERE month = 9
), last9 AS (SELECT * FROM m9 WHERE rn = 1),
ids AS (SELECT DISTINCT customer_id FROM subscriber_months)
"""

CHURN_LABEL_LONG_SQL = _LATEST_M9_SQL + """
SELECT ids.customer_id, last9.customer_id IS NOT NULL AS has_month9,
  CASE WHEN last9.customer_id IS NULL THEN NULL
       WHEN coalesce(incoming_calls = 0 AND outgoing_calls = 0 AND data_usage = 0 AND NOT isnan(data_usage), false) THEN 1
       ELSE 0 END AS churned
FROM ids LEFT JOIN last9 USING (customer_id)
"""

CHURN_LABEL_LONG_ABSENT_SQL = _LATEST_M9_SQL + """
SELECT ids.customer_id,
  CASE WHEN last9.customer_id IS NULL THEN 1
       WHEN coalesce(incoming_calls = 0 AND outgoing_calls = 0 AND data_usage = 0 AND NOT isnan(data_usage), false) THEN 1
       ELSE 0 END AS churned
FROM ids LEFT JOIN last9 USING (customer_id)
"""

CHURN_LABEL_LONG_USAGE_FALLBACK_SQL = _LATEST_M9_SQL + """
SELECT customer_id, usage_9, CASE WHEN usage_9 = 0 THEN 1 ELSE 0 END AS churned FROM (
  SELECT customer_id,
    CAST(coalesce(total_calls, 0) AS DOUBLE)
    + coalesce(CASE WHEN isnan(total_duration) THEN NULL ELSE total_duration END, 0)
    + coalesce(incoming_calls, 0) + coalesce(outgoing_calls, 0)
    + coalesce(CASE WHEN isnan(data_usage) THEN NULL ELSE data_usage END, 0) AS usage_9
  FROM last9)
"""

WIDE_CHURN_SQL_EXPR = """CASE WHEN coalesce(total_ic_mou_9 = 0 AND total_og_mou_9 = 0
  AND vol_2g_mb_9 = 0 AND vol_3g_mb_9 = 0 AND NOT isnan(vol_3g_mb_9) AND NOT isnan(vol_2g_mb_9)
  AND NOT isnan(total_ic_mou_9) AND NOT isnan(total_og_mou_9), false) THEN 1 ELSE 0 END"""

CHURN_LABEL_WIDE_SQL = f"""
SELECT mobile_number, {WIDE_CHURN_SQL_EXPR} AS churned FROM subscriber_wide
"""

CHURN_LABEL_WIDE_KEYWORD_FALLBACK_SQL = """
SELECT mobile_number, usage_9, CASE WHEN usage_9 = 0 THEN 1 ELSE 0 END AS churned FROM (
  SELECT mobile_number,
    coalesce(CASE WHEN isnan(onnet_mou_9) THEN NULL ELSE onnet_mou_9 END, 0)
    + coalesce(CASE WHEN isnan(offnet_mou_9) THEN NULL ELSE offnet_mou_9 END, 0)
    + coalesce(CASE WHEN isnan(total_og_mou_9) THEN NULL ELSE total_og_mou_9 END, 0)
    + coalesce(CASE WHEN isnan(total_ic_mou_9) THEN NULL ELSE total_ic_mou_9 END, 0)
    + coalesce(CASE WHEN isnan(total_rech_amt_9) THEN NULL ELSE total_rech_amt_9 END, 0)
    + coalesce(CASE WHEN isnan(vol_2g_mb_9) THEN NULL ELSE vol_2g_mb_9 END, 0)
    + coalesce(CASE WHEN isnan(vol_3g_mb_9) THEN NULL ELSE vol_3g_mb_9 END, 0) AS usage_9
  FROM subscriber_wide)
"""

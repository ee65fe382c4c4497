"""High-value segmentation: a value per customer against an exact quantile.

Long feed: a customer's value is the mean of its good-phase (months 6, 7)
recharge amounts. The threshold is the 70th percentile over *rows*, every
row of the customer carrying its value, so a customer weighs by its number
of rows. Instead of joining the value back to every row, the job keeps one
row per customer with its row count and lets that count weigh the value:
same answer, one small table.

Wide table: one value per row, percentile over rows.

Thresholds are exact and found in bounded memory (`operators/quantile.py`)
when a job is called; `approx_threshold` estimates one in a single pass
with a stated rank error. A threshold is one number and enters the plan as a
constant, so no join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.rowwise import flag, row_mean, row_sum
from churnlens.operators.quantile import exact_quantiles
from churnlens.sources.tables import GOOD_MONTHS

PERCENTILE = 0.7


def customer_values_long(feed: DataFrame, value_expr: Column | None = None) -> DataFrame:
    """Per customer: `rows` (all its rows, any month) and `customer_value`
    (mean of `value_expr` over its good-phase rows, NULL if none).

    Default value is recharge_amount; NULL values are skipped by the mean.
    """
    if value_expr is None:
        value_expr = F.col("recharge_amount")
    good = F.col("month").isin(*GOOD_MONTHS)
    return (feed.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.when(good, value_expr)).alias("customer_value")))


def threshold(values: DataFrame, value_col="customer_value", weight_col: str | None = None,
              p: float = PERCENTILE) -> Column:
    """Exact linear-interpolated percentile of `value_col`, each row standing for
    `weight_col` rows (one by default); NULL if there are no values."""
    return F.lit(exact_quantiles(values, [value_col], [p], weight_col)[(value_col, p)]).cast("double")


def approx_threshold(values: DataFrame, value_col="customer_value", p: float = PERCENTILE,
                     accuracy: int = 10000) -> DataFrame:
    """One-row table: `percentile_approx` (Greenwald-Khanna) threshold.

    The result is one of the input values, with rank error at most n/accuracy;
    memory is bounded by `accuracy`, independent of the table size.
    """
    return values.agg(F.percentile_approx(F.col(value_col), F.lit(p), F.lit(accuracy))
                      .alias("threshold"))


def high_value_flag(value_col="customer_value") -> Column:
    return flag(F.col(value_col) >= F.col("threshold"))


# ---------------------------------------------------------------- long feed

def high_value_long(feed: DataFrame, value_expr: Column | None = None) -> DataFrame:
    """customer_id, rows, customer_value, threshold, high_value."""
    vals = customer_values_long(feed, value_expr)
    return vals.withColumn("threshold", threshold(vals, weight_col="rows")).withColumn("high_value", high_value_flag())


def calls_value_expr() -> Column:
    """Fallback value when no recharge column exists: row sum of call counts."""
    return row_sum(["total_calls", "incoming_calls", "outgoing_calls"])


def threshold_summary_long(feed: DataFrame) -> DataFrame:
    """rows_with_value, threshold, high_value_rows, high_value_customers."""
    hv = high_value_long(feed)
    has = F.col("customer_value").isNotNull()
    return hv.agg(
        F.sum(F.when(has, F.col("rows")).otherwise(0)).cast("long").alias("rows_with_value"),
        F.first("threshold").alias("threshold"),
        F.sum(F.when(F.col("high_value") == 1, F.col("rows")).otherwise(0)).cast("long")
         .alias("high_value_rows"),
        F.count(F.when(F.col("high_value") == 1, True)).cast("long").alias("high_value_customers"),
    )


# --------------------------------------------------------------- wide table

def wide_recharge_value() -> Column:
    return row_mean([f"total_rech_amt_{m}" for m in GOOD_MONTHS])


def wide_minutes_value() -> Column:
    return row_sum([f"total_og_mou_{m}" for m in GOOD_MONTHS]
                   + [f"total_ic_mou_{m}" for m in GOOD_MONTHS])


def high_value_wide(wide: DataFrame, value_expr: Column | None = None) -> DataFrame:
    """Every wide row plus customer_value, threshold and high_value."""
    if value_expr is None:
        value_expr = wide_recharge_value()
    vals = wide.withColumn("customer_value", value_expr)
    return vals.withColumn("threshold", threshold(vals)).withColumn("high_value", high_value_flag())


# ------------------------------------------------------------ oracle SQL

HIGH_VALUE_LONG_BASE_SQL = """
WITH cv AS (
  SELECT customer_id, count(*) AS rows,
         avg(CASE WHEN month IN (6, 7) THEN CASE WHEN isnan(recharge_amount) THEN NULL ELSE recharge_amount END END) AS customer_value
  FROM subscriber_months GROUP BY customer_id
), rv AS (
  SELECT s.customer_id, cv.customer_value FROM subscriber_months s JOIN cv USING (customer_id)
), thr AS (
  SELECT quantile_cont(customer_value, 0.7) AS threshold FROM rv WHERE customer_value IS NOT NULL
)
"""

HIGH_VALUE_THRESHOLD_LONG_SQL = HIGH_VALUE_LONG_BASE_SQL + """
SELECT CAST(count(customer_value) AS BIGINT) AS rows_with_value,
       (SELECT threshold FROM thr) AS threshold,
       CAST(count(*) FILTER (WHERE customer_value >= (SELECT threshold FROM thr)) AS BIGINT) AS high_value_rows,
       CAST(count(DISTINCT customer_id) FILTER (WHERE customer_value >= (SELECT threshold FROM thr)) AS BIGINT) AS high_value_customers
FROM rv
"""

HIGH_VALUE_FLAG_LONG_SQL = HIGH_VALUE_LONG_BASE_SQL + """
SELECT customer_id, customer_value,
       CASE WHEN customer_value >= (SELECT threshold FROM thr) THEN 1 ELSE 0 END AS high_value
FROM cv
"""

HIGH_VALUE_LONG_CALLS_FALLBACK_SQL = """
WITH cv AS (
  SELECT customer_id, count(*) AS rows,
         avg(CASE WHEN month IN (6, 7) THEN coalesce(total_calls, 0) + coalesce(incoming_calls, 0) + coalesce(outgoing_calls, 0) END) AS customer_value
  FROM subscriber_months GROUP BY customer_id
), rv AS (
  SELECT s.customer_id, cv.customer_value FROM subscriber_months s JOIN cv USING (customer_id)
), thr AS (
  SELECT quantile_cont(customer_value, 0.7) AS threshold FROM rv WHERE customer_value IS NOT NULL
)
SELECT customer_id, CAST(customer_value AS DOUBLE) AS customer_value,
       CASE WHEN customer_value >= (SELECT threshold FROM thr) THEN 1 ELSE 0 END AS high_value
FROM cv
"""

WIDE_VALUE_SQL = """
WITH w AS (
  SELECT *,
    CASE WHEN isnan(total_rech_amt_6) THEN NULL ELSE total_rech_amt_6 END AS a6,
    CASE WHEN isnan(total_rech_amt_7) THEN NULL ELSE total_rech_amt_7 END AS a7
  FROM subscriber_wide
), v AS (
  SELECT *, CASE WHEN a6 IS NULL AND a7 IS NULL THEN NULL
                 ELSE (coalesce(a6, 0) + coalesce(a7, 0)) / ((a6 IS NOT NULL)::INT + (a7 IS NOT NULL)::INT) END AS customer_value
  FROM w
), thr AS (SELECT quantile_cont(customer_value, 0.7) AS threshold FROM v)
"""

HIGH_VALUE_FLAG_WIDE_SQL = WIDE_VALUE_SQL + """
SELECT mobile_number, customer_value, (SELECT threshold FROM thr) AS threshold,
       CASE WHEN customer_value >= (SELECT threshold FROM thr) THEN 1 ELSE 0 END AS high_value
FROM v
"""

HIGH_VALUE_MINUTES_FALLBACK_SQL = """
WITH v AS (
  SELECT mobile_number,
    coalesce(CASE WHEN isnan(total_og_mou_6) THEN NULL ELSE total_og_mou_6 END, 0)
    + coalesce(CASE WHEN isnan(total_og_mou_7) THEN NULL ELSE total_og_mou_7 END, 0)
    + coalesce(CASE WHEN isnan(total_ic_mou_6) THEN NULL ELSE total_ic_mou_6 END, 0)
    + coalesce(CASE WHEN isnan(total_ic_mou_7) THEN NULL ELSE total_ic_mou_7 END, 0) AS customer_value
  FROM subscriber_wide
), thr AS (SELECT quantile_cont(customer_value, 0.7) AS threshold FROM v)
SELECT mobile_number, customer_value,
       CASE WHEN customer_value >= (SELECT threshold FROM thr) THEN 1 ELSE 0 END AS high_value
FROM v
"""

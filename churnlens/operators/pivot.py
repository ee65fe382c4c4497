"""Long customer-month rows to one wide row per customer.

`current_wide` picks the current row of every month and pivots in the same
grouped aggregation: for each month m, `max(when(month = m, struct(...)))`
keeps the latest delivery of that month (see operators.current). The feed
is shuffled once, by customer_id, and every aggregate is partial, so a hot
customer id is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.tables import MONTHS, nan_to_null

PIVOT_MEASURES = ("recharge_amount", "recharge_count", "total_calls", "total_duration",
                  "incoming_calls", "outgoing_calls", "data_usage", "data_sessions")


def month_struct(df: DataFrame, order_col="loaded_at"):
    others = [c for c in df.columns if c not in (order_col, "customer_id")]
    return F.struct(F.col(order_col).alias("__o"), *[F.col(c) for c in others])


def current_wide(feed: DataFrame, measures=PIVOT_MEASURES, months=MONTHS) -> DataFrame:
    """customer_id plus `{measure}_m{month}` for every measure and month,
    from the latest delivery of each (customer, month); NULL when missing."""
    feed = nan_to_null(feed)
    packed = month_struct(feed)
    aggs = [F.max(F.when(F.col("month") == m, packed)).alias(f"__m{m}") for m in months]
    grouped = (feed.filter(F.col("month").isin(*months))
               .groupBy("customer_id").agg(*aggs))
    return grouped.select("customer_id", *[
        F.col(f"__m{m}.{x}").alias(f"{x}_m{m}") for x in measures for m in months])


def pivot_sql(measures=PIVOT_MEASURES, months=MONTHS, current_sql: str = "") -> str:
    cols = ",\n  ".join(f"max({x}) FILTER (WHERE month = {m}) AS {x}_m{m}"
                        for x in measures for m in months)
    return f"""WITH cur AS ({current_sql})
SELECT customer_id,
  {cols}
FROM cur GROUP BY customer_id
"""

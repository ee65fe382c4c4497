"""Feature jobs over the current customer-month table pivoted to one row
per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features, pivot
from churnlens.operators.current import CURRENT_MONTHS_SQL as _CURRENT
from churnlens.sources import store, tables


def customer_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    from churnlens.plans.feed import current_wide_table
    return current_wide_table(spark, tables_dir)


def features_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change, trend, volatility, ratio and value-retention features per
    customer, null-safe and in true month order."""
    return features.clean_features(customer_wide(spark, tables_dir))


def features_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy feature table, name-matching quirks included, so that new
    features can be compared with tables built by the legacy builder."""
    feed = tables.subscriber_months(spark, tables_dir)
    wide = pivot.current_wide(feed, (*pivot.PIVOT_MEASURES, "onnet_mou", "offnet_mou", "days_since_last_recharge"))
    # The legacy table has the days since the last recharge once, as of the action month.
    days = [f"days_since_last_recharge_m{m}" for m in tables.MONTHS]
    wide = wide.withColumn("days_since_last_recharge", F.col("days_since_last_recharge_m8")).drop(*days)
    built = features.parity_features(wide)
    return features.parity_engagement(built)


def engagement_score(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Mean of robustly scaled action-month calls, minutes and data per
    customer; the quartiles are fitted once and saved."""
    wide = customer_wide(spark, tables_dir)
    model = features.fit_engagement(wide)
    model.save(spark, save_to or store.run_dir(spark, "engagement", tables_dir) + "/scaler")
    return features.engagement(wide, model)


def _mean_sql(cols):
    n = " + ".join(f"({c} IS NOT NULL)::INT" for c in cols)
    s = " + ".join(f"coalesce({c}, 0)" for c in cols)
    return f"CASE WHEN {n} = 0 THEN NULL ELSE ({s}) / ({n}) END"


def _std_sql(cols):
    n = " + ".join(f"({c} IS NOT NULL)::INT" for c in cols)
    mean = _mean_sql(cols)
    sq = " + ".join(f"CASE WHEN {c} IS NOT NULL THEN ({c} - ({mean})) ^ 2 ELSE 0 END" for c in cols)
    return f"CASE WHEN {n} >= 2 THEN sqrt(({sq}) / ({n} - 1)) END"


def _features_clean_sql() -> str:
    sel = ["customer_id"]
    for short, m in features.CLEAN_MEASURES.items():
        good = _mean_sql([f"CAST({m}_m6 AS DOUBLE)", f"CAST({m}_m7 AS DOUBLE)"])
        change = f"(CAST({m}_m8 AS DOUBLE) - ({good}))"
        sel += [f"{good} AS {short}_good", f"{change} AS {short}_change",
                f"CASE WHEN ({good}) = 0 THEN 0.0 ELSE 100.0 * {change} / ({good}) END AS {short}_change_pct"]
    for short in features.TREND_FEATURES:
        m = features.CLEAN_MEASURES[short]
        trend = f"(CAST({m}_m8 AS DOUBLE) - CAST({m}_m6 AS DOUBLE))"
        sel += [f"{trend} AS {short}_trend",
                f"{_std_sql([f'CAST({m}_m{k} AS DOUBLE)' for k in (6, 7, 8)])} AS {short}_volatility",
                f"CASE WHEN {trend} < 0 THEN 1 ELSE 0 END AS {short}_declining"]
    trends = [f"(CAST({features.CLEAN_MEASURES[s]}_m8 AS DOUBLE) - CAST({features.CLEAN_MEASURES[s]}_m6 AS DOUBLE))"
              for s in features.TREND_FEATURES]
    sel.append(f"{_mean_sql(trends)} AS overall_trend_score")
    flags = " + ".join(f"CASE WHEN {t} < 0 THEN 1 ELSE 0 END" for t in trends)
    sel.append(f"({flags}) / 3.0 AS risk_score")
    sel.append("CASE WHEN outgoing_calls_m8 IS NULL OR outgoing_calls_m8 = 0 THEN 0.0 "
               "ELSE incoming_calls_m8 / outgoing_calls_m8 END AS incoming_outgoing_ratio")
    sel.append("CASE WHEN total_calls_m8 IS NULL OR total_calls_m8 = 0 THEN 0.0 "
               "ELSE recharge_amount_m8 / total_calls_m8 END AS recharge_per_call")
    rg = _mean_sql(["recharge_amount_m6", "recharge_amount_m7"])
    sel.append(f"CASE WHEN ({rg}) = 0 THEN 1.0 ELSE 1 + (recharge_amount_m8 - ({rg})) / ({rg}) END AS value_retention")
    return f"WITH w AS ({pivot.pivot_sql(current_sql=_CURRENT)})\nSELECT " + ",\n  ".join(sel) + "\nFROM w"


FEATURES_CLEAN_SQL = _features_clean_sql()

ENGAGEMENT_SCORE_SQL = f"""
WITH w AS ({pivot.pivot_sql(current_sql=_CURRENT)}),
q AS (SELECT
  quantile_cont(total_calls_m8, 0.5) AS mc, quantile_cont(total_calls_m8, 0.75) - quantile_cont(total_calls_m8, 0.25) AS ic,
  quantile_cont(total_duration_m8, 0.5) AS md, quantile_cont(total_duration_m8, 0.75) - quantile_cont(total_duration_m8, 0.25) AS id,
  quantile_cont(data_usage_m8, 0.5) AS mu, quantile_cont(data_usage_m8, 0.75) - quantile_cont(data_usage_m8, 0.25) AS iu
  FROM w),
s AS (SELECT customer_id,
  (total_calls_m8 - mc) / CASE WHEN ic = 0 THEN 1 ELSE ic END AS calls_scaled,
  (total_duration_m8 - md) / CASE WHEN id = 0 THEN 1 ELSE id END AS duration_scaled,
  (data_usage_m8 - mu) / CASE WHEN iu = 0 THEN 1 ELSE iu END AS data_scaled
  FROM w, q)
SELECT customer_id, calls_scaled, duration_scaled, data_scaled,
  {_mean_sql(['calls_scaled', 'duration_scaled', 'data_scaled'])} AS engagement_score FROM s
"""


# Measures watched for a sharp drop after the good phase, with short names.
DECLINE_MEASURES = {"calls": "total_calls", "duration": "total_duration", "recharge": "recharge_amount"}
DECLINE_SHARE = 0.5


def monthly_decline_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early-warning flags per customer: for months 8 and 9, whether calls,
    minutes and recharge fell below half of the customer's good-phase mean
    (a missing month or good phase gives 0), and how many flags are set."""
    from churnlens.functions.rowwise import flag, row_mean
    wide = customer_wide(spark, tables_dir)
    flags = {}
    for short, m in DECLINE_MEASURES.items():
        good = row_mean([F.col(f"{m}_m6").cast("double"), F.col(f"{m}_m7").cast("double")])
        for k in (8, 9):
            flags[f"{short}_decline_m{k}"] = flag(F.col(f"{m}_m{k}") < F.lit(DECLINE_SHARE) * good)
    total = sum(flags.values())
    return wide.select("customer_id", *[v.alias(n) for n, v in flags.items()],
                       total.cast("int").alias("flags_set"))


def _decline_sql() -> str:
    parts, names = [], []
    for short, m in DECLINE_MEASURES.items():
        good = _mean_sql([f"CAST({m}_m6 AS DOUBLE)", f"CAST({m}_m7 AS DOUBLE)"])
        for k in (8, 9):
            e = f"CASE WHEN coalesce({m}_m{k} < 0.5 * ({good}), false) THEN 1 ELSE 0 END"
            parts.append(f"{e} AS {short}_decline_m{k}")
            names.append(e)
    return (f"WITH w AS ({pivot.pivot_sql(current_sql=_CURRENT)})\nSELECT customer_id, "
            + ", ".join(parts) + ", CAST(" + " + ".join(names) + " AS INTEGER) AS flags_set FROM w")


MONTHLY_DECLINE_FLAGS_SQL = _decline_sql()

"""Jobs over the scoring-request table that need no trained model."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import requests as rq
from churnlens.operators.as_of import last_known
from churnlens.sources import tables


def _requests(spark, tables_dir):
    return rq.one_per_request(tables.scoring_requests(spark, tables_dir))


def validate_scoring_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each request (missing required input, then negative
    input), with the counts behind the decision."""
    v = rq.validate(_requests(spark, tables_dir))
    return v.select("request_id", "customer_id", "source", "status", "reject_reason",
                    "missing_count", "negative_count")


def rule_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based risk points and tier for every request, no model needed."""
    r = rq.rule_risk(_requests(spark, tables_dir))
    return r.select("request_id", "customer_id", "risk_score", "risk_tier")


def magnitude_top_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five largest inputs by magnitude of every accepted request."""
    v = rq.validate(_requests(spark, tables_dir)).filter(F.col("status") == "accepted")
    return v.select("request_id", "customer_id", rq.magnitude_top_factors(v).alias("top_factors"))


@F.arrow_udf(T.StringType())
def _compatible(text: pa.Array) -> pa.Array:
    return pc.utf8_trim_whitespace(pc.utf8_normalize(text, "NFKC"))


def same_customer(customer_id: str) -> Column:
    """A customer id as it is compared: in Unicode's compatible form (full-width digits are
    digits), without outer white space, in capitals."""
    return F.upper(_compatible(F.col(customer_id)))


def complete_requests(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Requests with their missing inputs filled from what the usage feed knew at the time.

    An input that was sent stays; one that nothing was known of stays null. Adds
    filled_inputs and complete (nothing but data usage is missing)."""
    inputs, measures = list(tables.REQUEST_INPUTS), list(tables.REQUEST_MEASURES)
    months = sorted({int(c[-1]) for c in inputs})
    asked = requests.select("request_id", same_customer("customer_id").alias("customer"), F.col("requested_at").alias("at"), F.explode(F.array_compact(F.array(*(
        F.when(F.greatest(*(F.col(f"{m}_m{k}").isNull() for m in measures)), k) for k in months)))).alias("month"))
    history = feed.where(F.col("month").isin(months)).select(
        same_customer("customer_id").alias("customer"), "month", F.col("loaded_at").alias("at"), *(F.col(m).cast("double").alias(m) for m in measures))
    known = last_known(asked, history, ["customer", "month"], "at", measures)
    known = known.groupBy("request_id").agg(*(F.max(F.when(F.col("month") == k, F.col(m))).alias(f"known_{m}_m{k}") for m in measures for k in months))
    filled = requests.join(known, "request_id", "left")
    count = sum(F.when(F.col(c).isNull() & F.col(f"known_{c}").isNotNull(), 1).otherwise(0) for c in inputs)
    filled = filled.withColumn("filled_inputs", count.cast("int")).withColumns({c: F.coalesce(c, f"known_{c}") for c in inputs})
    lacking = F.greatest(*(F.col(c).isNull() for c in tables.REQUIRED_INPUTS))
    return filled.select("request_id", "customer_id", *inputs, "filled_inputs", (~lacking).alias("complete"))


def complete_scoring_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests completed from the customers' usage, so that they can be scored."""
    return complete_requests(_requests(spark, tables_dir), tables.subscriber_months(spark, tables_dir))


# ------------------------------------------------------------ oracle SQL

def _clean(c):
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_DEDUP = ("WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
          "(PARTITION BY request_id ORDER BY requested_at) AS rn FROM scoring_requests) WHERE rn = 1)")
_MISSING = " + ".join(f"({_clean(c)} IS NULL)::INT" for c in tables.REQUIRED_INPUTS)
_NEGATIVE = " + ".join(f"coalesce({c} < 0, false)::INT" for c in tables.REQUEST_INPUTS)

VALIDATE_SCORING_REQUESTS_SQL = _DEDUP + f"""
SELECT request_id, customer_id, source,
  CASE WHEN {_MISSING} > 0 OR {_NEGATIVE} > 0 THEN 'rejected' ELSE 'accepted' END AS status,
  CASE WHEN {_MISSING} > 0 THEN 'missing_value' WHEN {_NEGATIVE} > 0 THEN 'negative_value' END AS reject_reason,
  CAST({_MISSING} AS INTEGER) AS missing_count, CAST({_NEGATIVE} AS INTEGER) AS negative_count
FROM r
"""


def _z(c):
    return f"coalesce({_clean(c)}, 0)"


RULE_RISK_SCORE_SQL = _DEDUP + f""",
s AS (SELECT request_id, customer_id, CAST(least(100,
    CASE WHEN {_z('total_calls_m8')} < 0.5 * {_z('total_calls_m7')} THEN 30 ELSE 0 END
  + CASE WHEN {_z('total_calls_m7')} < 0.5 * {_z('total_calls_m6')} THEN 25 ELSE 0 END
  + CASE WHEN {_z('total_calls_m8')} < 20 THEN 25 ELSE 0 END
  + CASE WHEN {_z('data_usage_m8')} < 100 THEN 15 ELSE 0 END
  + CASE WHEN {_z('recharge_amount_m8')} < 200 THEN 15 ELSE 0 END
  + CASE WHEN coalesce(days_since_last_recharge, 0) > 20 THEN 20 ELSE 0 END) AS INTEGER) AS risk_score
  FROM r)
SELECT request_id, customer_id, risk_score,
  CASE WHEN risk_score > 60 THEN 'high' WHEN risk_score > 30 THEN 'moderate' ELSE 'low' END AS risk_tier
FROM s
"""

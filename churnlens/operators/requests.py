"""Scoring-request checks, rule-based risk and model-free explanations.

Requests can be re-sent; copies share a request_id and are exact, so one
row per request_id is kept (a partial aggregate, no sort).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.sources.tables import OPTIONAL_INPUTS, REQUEST_INPUTS, REQUIRED_INPUTS


def one_per_request(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def _count(conds):
    return reduce(lambda a, b: a + b, [F.when(c, 1).otherwise(0) for c in conds]).cast("int")


def validation_columns(unreadable: Column | None = None):
    """missing_count, negative_count, status, reject_reason as Columns over
    a request row whose NaN inputs were read as NULL. `unreadable` tells which
    rows of a text file had a value that its type can't hold."""
    missing = _count([F.col(c).isNull() for c in REQUIRED_INPUTS])
    negative = _count([F.coalesce(F.col(c) < 0, F.lit(False)) for c in REQUEST_INPUTS])
    reason = (F.when(F.lit(False) if unreadable is None else unreadable, F.lit("unreadable_value"))
              .when(missing > 0, F.lit("missing_value"))
              .when(negative > 0, F.lit("negative_value")))
    status = F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    return {"missing_count": missing, "negative_count": negative,
            "status": status, "reject_reason": reason}


def validate(requests: DataFrame) -> DataFrame:
    """Add missing_count, negative_count, status and reject_reason."""
    return requests.withColumns(validation_columns(F.col("unreadable").isNotNull() if "unreadable" in requests.columns else None))


def model_inputs(requests: DataFrame) -> DataFrame:
    """The 18 inputs with optional data usage defaulting to 0."""
    return requests.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in OPTIONAL_INPUTS})


def rule_risk(requests: DataFrame) -> DataFrame:
    score = bands.rule_risk_score("total_calls_m6", "total_calls_m7", "total_calls_m8",
                                  "data_usage_m8", "recharge_amount_m8", "days_since_last_recharge")
    return requests.withColumn("risk_score", score) \
        .withColumn("risk_tier", bands.rule_risk_tier("risk_score"))


def magnitude_top_factors(requests: DataFrame, k: int = 5) -> Column:
    """Array of the k inputs with the largest absolute value (ties keep the
    input order), each with impact High when above the mean magnitude."""
    vals = [F.coalesce(F.col(c), F.lit(0.0)) if c in OPTIONAL_INPUTS else F.col(c)
            for c in REQUEST_INPUTS]
    mean_abs = reduce(lambda a, b: a + b, [F.abs(v) for v in vals]) / F.lit(float(len(vals)))
    items = F.array(*[F.struct(F.abs(v).alias("a"), F.lit(-i).alias("o"), F.lit(c).alias("feature"),
                               v.alias("value"))
                      for i, (c, v) in enumerate(zip(REQUEST_INPUTS, vals))])
    top = F.slice(F.sort_array(items, asc=False), 1, k)
    return F.transform(top, lambda e: F.struct(
        e["feature"].alias("feature"), e["value"].alias("value"),
        F.when(e["a"] > mean_abs, F.lit("High")).otherwise(F.lit("Low")).alias("impact")))


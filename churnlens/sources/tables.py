"""Declared schemas and readers for the churn tables.

Every reader passes an explicit schema: a column keeps its type, and Spark
skips schema inference. A column that a file lacks is read as nulls; ask
`missing_columns` where that matters. Readers stay lazy: filters and projections
applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTHS = (6, 7, 8, 9)
GOOD_MONTHS = (6, 7)
ACTION_MONTH = 8
CHURN_MONTH = 9

SUBSCRIBER_MONTHS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("recharge_amount", T.DoubleType()),
    T.StructField("recharge_count", T.LongType()),
    T.StructField("total_calls", T.LongType()),
    T.StructField("total_duration", T.DoubleType()),
    T.StructField("incoming_calls", T.LongType()),
    T.StructField("outgoing_calls", T.LongType()),
    T.StructField("data_usage", T.DoubleType()),
    T.StructField("data_sessions", T.LongType()),
    T.StructField("onnet_mou", T.DoubleType()),
    T.StructField("offnet_mou", T.DoubleType()),
    T.StructField("days_since_last_recharge", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Wide table: per-month measures suffixed _6 .. _9.
WIDE_MEASURES = (
    "arpu", "onnet_mou", "offnet_mou", "total_og_mou", "total_ic_mou",
    "total_rech_num", "total_rech_amt", "vol_2g_mb", "vol_3g_mb",
)

SUBSCRIBER_WIDE = T.StructType(
    [T.StructField("mobile_number", T.LongType()),
     T.StructField("circle_id", T.IntegerType())]
    + [T.StructField(f"{m}_{k}", T.DoubleType()) for m in WIDE_MEASURES for k in MONTHS]
    + [T.StructField(f"date_of_last_rech_{k}", T.StringType()) for k in MONTHS]
    + [T.StructField("aon", T.IntegerType())]
)

# The six scoring measures, each for months 6, 7 and 8 (measure-major order).
REQUEST_MEASURES = (
    "recharge_amount", "total_calls", "total_duration",
    "incoming_calls", "outgoing_calls", "data_usage",
)
REQUEST_INPUTS = tuple(f"{m}_m{k}" for m in REQUEST_MEASURES for k in (6, 7, 8))
OPTIONAL_INPUTS = ("data_usage_m6", "data_usage_m7", "data_usage_m8")
REQUIRED_INPUTS = tuple(c for c in REQUEST_INPUTS if c not in OPTIONAL_INPUTS)

SCORING_REQUESTS = T.StructType(
    [T.StructField("request_id", T.LongType()),
     T.StructField("customer_id", T.StringType()),
     T.StructField("source", T.StringType()),
     T.StructField("batch_id", T.StringType()),
     T.StructField("requested_at", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in REQUEST_INPUTS]
    + [T.StructField("days_since_last_recharge", T.IntegerType())]
)

CHURN_PREDICTIONS = T.StructType([
    T.StructField("prediction_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("observed_churn", T.IntegerType()),
])

VERSION_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("churn_probability", T.DoubleType()),
])

COLUMN_ALIASES = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("target_name", T.StringType()),
])

SCHEMAS = {
    "subscriber_months": SUBSCRIBER_MONTHS,
    "subscriber_wide": SUBSCRIBER_WIDE,
    "scoring_requests": SCORING_REQUESTS,
    "churn_predictions": CHURN_PREDICTIONS,
    "version_scores": VERSION_SCORES,
    "column_aliases": COLUMN_ALIASES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of `tables_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def missing_columns(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    """Declared columns that the table's files lack. Spark reads these as
    nulls, so jobs that need one ask here first."""
    own = set(spark.read.parquet(table_path(tables_dir, name)).columns)
    return [c for c in SCHEMAS[name].fieldNames() if c not in own]


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by NULL in float columns.

    Spark orders NaN above every number, so `NaN > 0.5` is true; reading NaN
    as missing keeps comparisons, means and quantiles null-skipping.
    """
    floats = {f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = [c for c in (columns or df.columns) if c in floats]
    if not targets:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in targets})


def subscriber_months(spark: SparkSession, tables_dir: str, clean_nan: bool = True) -> DataFrame:
    df = read_table(spark, tables_dir, "subscriber_months")
    return nan_to_null(df) if clean_nan else df


def subscriber_wide(spark: SparkSession, tables_dir: str, clean_nan: bool = True) -> DataFrame:
    df = read_table(spark, tables_dir, "subscriber_wide")
    return nan_to_null(df) if clean_nan else df


def scoring_requests(spark: SparkSession, tables_dir: str, clean_nan: bool = True) -> DataFrame:
    df = read_table(spark, tables_dir, "scoring_requests")
    return nan_to_null(df) if clean_nan else df


def churn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, tables_dir, "churn_predictions"))


def version_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, tables_dir, "version_scores"))


def column_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_aliases")

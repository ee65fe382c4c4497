"""Table-format detection and column resolution by name.

Usage tables arrive in two shapes: *long* (one row per customer and month,
with a `month` column) and *wide* (one row per customer, measures suffixed
by month as `_6` or `_m6`). Column roles are resolved once, on the driver,
from `df.columns`; the result is a list of plain Column expressions, so no
data is touched to decide the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources import deliveries, tables

# Candidate value columns per month for the high-value rule, in priority
# order; the first that exists wins.
VALUE_CANDIDATES = ("total_rech_amt_{m}", "total_rech_num_{m}", "recharge_amount_{m}",
                    "recharge_amount_m{m}", "arpu_{m}")
# Churn-month columns of the standard wide rule, and the alternative names.
WIDE_CHURN_STANDARD = ("total_ic_mou_{m}", "total_og_mou_{m}")
WIDE_CHURN_DATA = ("vol_2g_mb_{m}", "vol_3g_mb_{m}")
WIDE_CHURN_ALTERNATIVE = {
    "incoming": ("incoming_calls_m{m}", "incoming_{m}"),
    "outgoing": ("outgoing_calls_m{m}", "outgoing_{m}"),
    "data": ("data_usage_m{m}", "data_{m}"),
}
ID_COLUMNS = ("customer_id", "mobile_number")


def detect_format(df: DataFrame) -> str:
    """'long' when the table has a month column, 'wide' when any column
    carries a month suffix (_6 or _m6), else an error."""
    cols = df.columns
    if "month" in cols:
        return "long"
    if any(c.endswith(("_6", "_m6")) for c in cols):
        return "wide"
    raise ValueError("table has neither a month column nor month-suffixed columns")


def id_column(df: DataFrame) -> str:
    for c in ID_COLUMNS:
        if c in df.columns:
            return c
    raise ValueError("table has no id column (customer_id or mobile_number)")


def normalise_id(df: DataFrame) -> DataFrame:
    """Rename mobile_number to customer_id (a new DataFrame; the input is
    left as it is)."""
    return df.withColumnRenamed("mobile_number", "customer_id") if "mobile_number" in df.columns else df


def first_present(df: DataFrame, patterns, month) -> str | None:
    for p in patterns:
        name = p.format(m=month)
        if name in df.columns:
            return name
    return None


def wide_value_columns(df: DataFrame, months=tables.GOOD_MONTHS) -> list[str]:
    """The value column of each good-phase month (first candidate present)."""
    found = [first_present(df, VALUE_CANDIDATES, m) for m in months]
    return [c for c in found if c is not None]


def wide_churn_columns(df: DataFrame, month: int = tables.CHURN_MONTH) -> list[str] | None:
    """Columns that must all be 0 for a churner: the standard minutes
    columns plus whichever data columns exist, else the alternative
    incoming/outgoing(/data) names; None when neither set exists."""
    std = [p.format(m=month) for p in WIDE_CHURN_STANDARD]
    if all(c in df.columns for c in std):
        return std + [p.format(m=month) for p in WIDE_CHURN_DATA if p.format(m=month) in df.columns]
    inc = first_present(df, WIDE_CHURN_ALTERNATIVE["incoming"], month)
    out = first_present(df, WIDE_CHURN_ALTERNATIVE["outgoing"], month)
    if inc and out:
        data = first_present(df, WIDE_CHURN_ALTERNATIVE["data"], month)
        return [inc, out] + ([data] if data else [])
    return None


def read_uploaded_requests(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded CSV of scoring requests with the columns of the request table and
    `unreadable` (see deliveries.read_csv). The header must name customer_id. Missing
    input columns are null, so that validation rejects those rows with a reason instead
    of failing the upload; it also rejects rows with an unreadable value."""
    rows = deliveries.read_csv(spark, [path], tables.SCORING_REQUESTS, ["customer_id"])
    return rows.select(*tables.SCORING_REQUESTS.fieldNames(), "unreadable")


def peek(spark: SparkSession, path: str, n: int = 5, fmt: str = "parquet") -> DataFrame:
    """The first `n` rows of a table, to look at its columns before mapping
    them (the limit is the point here: only a few rows are read)."""
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    return reader.format(fmt).load(path).limit(n)

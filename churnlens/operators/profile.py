"""Validation and profiling of tables.

Per-column figures for all columns are computed together (one aggregation
for counts and statistics, one grouped pass for exact distinct counts),
never as one Spark job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.tables import MONTHS


def _is_float(dt) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def missing(c: str, dt) -> F.Column:
    """NULL, or NaN for float columns."""
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_float(dt) else col.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, null_count, null_ratio for every column (NaN is missing)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.when(missing(f.name, f.dataType), True)).alias(f"__n{i}")
        for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', `__n{i}`" for i, f in enumerate(fields))
    long = one.selectExpr("__rows", f"stack({len(fields)}, {stack}) AS (column_name, null_count)")
    return long.select(
        "column_name", F.col("null_count").cast("long").alias("null_count"),
        F.when(F.col("__rows") > 0, F.col("null_count") / F.col("__rows")).alias("null_ratio"))


def validate_customer_months(feed: DataFrame) -> DataFrame:
    """One validation row for the long feed; duplicates are counted, not removed.

    Equal rows are grouped first, then those of one customer and month, then
    those of one customer, so one scan gives all distinct counts (NULL equals
    NULL and NaN equals NaN, as in grouping), and a customer with many rows
    is added up before its rows are sent anywhere."""
    has_keys = "customer_id" in feed.columns and "month" in feed.columns
    month, n = F.col("month"), F.col("__n")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    keys = (feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("__n"))
            .groupBy("customer_id", "month")
            .agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("versions"),
                 F.sum(F.when(F.col("recharge_amount") < 0, n)).alias("negative")))
    customers = keys.groupBy("customer_id").agg(
        F.sum("__n").alias("rows"), F.sum("versions").alias("versions"), F.count(F.lit(1)).alias("keys"),
        F.sum("negative").alias("negative"), F.sum(F.when(month.isNull(), n)).alias("null_month"),
        F.sum(F.when(~month.isin(*MONTHS), n)).alias("out_of_range"))
    return customers.agg(
        total("rows").alias("rows"), F.count("customer_id").alias("customers"),
        (total("rows") - total("keys")).alias("duplicate_key_rows"),
        (total("rows") - total("versions")).alias("exact_repeat_rows"),
        total("null_month").alias("null_month_rows"), total("out_of_range").alias("out_of_range_month_rows"),
        total("negative").alias("negative_recharge_rows"),
        ((total("rows") > 0) & F.lit(has_keys)).alias("passed"))


def _distinct_key(c: str, dt) -> F.Column:
    """A value's exact identity as text: NaN is missing, -0.0 equals 0.0."""
    col = F.col(c)
    if _is_float(dt):
        return F.when(F.isnan(col), F.lit(None).cast("string")) \
            .when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: Spark type name, nulls (NaN counts as null),
    distinct non-null values, and min/max/mean/sample stddev for numerics.

    Two passes: one aggregation for nulls and statistics, and one for the
    distinct counts, where the table is unpivoted to (column, value) pairs
    and grouped twice. Putting many exact distinct counts in one aggregate
    would make Spark copy every row once per column (Expand)."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        present = ~missing(f.name, f.dataType)
        aggs.append(F.count(F.when(~present, True)).alias(f"n{i}"))
        if isinstance(f.dataType, T.NumericType):
            v = F.when(present, c.cast("double"))
            aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                     F.avg(v).alias(f"mu{i}"), F.stddev_samp(v).alias(f"sd{i}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"{k}{i}") for k in ("lo", "hi", "mu", "sd")]
    one = df.agg(*aggs)
    stack = ", ".join(
        f"{i}, '{f.name}', '{f.dataType.simpleString()}', n{i}, lo{i}, hi{i}, mu{i}, sd{i}"
        for i, f in enumerate(fields))
    figures = one.selectExpr(
        f"stack({len(fields)}, {stack}) AS (k, column_name, data_type, null_count, "
        "min_value, max_value, mean_value, stddev_value)")
    pairs = F.array(*[F.struct(F.lit(i).alias("k"), _distinct_key(f.name, f.dataType).alias("s"))
                      for i, f in enumerate(fields)])
    distinct = (df.select(F.explode(pairs).alias("e")).select("e.k", "e.s")
                .filter(F.col("s").isNotNull())
                .distinct().groupBy("k").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (figures.join(F.broadcast(distinct), "k", "left")
            .select("column_name", "data_type",
                    F.col("null_count").cast("long").alias("null_count"),
                    F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
                    *[F.col(c).cast("double").alias(c) for c in ("min_value", "max_value", "mean_value",
                                                                  "stddev_value")]))


def column_profile_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        n = f.name
        is_f = _is_float(f.dataType)
        miss = f"({n} IS NULL OR isnan({n}))" if is_f else f"{n} IS NULL"
        val = f"CASE WHEN NOT {miss} THEN {n} END"
        if isinstance(f.dataType, T.NumericType):
            stats = (f"CAST(min({val}) AS DOUBLE), CAST(max({val}) AS DOUBLE), "
                     f"CAST(avg({val}) AS DOUBLE), CAST(stddev_samp({val}) AS DOUBLE)")
        else:
            stats = "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
        parts.append(
            f"SELECT '{n}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
            f"CAST(count(*) FILTER (WHERE {miss}) AS BIGINT) AS null_count, "
            f"CAST(count(DISTINCT {val}) AS BIGINT) AS distinct_count, "
            f"{stats.split(', ')[0]} AS min_value, {stats.split(', ')[1]} AS max_value, "
            f"{stats.split(', ')[2]} AS mean_value, {stats.split(', ')[3]} AS stddev_value "
            f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


def null_counts_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        n = f.name
        miss = f"({n} IS NULL OR isnan({n}))" if _is_float(f.dataType) else f"{n} IS NULL"
        parts.append(f"SELECT '{n}' AS column_name, CAST(count(*) FILTER (WHERE {miss}) AS BIGINT) "
                     f"AS null_count, count(*) FILTER (WHERE {miss}) / count(*) AS null_ratio "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)

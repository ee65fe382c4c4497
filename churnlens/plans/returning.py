"""How many customers stay active from one month to another, from summaries that merge.

Each delivery leaves one small sketch for each month it has rows of. Sketches of several
deliveries merge into that of all their customers, and two months' sketches into that of
the customers active in both. So a new delivery never needs the rows of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources import store, tables

#: A sketch keeps up to 2^14 hashes (128 KB). Below that number of customers it is exact;
#: beyond, the standard error is below 1 % of the customers in either month.
SKETCH_BITS = 14


def add_deliveries(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Summarise feed rows with a column `delivery` and keep the result below `target`.
    Adding a delivery again changes no estimate."""
    sketches = rows.where(F.col("month").isin(*tables.MONTHS)).groupBy("delivery", "month").agg(
        F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
    _, _, highest = store.latest_version(spark, target)
    store.write_table(sketches.coalesce(1), f"{target}/v={highest + 1}")


def summaries(spark: SparkSession, target: str) -> DataFrame | None:
    """delivery, month and customers (a sketch) of everything added so far."""
    paths = [store.latest(spark, f"{target}/{name}") for name in store.children(spark, target, "v=")]
    paths = [p for p in paths if p]
    return spark.read.parquet(*paths) if paths else None


def returning_customers(spark: SparkSession, target: str) -> DataFrame:
    """month, later_month, customers, later_customers and returning_customers (active in
    both) for every pair of months, as estimated from the summaries."""
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, tables.MONTHS))).alias("month"))
    known = summaries(spark, target)
    merged = known.groupBy("month").agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers"))
    # One row for each month.
    months = every.join(merged, "month", "left")
    later = months.select(F.col("month").alias("later_month"), F.col("customers").alias("later"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return months.join(F.broadcast(later), F.col("month") < F.col("later_month")).select(
        "month", "later_month", size("customers").alias("customers"), size("later").alias("later_customers"),
        size(F.theta_intersection("customers", "later")).alias("returning_customers"))


def returning_customers_approx(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Customers active in one month and in a later one, kept current with each delivery.

    A delivery is what was loaded in one calendar month (UTC). Only deliveries without a
    summary are read, and the newest one with, since it may have grown."""
    target = target or store.run_dir(spark, "returning_customers", tables_dir)
    known = summaries(spark, target)
    newest = known.agg(F.max("delivery")).first()[0] if known is not None else None
    feed = tables.read_table(spark, tables_dir, "subscriber_months").select("customer_id", "month", "loaded_at")
    if newest:
        feed = feed.where(F.col("loaded_at") >= F.lit(f"{newest}-01T00:00:00Z").cast("timestamp"))
    moment = F.to_utc_timestamp("loaded_at", spark.conf.get("spark.sql.session.timeZone"))
    add_deliveries(spark, feed.withColumn("delivery", F.date_format(moment, "yyyy-MM")), target)
    return returning_customers(spark, target)

"""Values as they were known at a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_known(asked: DataFrame, history: DataFrame, keys: list[str], at: str, values: list[str], slot: str = "hour") -> DataFrame:
    """Rows of `asked` with each of `values` as last known by then: from the rows of
    `history` with the same keys and a time `at` not later, the latest one where the value
    isn't null; of rows of one time, the largest value.

    asked: keys, at and any further columns; history: keys, at and values. A key may hold a
    large share of all rows: time is cut into slots, one task sees a slot of a key, and only
    the last values of each slot are carried on to later ones."""
    place = [*keys, "__slot"]
    rows = (history.select(*keys, at, *values, F.lit(None).alias("__asked"))
            .unionByName(asked.select(*keys, at, F.struct(*(c for c in asked.columns if c not in (*keys, at))).alias("__asked")), allowMissingColumns=True)
            .withColumn("__slot", F.date_trunc(slot, at)))

    def latest(value: str) -> Column:
        return F.max(F.when(F.col(value).isNotNull(), F.struct(at, value)))[value].alias(value)

    slots = rows.groupBy(*place).agg(*map(latest, values))
    earlier = Window.partitionBy(*keys).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(*place, *(F.last(v, True).over(earlier).alias(f"__{v}") for v in values))

    # Within a slot, questions come after the rows of their time. Values of one time are made equal first.
    same_time = Window.partitionBy(*place, at)
    until = Window.partitionBy(*place).orderBy(at, F.col("__asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(*place, at, "__asked", *(F.max(v).over(same_time).alias(v) for v in values))
    known = rows.select(*place, at, "__asked", *(F.last(v, True).over(until).alias(v) for v in values)).where("__asked IS NOT NULL")
    return known.join(carried, place).select(*keys, at, "__asked.*", *(F.coalesce(v, f"__{v}").alias(v) for v in values))

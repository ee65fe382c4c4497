"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources import store


def settled(links: DataFrame) -> bool:
    """Does every node either have one link to a smaller node, or none but from larger ones?"""
    end = lambda name, smaller: F.struct(F.col(name).alias("node"), F.lit(smaller).alias("smaller"))
    nodes = links.select(F.explode(F.array(end("u", 1), end("v", 0))).alias("e")).select("e.*")
    between = nodes.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.count("*").alias("n")).where("smaller > 0 and n > 1")
    return between.agg(F.count("*")).first()[0] == 0


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """node and component (its smallest node) for all nodes of some links.

    Alternates two steps until all links lead straight to a smallest node: every node
    hands its larger neighbours, then its smaller ones, to the smallest node around it.
    The number of steps grows with the logarithm of the longest path. Each step is a
    join and an aggregation; its links are written, so lost executors cost one
    step at most. Loops and repeated links do no harm.
    """
    spark = links.sparkSession
    links = store.materialize(spark, links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                              .where("u > v").distinct(), "links")
    while not settled(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        centre = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(centre, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        centre = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (links.join(centre, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u > v").distinct())
        links = store.materialize(spark, links, "links")
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))

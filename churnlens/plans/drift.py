"""Shifts between two distributions: of request inputs against the customer base, and of
churn scores between versions of a model.

Both compare exact distributions. Equal values are counted first; running sums over the
counts then give both cumulative distributions at every value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.operators import metrics
from churnlens.operators.current import CURRENT_MONTHS_SQL
from churnlens.operators.requests import one_per_request
from churnlens.plans.feed import current_wide_table
from churnlens.sources import store, tables

# A level's share counts as this much at least in the stability index.
LEAST_SHARE = 1e-4


def compare(values: DataFrame, groups: list[str]) -> DataFrame:
    """One row for each group of rows with `groups`, `value` (double) and `side` ('a' or 'b'):

    a_rows, b_rows and a_values, b_values (not null), a_median, b_median (exact, linear
    interpolation) and ks, the largest distance of the two cumulative distributions; null
    if a side has no values."""
    counts = values.groupBy(*groups, "value").agg(F.count_if(F.col("side") == "a").alias("a"), F.count_if(F.col("side") == "b").alias("b"))
    ranged = metrics.in_ranges(counts, *groups, F.asc_nulls_first("value"))
    totals = ranged.groupBy(*groups).agg(*[F.sum(s).alias(f"{s}_rows") for s in "ab"],
                                         *[F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(s))), F.lit(0)).alias(f"{s}_values") for s in "ab"])
    known = metrics.prefix_sums(ranged.where("value IS NOT NULL"), groups, F.col("value"), F.col("range"), ["a", "b"])

    def at_rank(side: str, rank: Column) -> Column:
        return F.min(F.when(F.col(f"cum_{side}") > rank, F.col("value")))

    def median(side: str) -> Column:
        n = F.col(f"{side}_values")
        return ((at_rank(side, F.floor((n - 1) / 2)) + at_rank(side, F.floor(n / 2))) / 2).alias(f"{side}_median")

    distance = F.max(F.abs(F.col("cum_a") / F.nullif("a_values", F.lit(0)) - F.col("cum_b") / F.nullif("b_values", F.lit(0))))
    figures = known.join(totals, groups).groupBy(*groups).agg(median("a"), median("b"), distance.alias("ks"))
    return totals.join(figures, groups, "left")


def request_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null shares, medians and Kolmogorov-Smirnov distance of every scoring input between
    the customer base that models learn from and the arriving requests."""
    inputs = list(tables.REQUEST_INPUTS)
    sides = {"a": current_wide_table(spark, tables_dir), "b": one_per_request(tables.scoring_requests(spark, tables_dir))}
    melted = [df.select(*(F.col(c).cast("double").alias(c) for c in inputs)).unpivot([], inputs, "input_name", "value").withColumn("side", F.lit(side))
              for side, df in sides.items()]
    share = lambda s: 1 - F.col(f"{s}_values") / F.nullif(f"{s}_rows", F.lit(0))
    return compare(melted[0].unionByName(melted[1]), ["input_name"]).select(
        "input_name", share("a").alias("customer_null_share"), share("b").alias("request_null_share"),
        F.col("a_median").alias("customer_median"), F.col("b_median").alias("request_median"), "ks")


def score_drift_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each version of a model scores differently from the one before it.

    Versions follow each other by their first score, since tags don't sort by release. psi
    compares the shares of the five risk levels, ks the whole distributions, mean_change
    the customers that both versions scored."""
    log = tables.version_scores(spark, tables_dir)
    version = ["model_name", "model_version"]
    # One row for each version.
    order = Window.partitionBy("model_name").orderBy("first", "model_version")
    versions = store.materialize(spark, log.groupBy(*version).agg(F.min("scored_at").alias("first")).select(
        *version, F.lag("model_version").over(order).alias("previous_version"), F.lead("model_version").over(order).alias("next_version")), "versions")
    latest = log.groupBy("customer_id", *version).agg(F.max_by("churn_probability", F.struct("scored_at", "score_id")).alias("value"))
    scores = store.materialize(spark, latest.where("value IS NOT NULL"), "version-scores")

    # Every score stands for its own version, and again as the past of the next one.
    followed = scores.join(F.broadcast(versions), version)
    sides = (followed.where("previous_version IS NOT NULL").select(*version, "value", F.lit("a").alias("side"))
             .unionByName(followed.where("next_version IS NOT NULL").select("model_name", F.col("next_version").alias("model_version"), "value", F.lit("b").alias("side"))))
    sides = sides.withColumn("level", bands.risk_level("value"))
    figures = compare(sides, version)
    levels = sides.groupBy(*version, "level").agg(F.count_if(F.col("side") == "a").alias("a"), F.count_if(F.col("side") == "b").alias("b"))
    every = figures.select(*version, "a_values", "b_values", F.explode(F.array(*map(F.lit, ("Very Low", "Low", "Medium", "High", "Very High")))).alias("level"))
    a, b = (F.greatest(F.coalesce(s, F.lit(0)) / F.nullif(f"{s}_values", F.lit(0)), F.lit(LEAST_SHARE)) for s in "ab")
    known = (F.col("a_values") > 0) & (F.col("b_values") > 0)
    psi = every.join(levels, [*version, "level"], "left").groupBy(*version).agg(F.sum(F.when(known, (a - b) * F.log(a / b))).alias("psi"))

    before = scores.select("customer_id", "model_name", F.col("model_version").alias("previous_version"), F.col("value").alias("before"))
    shared = followed.join(before, ["customer_id", "model_name", "previous_version"]).groupBy(*version).agg(
        F.count("*").alias("shared_customers"), F.avg(F.col("value") - F.col("before")).alias("mean_change"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (versions.where("previous_version IS NOT NULL").join(figures, version, "left").join(psi, version, "left").join(shared, version, "left")
            .select(*version, "previous_version", count("a_values").alias("customers"), count("b_values").alias("previous_customers"),
                    "psi", "ks", count("shared_customers").alias("shared_customers"), "mean_change"))


REQUEST_INPUT_DRIFT_SQL = """
WITH cur AS ({current}),
names AS (SELECT unnest([{names}]) AS input_name),
wide AS (SELECT customer_id, {pivoted} FROM cur GROUP BY customer_id),
a AS (SELECT input_name, v FROM (SELECT {doubles} FROM wide) UNPIVOT INCLUDE NULLS (v FOR input_name IN ({inputs}))),
b AS (SELECT input_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM (
  SELECT {doubles} FROM (SELECT DISTINCT * FROM scoring_requests)) UNPIVOT INCLUDE NULLS (v FOR input_name IN ({inputs}))),
pooled AS (SELECT input_name, v, 1 AS a, 0 AS b FROM a WHERE v IS NOT NULL UNION ALL SELECT input_name, v, 0, 1 FROM b WHERE v IS NOT NULL),
cum AS (SELECT input_name, v, sum(sum(a)) OVER w AS ca, sum(sum(b)) OVER w AS cb FROM pooled GROUP BY input_name, v
        WINDOW w AS (PARTITION BY input_name ORDER BY v)),
ks AS (SELECT input_name, max(abs(ca / (SELECT count(v) FROM a WHERE a.input_name = cum.input_name)
                                  - cb / (SELECT count(v) FROM b WHERE b.input_name = cum.input_name))) AS ks FROM cum GROUP BY input_name)
SELECT input_name,
  (SELECT avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0 END) FROM a WHERE a.input_name = n.input_name) AS customer_null_share,
  (SELECT avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0 END) FROM b WHERE b.input_name = n.input_name) AS request_null_share,
  (SELECT quantile_cont(v, 0.5) FROM a WHERE a.input_name = n.input_name) AS customer_median,
  (SELECT quantile_cont(v, 0.5) FROM b WHERE b.input_name = n.input_name) AS request_median, ks
FROM names n LEFT JOIN ks USING (input_name)
""".format(
    current=CURRENT_MONTHS_SQL, names=", ".join(f"'{c}'" for c in tables.REQUEST_INPUTS), inputs=", ".join(tables.REQUEST_INPUTS),
    pivoted=", ".join(f"max({m}) FILTER (WHERE month = {k}) AS {m}_m{k}" for m in tables.REQUEST_MEASURES for k in (6, 7, 8)),
    doubles=", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in tables.REQUEST_INPUTS))

SCORE_DRIFT_BY_VERSION_SQL = """
WITH versions AS (
  SELECT model_name, model_version, lag(model_version) OVER (PARTITION BY model_name ORDER BY min(scored_at), model_version) AS previous_version
  FROM version_scores GROUP BY model_name, model_version
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, model_name, model_version ORDER BY scored_at DESC, score_id DESC) AS rn FROM version_scores
), s AS (SELECT customer_id, model_name, model_version, churn_probability AS p FROM latest
         WHERE rn = 1 AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)),
pairs AS (SELECT * FROM versions WHERE previous_version IS NOT NULL),
sides AS (
  SELECT v.model_name, v.model_version, p, 1 AS a, 0 AS b FROM pairs v JOIN s USING (model_name, model_version)
  UNION ALL SELECT v.model_name, v.model_version, p, 0, 1 FROM pairs v JOIN s ON s.model_name = v.model_name AND s.model_version = v.previous_version),
n AS (SELECT model_name, model_version, sum(a) AS na, sum(b) AS nb FROM sides GROUP BY ALL),
cum AS (SELECT model_name, model_version, sum(sum(a)) OVER w AS ca, sum(sum(b)) OVER w AS cb FROM sides GROUP BY model_name, model_version, p
        WINDOW w AS (PARTITION BY model_name, model_version ORDER BY p)),
ks AS (SELECT model_name, model_version, CASE WHEN any_value(na) > 0 AND any_value(nb) > 0 THEN max(abs(ca / na - cb / nb)) END AS ks
       FROM cum JOIN n USING (model_name, model_version) GROUP BY ALL),
levels AS (SELECT model_name, model_version, level, greatest(coalesce(sum(a), 0) / any_value(na), 0.0001) AS a, greatest(coalesce(sum(b), 0) / any_value(nb), 0.0001) AS b
  FROM n CROSS JOIN (SELECT unnest([0, 1, 2, 3, 4]) AS level)
  LEFT JOIN (SELECT model_name, model_version, a, b, CASE WHEN p >= 0.8 THEN 4 WHEN p >= 0.6 THEN 3 WHEN p >= 0.4 THEN 2 WHEN p >= 0.2 THEN 1 ELSE 0 END AS level FROM sides)
  USING (model_name, model_version, level) WHERE na > 0 AND nb > 0 GROUP BY ALL),
psi AS (SELECT model_name, model_version, sum((a - b) * ln(a / b)) AS psi FROM levels GROUP BY ALL),
shared AS (SELECT v.model_name, v.model_version, count(*) AS shared_customers, avg(x.p - y.p) AS mean_change
  FROM pairs v JOIN s x USING (model_name, model_version)
  JOIN s y ON y.model_name = v.model_name AND y.model_version = v.previous_version AND y.customer_id = x.customer_id GROUP BY ALL)
SELECT model_name, model_version, previous_version, CAST(coalesce(na, 0) AS BIGINT) AS customers, CAST(coalesce(nb, 0) AS BIGINT) AS previous_customers,
  psi, ks, coalesce(shared_customers, 0) AS shared_customers, mean_change
FROM pairs LEFT JOIN n USING (model_name, model_version) LEFT JOIN ks USING (model_name, model_version)
LEFT JOIN psi USING (model_name, model_version) LEFT JOIN shared USING (model_name, model_version)
"""

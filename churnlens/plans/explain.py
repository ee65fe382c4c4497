"""Additive explanations of the best model's scores, whichever kind it is."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import shapley
from churnlens.plans import training
from churnlens.sources import store


def explained(spark: SparkSession, model_path: str, training_set: DataFrame, customers: DataFrame) -> DataFrame:
    """churn_probability, raw_score, base_value and contributions beside the columns of `customers`.

    model_path: a saved pipeline ending in one of the three classifiers; training_set: the
    rows the classifier was fitted on. The contributions are exact Shapley values of the
    classifier's inputs, largest first; with base_value they add up to raw_score: the
    log-odds of churn, or the probability itself for a random forest."""
    model = training.PipelineModel.load(model_path)
    classifier, names = model.stages[-1], model.stages[-2].getInputCols()
    kind = type(classifier).__name__
    probability, raw = vector_to_array("probability")[1], vector_to_array("rawPrediction")[1]
    # A boosted ensemble's margin is half the log-odds.
    raw = {shapley.FOREST: probability, shapley.BOOSTED: 2 * raw}.get(kind, raw)
    scored = model.transform(customers).select(*customers.columns, probability.alias("churn_probability"), raw.alias("raw_score"),
                                               vector_to_array("features").alias("features"))
    if kind in (shapley.FOREST, shapley.BOOSTED):
        stages = os.path.join(model_path, "stages")
        folder = store.children(spark, stages, f"{len(model.stages) - 1}_")[0]
        trees = shapley.read_trees(spark, os.path.join(stages, folder), kind)
        base = sum(tree.expected() for tree in trees)
        out = shapley.with_contributions(scored, trees, len(names))
    else:
        means = training_set.select(Summarizer.mean(F.col("features"), F.col("weight"))).first()[0].toArray()
        weights = classifier.coefficients.toArray()
        base = float(classifier.intercept + weights @ means)
        out = scored.withColumn("contributions", F.array(*(
            (F.col("features")[i] - float(m)) * float(w) for i, (m, w) in enumerate(zip(means, weights, strict=True)))))
    named = F.transform("contributions", lambda c, i: F.struct(
        (-F.abs(c)).alias("order"), F.array(*map(F.lit, names))[i].alias("feature"), c.alias("contribution")))
    largest_first = F.transform(F.array_sort(named), lambda c: F.struct(c["feature"].alias("feature"), c["contribution"].alias("contribution")))
    return out.select(*customers.columns, "churn_probability", "raw_score", F.lit(base).alias("base_value"), largest_first.alias("contributions"))


def explain_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current customer's score by the best model, as a sum of one contribution for each input."""
    root = training.root_in_use(spark, tables_dir)
    out = explained(spark, store.latest(spark, f"{root}/models/best"), store.read_table(spark, f"{root}/training_set"),
                    training.customer_inputs(spark, tables_dir))
    return out.select("customer_id", F.lit(training.best_model_name(spark, root)).alias("model_name"),
                      "churn_probability", "raw_score", "base_value", "contributions")

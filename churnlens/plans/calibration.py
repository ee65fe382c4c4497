"""Churn probabilities corrected to match observed churn, and how fairly models treat segments."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import metrics
from churnlens.plans.evaluation import MODEL, evaluation_rows_table
from churnlens.plans.feed import current_wide_table
from churnlens.plans.segmentation import high_value_flag_long
from churnlens.sources import store, tables


def fit_calibration(rows: DataFrame) -> DataFrame:
    """The non-decreasing function of p closest to y (least squares) for each model version,
    as steps: model_name, model_version, since (from this p on) and calibrated."""
    spark = rows.sparkSession
    # Rows of equal probability count together, with their number as weight.
    pooled = store.materialize(spark, rows.groupBy(*MODEL, F.col("p").alias("features")).agg(
        F.avg("y").alias("label"), F.count("*").cast("double").alias("weight")), "calibration")
    steps = []
    for version in pooled.select(*MODEL).distinct().collect():
        own = pooled.where((F.col("model_name") == version.model_name) & (F.col("model_version") == version.model_version))
        fitted = IsotonicRegression(weightCol="weight").fit(own)
        steps += [(*version, float(since), float(value)) for since, value in zip(fitted.boundaries, fitted.predictions, strict=True)]
    return spark.createDataFrame(steps, "model_name string, model_version string, since double, calibrated double")


def calibrate(predictions: DataFrame, steps: DataFrame) -> DataFrame:
    """Add calibrated_probability: the value of the last step that begins at or below
    churn_probability, or of the first one; null without a probability or steps."""
    # A few steps for each model version.
    packed = steps.groupBy(*MODEL).agg(F.array_sort(F.collect_list(F.struct("since", "calibrated"))).alias("steps"))
    p = F.col("churn_probability")
    reached = F.filter("steps", lambda s: s["since"] <= p)
    value = F.when(F.size(reached) > 0, F.element_at(reached, -1)["calibrated"]).otherwise(F.element_at("steps", 1)["calibrated"])
    return predictions.join(F.broadcast(packed), MODEL, "left").withColumn("calibrated_probability", F.when(p.isNotNull() & ~F.isnan(p), value)).drop("steps")


def calibrate_predictions(spark: SparkSession, tables_dir: str, save_to: str | None = None) -> DataFrame:
    """Every logged prediction with its probability calibrated on the test customers of its
    model version. The steps are saved for later scoring and applied from there."""
    path = save_to or f"{store.run_dir(spark, 'calibration', tables_dir)}/steps"
    store.write_table(fit_calibration(evaluation_rows_table(spark, tables_dir, test_only=True)).coalesce(1), path)
    calibrated = calibrate(tables.churn_predictions(spark, tables_dir), store.read_table(spark, path))
    return calibrated.select("prediction_id", "customer_id", *MODEL, "calibrated_probability")


def model_fairness_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each model version for high-value and other customers, with and without
    mobile data, for each combination and for all together."""
    value = high_value_flag_long(spark, tables_dir).where("high_value = 1").select("customer_id", F.lit("high").alias("value_segment"))
    used = F.greatest(*(F.coalesce(f"data_usage_m{m}", F.lit(0.0)) for m in (6, 7, 8))) > 0
    data = current_wide_table(spark, tables_dir).where(used).select("customer_id", F.lit("data").alias("data_segment"))
    rows = evaluation_rows_table(spark, tables_dir, test_only=True).join(value, "customer_id", "left").join(data, "customer_id", "left")
    # Each customer counts in four rows: the combination, either segment alone and the whole.
    both = lambda column, other: F.explode(F.array(F.coalesce(column, F.lit(other)), F.lit("all"))).alias(column)
    rows = rows.select(*MODEL, "p", "y", both("value_segment", "other"), "data_segment").select(
        *MODEL, "p", "y", "value_segment", both("data_segment", "no data"))
    groups = [*MODEL, "value_segment", "data_segment"]
    rows = store.materialize(spark, rows, "fairness")
    table = metrics.evaluation_table(rows, groups).join(rows.groupBy(*groups).agg(F.avg("p").alias("mean_probability")), groups)
    false_positives = F.when(F.col("fp") + F.col("tn") > 0, F.col("fp") / (F.col("fp") + F.col("tn"))).otherwise(0.0)
    return table.select(*groups, F.col("rows").alias("customers"), (F.col("tp") + F.col("fn")).alias("churners"), F.col("base_rate").alias("churn_rate"),
                        "mean_probability", "recall", false_positives.alias("false_positive_rate"), "roc_auc")

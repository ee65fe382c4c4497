"""Prediction-log evaluation jobs against their SQL statements."""


import pytest
from pyspark.sql import functions as F

from churnlens.operators import metrics
from churnlens.plans import evaluation as ev
from tests.oracle import assert_matches_sql, dataset as dataset_dir

CASES = [
    (ev.model_metric_table, ev.MODEL_METRIC_TABLE_SQL),
    (ev.evaluate_models, ev.EVALUATE_MODELS_SQL),
    (ev.roc_curve, ev.ROC_CURVE_SQL),
    (ev.pr_curve, ev.PR_CURVE_SQL),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    (ev.risk_bands, ev.RISK_BANDS_SQL),
    (ev.retention_recommendations, ev.RETENTION_RECOMMENDATIONS_SQL),
    (ev.risk_level_distribution, ev.RISK_LEVEL_DISTRIBUTION_SQL),
    (ev.batch_summary, ev.BATCH_SUMMARY_SQL),
    (ev.retention_target_list, ev.RETENTION_TARGET_LIST_SQL),
    (ev.campaign_priority, ev.CAMPAIGN_PRIORITY_SQL),
    (ev.score_stability_index, ev.SCORE_STABILITY_INDEX_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, dataset, job, sql):
    tables_dir = dataset_dir(data_root, dataset)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_bands_at_edges(spark):
    from churnlens.functions import bands
    ps = [0.0, 0.19999, 0.2, 0.4, 0.5, 0.50001, 0.6, 0.7, 0.8, 0.9, 1.0, None]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = df.select("p", bands.prediction("p").alias("pred"), bands.risk_level("p").alias("risk"),
                    bands.confidence("p").alias("conf")).collect()
    expect = {
        0.2: ("No Churn", "Low", "High"), 0.4: ("No Churn", "Medium", "Low"),
        0.5: ("No Churn", "Medium", "Low"), 0.6: ("Churn", "High", "Low"),
        0.7: ("Churn", "High", "Low"), 0.8: ("Churn", "Very High", "High"),
        1.0: ("Churn", "Very High", "Very High"), 0.0: ("No Churn", "Very Low", "Very High"),
    }
    for r in got:
        if r.p in expect:
            assert (r.pred, r.risk, r.conf) == expect[r.p], r
        if r.p is None:
            assert (r.pred, r.risk, r.conf) == (None, None, None)


def test_evaluate_models_writes_json_report(spark, data_root, tmp_path):
    tables_dir = dataset_dir(data_root, "odd")
    out = str(tmp_path / "report")
    table = ev.evaluate_models(spark, tables_dir, report_to=out)
    doc = ev.read_report(spark, out)
    assert doc["models"] == table.count()
    best = table.filter("is_best").collect()[0]
    assert doc["best_model"]["model_name"] == best.model_name


@pytest.fixture
def small_partitions(spark):
    """Keeps Spark from joining small partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_crowded_scores_spread_over_ranges(spark, small_partitions):
    # Made-up scores of which nearly all lie close to 0, and customers of whom half cost nothing.
    scores = spark.range(20_000).select(F.lit("m").alias("g"), F.when(F.col("id") % 100 == 0, F.rand(1)).otherwise(F.rand(2) / 1e6).alias("t"))
    sizes = [r["count"] for r in metrics.in_ranges(scores, F.col("g"), F.desc("t")).groupBy("range").count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 3 * sum(sizes) / len(sizes)
    losses = spark.range(5000).select(F.col("id").cast("string").alias("customer_id"), F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(0).cast("double").alias("expected_loss"))
    sizes = [r["count"] for r in metrics.in_ranges(losses, F.desc("expected_loss"), F.asc("customer_id")).groupBy("range").count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 3 * sum(sizes) / len(sizes)
    rows = ev.by_expected_loss(losses).orderBy("priority").collect()
    assert [(r.priority, r.customer_id) for r in rows] == list(enumerate(sorted((r.customer_id for r in rows), key=lambda i: (-int(i) if int(i) % 2 == 0 else 0, i)), 1))
    assert rows[-1].cumulative_share == 1 and rows[-1].cumulative_loss == sum(range(0, 5000, 2))
    assert {r.cumulative_share for r in ev.by_expected_loss(losses.where("expected_loss = 0")).collect()} == {None}
    assert ev.by_expected_loss(losses.limit(0)).count() == 0

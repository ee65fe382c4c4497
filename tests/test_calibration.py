"""Calibration, segment fairness and unusual usage against plain computations."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.plans import calibration, evaluation, feed, segmentation, unusual
from churnlens.sources import store, tables


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def pooled_steps(rows):
    """Pool adjacent violators over (p, y)."""
    blocks = []
    for p in sorted({p for p, _ in rows}):
        ys = [y for q, y in rows if q == p]
        blocks.append([p, sum(ys), len(ys)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1][1] += last[1]
            blocks[-1][2] += last[2]
    return [(p, s / n) for p, s, n in blocks]


def test_calibration_is_the_closest_rising_function(spark, tables_dir, tmp_path):
    found = calibration.calibrate_predictions(spark, tables_dir, str(tmp_path / "steps")).toPandas().set_index("prediction_id")
    log = tables.churn_predictions(spark, tables_dir).toPandas()
    fitted = evaluation.evaluation_rows_table(spark, tables_dir, test_only=True).toPandas()
    assert len(found) == len(log)
    for (name, version), own in fitted.groupby(evaluation.MODEL):
        steps = pooled_steps(list(zip(own.p, own.y)))
        since, values = np.array([s for s, _ in steps]), np.array([v for _, v in steps])
        rows = log[(log.model_name == name) & (log.model_version == version)]
        known = rows[rows.churn_probability.notna()]
        expected = values[np.maximum(np.searchsorted(since, known.churn_probability, side="right") - 1, 0)]
        assert np.allclose(found.loc[known.prediction_id].calibrated_probability, expected)
        assert found.loc[rows[rows.churn_probability.isna()].prediction_id].calibrated_probability.isna().all()


def test_fairness_of_segments(spark, tables_dir):
    rows = calibration.model_fairness_by_segment(spark, tables_dir).toPandas()
    ev = evaluation.evaluation_rows_table(spark, tables_dir, test_only=True).toPandas()
    high = {r.customer_id for r in segmentation.high_value_flag_long(spark, tables_dir).where("high_value = 1").collect()}
    data = {r.customer_id for r in feed.current_wide_table(spark, tables_dir).where("data_usage_m6 > 0 OR data_usage_m7 > 0 OR data_usage_m8 > 0").collect()}
    ev["value_segment"] = ["high" if c in high else "other" for c in ev.customer_id]
    ev["data_segment"] = ["data" if c in data else "no data" for c in ev.customer_id]
    seen = 0
    for r in rows.itertuples():
        own = ev[(ev.model_name == r.model_name) & (ev.model_version == r.model_version)]
        own = own[own.value_segment.isin([r.value_segment]) | (r.value_segment == "all")]
        own = own[own.data_segment.isin([r.data_segment]) | (r.data_segment == "all")]
        churned, others = own[own.y == 1].p.to_numpy(), own[own.y == 0].p.to_numpy()
        assert (r.customers, r.churners) == (len(own), len(churned)) and r.customers > 0
        share = lambda p: (p > 0.5).mean() if len(p) else 0
        assert [r.churn_rate, r.mean_probability, r.recall, r.false_positive_rate] == pytest.approx([own.y.mean(), own.p.mean(), share(churned), share(others)])
        if len(churned) and len(others):
            wins = (churned[:, None] > others).mean() + (churned[:, None] == others).mean() / 2
            assert r.roc_auc == pytest.approx(wins)
        else:
            assert np.isnan(r.roc_auc)
        seen += 1
    assert seen == ev.groupby(evaluation.MODEL).apply(lambda m: 1 + m.value_segment.nunique() + m.data_segment.nunique() + m.groupby(["value_segment", "data_segment"]).ngroups).sum()


def test_unusual_usage_is_the_distance_from_the_mean(spark, tables_dir):
    rows = unusual.unusual_usage(spark, tables_dir).toPandas().set_index("customer_id")
    inputs = list(tables.REQUEST_INPUTS)
    wide = feed.current_wide_table(spark, tables_dir).toPandas().set_index("customer_id")[inputs].astype(float)
    logs = np.log1p(wide.clip(lower=0))
    logs = logs.fillna(logs.median())
    off = logs - logs.mean()
    expected = np.sqrt(np.einsum("ij,jk,ik->i", off, np.linalg.inv(logs.cov()), off))
    assert np.allclose(rows.loc[wide.index].distance, expected, rtol=1e-6)
    assert (rows.distance ** 2).sum() == pytest.approx((len(rows) - 1) * len(inputs))
    z = (off / logs.std()).abs()
    assert (z.to_numpy()[np.arange(len(z)), [inputs.index(t) for t in rows.loc[wide.index].top_input]] >= z.max(axis=1) - 1e-9).all()


def test_unusual_usage_of_degenerate_tables(spark):
    # Made-up rows: b follows a, c is constant, d has no values.
    rows = spark.range(20).select("id", F.col("id").cast("double").alias("a"), F.col("id").cast("double").alias("b"), F.lit(1.0).alias("c"), F.lit(None).cast("double").alias("d"))
    found = unusual.distances(rows, "id", ["a", "b", "c", "d"]).collect()
    assert len(found) == 20 and {r.distance for r in found} == {None} and {r.top_input for r in found} == {"a"}
    assert {r.top_input for r in unusual.distances(rows, "id", ["c", "d"]).collect()} == {None}
    assert unusual.distances(rows, "id", ["a", "c"]).where("distance IS NULL").count() == 0

"""Training-chain laws: split, folds, weights, oversampling, models."""

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from churnlens.operators import preprocess, sampling
from churnlens.plans import training as tr
from churnlens.sources import store


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_split_sizes_and_repeatability(spark, tables_dir):
    split = tr.split_train_test(spark, tables_dir).collect()
    ids = [r.customer_id for r in split]
    assert len(ids) == len(set(ids))
    for c in (0, 1):
        rows = [r for r in split if r.churned == c]
        n_test = sum(1 for r in rows if r.split == "test")
        assert n_test == math.floor(0.2 * len(rows) + 0.5)
    df = spark.createDataFrame([(f"K{i}", i % 3 == 0 and 1 or 0) for i in range(200)],
                               "customer_id string, churned int")
    a = {r.customer_id: r.split for r in sampling.stratified_split(df, "customer_id", "churned", 0.2, 42).collect()}
    b = {r.customer_id: r.split for r in sampling.stratified_split(df, "customer_id", "churned", 0.2, 42).collect()}
    c = {r.customer_id: r.split for r in sampling.stratified_split(df, "customer_id", "churned", 0.2, 7).collect()}
    assert a == b and a != c


def test_folds_balanced(spark, tables_dir):
    folds = tr.stratified_folds(spark, tables_dir).collect()
    for c in (0, 1):
        sizes = [sum(1 for r in folds if r.churned == c and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_class_weights(spark, tables_dir):
    w = {r.churned: r for r in tr.class_weights(spark, tables_dir).collect()}
    split = tr.split_train_test(spark, tables_dir).filter("split = 'train'")
    n0 = split.filter("churned = 0").count()
    n1 = split.filter("churned = 1").count()
    m1 = max(n1, n0 // 2)
    assert w[0].rows == n0 and w[1].rows == m1
    assert math.isclose(w[0].weight, (n0 + m1) / (2 * n0))
    assert math.isclose(w[1].weight, (n0 + m1) / (2 * m1))


def test_smote_laws(spark, tables_dir):
    syn = tr.smote_oversample(spark, tables_dir).collect()
    frame = tr.model_frame(spark, tables_dir).filter("split = 'train'")
    n0 = frame.filter("churned = 0").count()
    n1 = frame.filter("churned = 1").count()
    assert len(syn) == n0 // 2 - n1
    from churnlens.operators import preprocess
    imp = preprocess.MedianImputer(tr.INPUTS).fit(frame)
    minority = {r.customer_id: np.array([r[c] for c in tr.INPUTS]) for r in
                imp.transform(frame.filter("churned = 1")).collect()}
    ids = sorted(minority)
    lo = np.min(np.stack(list(minority.values())), axis=0)
    hi = np.max(np.stack(list(minority.values())), axis=0)
    for r in syn[:200]:
        assert r.base_id != r.neighbor_id and r.base_id in minority and r.neighbor_id in minority
        assert 0 <= r.gap < 1
        base = minority[r.base_id]
        d = sorted((float(np.sqrt(((minority[o] - base) ** 2).sum())), o) for o in ids if o != r.base_id)
        assert r.neighbor_id in [o for _, o in d[:5]]
        f = np.array(r.features)
        assert np.allclose(f, base + r.gap * (minority[r.neighbor_id] - base))
        assert np.all(f >= lo - 1e-9) and np.all(f <= hi + 1e-9)
    again = tr.smote_oversample(spark, tables_dir).orderBy("synthetic_id").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in sorted(syn, key=lambda r: r.synthetic_id)]


def test_nearest_neighbours_across_cells(spark):
    # Made-up points on a line, cut into several cells to exercise the index.
    rows = [(f"P{i:03d}", [float(i), 0.0]) for i in range(40)]
    df = spark.createDataFrame(rows, "customer_id string, features array<double>")
    nn = {r.customer_id: r.neighbours for r in
          sampling.nearest_neighbours(df, "customer_id", k=3, pivots=6).collect()}
    assert nn["P000"] == ["P001", "P002", "P003"]
    assert nn["P010"] == ["P009", "P011", "P008"]
    assert len(nn) == 40


def test_train_models_laws_and_reload(spark, tables_dir):
    table = tr.train_churn_models(spark, tables_dir).collect()
    assert len(table) == 6
    for r in table:
        assert r.tn + r.fp + r.fn + r.tp == r.rows
        assert 0 <= r.roc_auc <= 1
        if r.split == "test":
            assert r.roc_auc > 0.6
    best = {r.model_name for r in table if r.is_best}
    assert len(best) == 1
    root = tr.run_root(spark, tables_dir)
    frame = tr.model_frame(spark, tables_dir).limit(50)
    from churnlens.sources import store, tables
    saved = store.latest(spark, f"{root}/models/random_forest")
    model = PipelineModel.load(saved)
    a = tr.churn_probability(model, frame).select("customer_id", "churn_probability").collect()
    b = tr.churn_probability(PipelineModel.load(saved), frame) \
        .select("customer_id", "churn_probability").collect()
    assert sorted(a) == sorted(b)


def test_logistic_regression_without_scaling(spark, tables_dir):
    table = tr.train_logistic_regression(spark, tables_dir).collect()
    assert {r.split for r in table} == {"train", "test"}
    assert all(r.tn + r.fp + r.fn + r.tp == r.rows for r in table)
    assert all(r.roc_auc > 0.6 for r in table if r.split == "test")
    from churnlens.sources import store, tables
    model = store.load_model(spark, f"{tr.run_root(spark, tables_dir)}/unscaled/models/logistic_regression")
    total = sum(c for _, c in tr.contributions(model)) + model.stages[-1].intercept
    scored = model.transform(tr.customer_inputs(spark, tables_dir))
    for r in scored.select(total.alias("total"), tr.vector_to_array("rawPrediction")[1].alias("log_odds")).collect():
        assert math.isclose(r.total, r.log_odds, rel_tol=1e-9, abs_tol=1e-9)


def test_feature_importance_laws(spark, tables_dir):
    imp = tr.feature_importance(spark, tables_dir).collect()
    for name in ("random_forest", "gradient_boosting"):
        vals = [r.importance for r in imp if r.model_name == name]
        assert all(v >= 0 for v in vals) and math.isclose(sum(vals), 1.0, rel_tol=1e-6)
    for name in tr.MODEL_NAMES:
        rows = sorted((r for r in imp if r.model_name == name), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.feature for r in rows}) == len(rows)


def test_explanations_laws(spark, tables_dir):
    ex = {r.customer_id: r for r in tr.explain_predictions(spark, tables_dir).limit(300).collect()}
    root = tr.run_root(spark, tables_dir)
    from churnlens.sources import store, tables
    lr = store.load_model(spark, f"{root}/models/logistic_regression").stages[-1]
    k = len(lr.coefficients)
    for cid, r in ex.items():
        a = [abs(f.contribution) for f in r.top_factors]
        assert a == sorted(a, reverse=True) and len(r.top_factors) == min(5, k)
        assert len({f.feature for f in r.top_factors}) == len(r.top_factors)
        assert all(f.impact == ("Positive" if f.contribution > 0 else "Negative") for f in r.top_factors)
    scored = {r.customer_id: r for r in tr.score_customers_batch(spark, tables_dir).collect()}
    for cid, r in list(ex.items())[:50]:
        assert math.isclose(r.churn_probability, scored[cid].churn_probability, rel_tol=1e-9)


def test_score_customers_bands(spark, tables_dir):
    from churnlens.functions import bands
    df = tr.score_customers_batch(spark, tables_dir)
    check = df.select("*", bands.risk_level("churn_probability").alias("rl"),
                      bands.confidence("churn_probability").alias("cf"),
                      bands.prediction("churn_probability").alias("pr"))
    assert check.filter("rl != risk_level OR cf != confidence OR pr != prediction").count() == 0
    assert df.count() == df.select("customer_id").distinct().count()
    assert df.filter("churn_probability < 0 OR churn_probability > 1").count() == 0


def test_score_request_file(spark, tables_dir):
    from churnlens.plans import requests as rp
    out = tr.score_request_file(spark, tables_dir).collect()
    status = {r.request_id: r for r in rp.validate_scoring_requests(spark, tables_dir).collect()}
    for r in out:
        v = status[r.request_id]
        assert v.source == "file"
        if v.status == "rejected":
            assert r.status == "rejected" and r.reject_reason == v.reject_reason
            assert r.churn_probability is None
        else:
            assert r.status == "scored" and 0 <= r.churn_probability <= 1
    assert len(out) == sum(1 for v in status.values() if v.source == "file")


def test_cross_validated_auc_laws(spark, tables_dir):
    cv = tr.cross_validated_auc(spark, tables_dir).collect()
    for name in tr.MODEL_NAMES:
        folds = sorted((r for r in cv if r.model_name == name and r.fold is not None), key=lambda r: r.fold)
        assert [r.fold for r in folds] == list(range(5))
        summary = [r for r in cv if r.model_name == name and r.fold is None][0]
        vals = np.array([r.roc_auc for r in folds])
        assert math.isclose(summary.cv_mean, vals.mean(), rel_tol=1e-9)
        assert math.isclose(summary.cv_std, vals.std(), rel_tol=1e-6, abs_tol=1e-12)


def test_preprocess_features_no_nulls_and_saved_state(spark, tables_dir):
    feats = tr.preprocess_features(spark, tables_dir)
    root = tr.run_root(spark, tables_dir)
    for cohort in ("usage", "subscribers"):
        rows = feats.where(F.col("cohort") == cohort)
        fitted = store.load_model(spark, f"{root}/{cohort}/preprocessor")
        cols = fitted.stages[-1].columns
        assert cols, "no feature kept"
        assert not any("_9" in c or "_m9" in c for c in cols)
        nulls = rows.select([F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in cols]).collect()[0]
        assert all(nulls[c] == 0 for c in cols)
        assert rows.count() == store.read_table(spark, f"{root}/{cohort}/target").count() > 0


def test_end_to_end_resumes_without_refitting(spark, tables_dir):
    first = sorted(map(tuple, tr.training_run_end_to_end(spark, tables_dir).collect()))
    root = tr.run_root(spark, tables_dir)
    written = lambda: {m: store.children(spark, f"{root}/models/{m}", "attempt=") for m in (*tr.MODEL_NAMES, "best")}
    models = written()
    second = sorted(map(tuple, tr.training_run_end_to_end(spark, tables_dir).collect()))
    assert first == second and models == written()
    report = tr.read_json(spark, f"{root}/evaluation_report")
    assert report["best_model"] in tr.MODEL_NAMES


def test_score_upload_csv(spark, tables_dir, tmp_path):
    # Made-up upload: one complete row, one with a missing required input and
    # one with a negative input; the optional data usage columns are absent.
    cols = ["customer_id"] + [c for c in tr.INPUTS if not c.startswith("data_usage")]
    good = ["C000000000001"] + ["10"] * (len(cols) - 1)
    missing = ["C000000000002"] + [""] + ["10"] * (len(cols) - 2)
    negative = ["C000000000003"] + ["-5"] + ["10"] * (len(cols) - 2)
    path = tmp_path / "upload.csv"
    path.write_text("\n".join(",".join(r) for r in [cols, good, missing, negative]) + "\n")
    out = {r.customer_id: r for r in tr.score_upload_csv(spark, str(path), tables_dir,
                                                         target=str(tmp_path / "out")).collect()}
    assert out["C000000000001"].status == "scored" and 0 <= out["C000000000001"].churn_probability <= 1
    assert (out["C000000000002"].status, out["C000000000002"].reject_reason) == ("rejected", "missing_value")
    assert (out["C000000000003"].status, out["C000000000003"].reject_reason) == ("rejected", "negative_value")
    bad = tmp_path / "bad.csv"
    bad.write_text("id,x\n1,2\n")
    with pytest.raises(ValueError):
        tr.score_upload_csv(spark, str(bad), tables_dir)


def test_forest_remembers_the_nodes_of_its_rows():
    forest = tr.estimators(10.0)["random_forest"]
    assert forest.getCacheNodeIds() and (forest.getNumTrees(), forest.getMaxDepth(), forest.getMinInstancesPerNode()) == (100, 10, 2)

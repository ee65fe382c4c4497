"""Training chain: cohort -> stratified split -> fitted preprocessing
(median imputation, standardisation, principal components) -> minority
oversampling ->
class-weighted classifiers -> metrics -> best model.

Model input is the 18 request inputs (six measures for months 6, 7, 8) of
the current customer-month table pivoted per customer, so the saved models
score both customers and scoring requests.

Every fitted model is saved with its preprocessing as one `pyspark.ml`
PipelineModel: a SQLTransformer carrying the fitted medians and the
principal-component weights as SQL expressions, a VectorAssembler and the
classifier. Scoring loads that one unit, so training and scoring cannot
drift apart, and nothing is refitted on scoring data.

Stages write their outputs under one run folder keyed by the input table's
fingerprint and the parameters; a stage whose output is complete is read
back instead of recomputed, so a stopped run resumes where it stopped.
"""

from __future__ import annotations

import json
import logging
import math
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.operators import metrics, preprocess, sampling
from churnlens.plans.feed import current_wide_table
from churnlens.plans.segmentation import customer_segments_table
from churnlens.sources import store, tables

log = logging.getLogger(__name__)

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
OVERSAMPLE_RATIO = 0.5
NEIGHBOURS = 5
PCA_VARIANCE = 0.95
MODEL_NAMES = ("logistic_regression", "random_forest", "gradient_boosting")
INPUTS = list(tables.REQUEST_INPUTS)
KEY = "customer_id"
LABEL = "churned"
MODEL_PARALLELISM = 3
GBT_ROWS_PER_PARTITION = 100_000
FOLD_PARALLELISM = 5


# ------------------------------------------------------------------ stages

def run_root(spark: SparkSession, tables_dir: str, seed: int = SEED) -> str:
    fp = store.input_fingerprint(spark, [tables.table_path(tables_dir, "subscriber_months")])
    return store.run_dir(spark, "training", tables_dir, fp, seed)


def cohort_customers(seg: DataFrame) -> DataFrame:
    """customer_id, churned of high-value customers with a known label,
    from a per-customer segments table."""
    return (seg.filter((F.col("high_value") == 1) & F.col("churned").isNotNull())
            .select(KEY, F.col("churned").cast("int").alias(LABEL)))


def split_table(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    path = f"{run_root(spark, tables_dir, seed)}/split"
    return store.stage_table(spark, lambda: sampling.stratified_split(
        cohort_customers(customer_segments_table(spark, tables_dir)), KEY, LABEL, TEST_SHARE, seed), path)


def model_frame(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """customer_id, churned, split and the 18 inputs (double) per cohort customer."""
    def build():
        wide = current_wide_table(spark, tables_dir)
        inputs = wide.select(KEY, *[F.col(c).cast("double").alias(c) for c in INPUTS])
        return split_table(spark, tables_dir, seed).join(inputs, KEY, "left")
    return store.stage_table(spark, build, f"{run_root(spark, tables_dir, seed)}/model_frame")


# ---------------------------------------------------------- preprocessing

def _lit(x: float) -> str:
    return f"({float(x)!r}D)"


def preprocessing_sql(imputer: preprocess.MedianImputerModel, scaler: preprocess.StandardizerModel,
                      pca: preprocess.PCAModel) -> str:
    """SQL of the fitted preprocessing: impute with the training medians,
    standardise with the training means and deviations, centre and project
    onto the kept components."""
    imputed = {}
    for c in INPUTS:
        mean, sd = scaler.figures[c]
        raw = f"coalesce(CAST(`{c}` AS DOUBLE), {_lit(imputer.medians[c] or 0.0)})"
        imputed[c] = f"(({raw} - {_lit(mean)}) / {_lit(sd)})"
    pcs = []
    for k in range(pca.k):
        terms = " + ".join(f"({imputed[c]} - {_lit(m)}) * {_lit(w)}"
                           for c, m, w in zip(pca.columns, pca.means, pca.components[k]))
        pcs.append(f"{terms} AS pc{k + 1}")
    return "SELECT *, " + ", ".join(pcs) + " FROM __THIS__"


def component_names(pca: preprocess.PCAModel) -> list[str]:
    return [f"pc{k + 1}" for k in range(pca.k)]


def fit_preparation(train: DataFrame, standardise: bool = True):
    """Medians, standardisation figures and principal components, all fitted
    on the training rows. Standardising comes before the projection so that
    the components are not dominated by the measures with the largest units
    (megabytes and minutes) at the expense of calls and recharges, which
    carry most of the churn signal. Without it, inputs keep their units."""
    imputer = preprocess.MedianImputer(INPUTS).fit(train)
    imputed = imputer.transform(train)
    scaler = (preprocess.Standardizer(INPUTS).fit(imputed) if standardise
              else preprocess.StandardizerModel({c: (0.0, 1.0) for c in INPUTS}))
    pca = preprocess.PCA(INPUTS, PCA_VARIANCE).fit(scaler.transform(imputed))
    return imputer, scaler, pca


def oversample(train_imputed: DataFrame, seed: int = SEED):
    """(synthetic rows, minority label, class sizes after oversampling)."""
    n0, n1 = sampling.class_counts(train_imputed, LABEL)
    minority_label = 1 if n1 <= n0 else 0
    counts = sampling.oversampled_counts(n0, n1, OVERSAMPLE_RATIO)
    count = counts[minority_label] - (n1 if minority_label == 1 else n0)
    minority = (train_imputed.filter(F.col(LABEL) == minority_label)
                .select(KEY, F.array(*[F.col(c) for c in INPUTS]).alias("features")))
    return sampling.smote(minority, KEY, count, NEIGHBOURS, seed), minority_label, counts


def training_set(train_imputed: DataFrame, synthetic: DataFrame, minority_label: int,
                 counts: dict[int, int]) -> DataFrame:
    weights = sampling.balanced_weights(counts)
    real = train_imputed.select(*INPUTS, F.col(LABEL).cast("double").alias("label"))
    synth = synthetic.select(*[F.col("features")[i].alias(c) for i, c in enumerate(INPUTS)],
                             F.lit(float(minority_label)).alias("label"))
    rows = real.unionByName(synth)
    return rows.withColumn("weight", F.when(F.col("label") == 1, F.lit(weights[1]))
                           .otherwise(F.lit(weights[0])))


def estimators(total_weight: float) -> dict:
    """The three classifiers. Logistic regression C = 1 maps to Spark's
    regParam = 1 / (C * total weight), L2 only, no standardisation. The forest
    keeps each row's node in every tree, so that no level walks down again."""
    return {
        "logistic_regression": LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight", maxIter=1000,
            regParam=1.0 / total_weight, elasticNetParam=0.0, standardization=False),
        "random_forest": RandomForestClassifier(
            featuresCol="features", labelCol="label", weightCol="weight", numTrees=100,
            maxDepth=10, minInstancesPerNode=2, seed=SEED, cacheNodeIds=True,
            checkpointInterval=-1),
        "gradient_boosting": GBTClassifier(
            featuresCol="features", labelCol="label", maxIter=100, maxDepth=5, stepSize=0.1,
            seed=SEED),
    }


def fit_models(spark: SparkSession, train: DataFrame, seed: int = SEED, names=MODEL_NAMES,
               stage_dir: str | None = None, standardise: bool = True) -> dict[str, PipelineModel]:
    """Fit preprocessing on `train`, oversample, fit each classifier; return
    one scoring PipelineModel per classifier."""
    imputer, scaler, pca = fit_preparation(train, standardise)
    imputed = imputer.transform(train.select(KEY, LABEL, *INPUTS))
    synthetic, minority_label, counts = oversample(imputed, seed)
    rows = training_set(imputed, synthetic, minority_label, counts)
    prep = SQLTransformer(statement=preprocessing_sql(imputer, scaler, pca))
    assembler = VectorAssembler(inputCols=component_names(pca), outputCol="features")
    prepared = assembler.transform(prep.transform(rows)).select("features", "label", "weight")
    if stage_dir:
        prepared = store.stage_table(spark, lambda: prepared, f"{stage_dir}/training_set")
    else:
        prepared = prepared.persist()
    total = float(sum(counts.values()))
    # Boosting runs its rounds one after another, each as a few small jobs;
    # its input gets one partition per GBT_ROWS_PER_PARTITION rows so that a
    # small training set is not split into many tiny tasks per round, while
    # a large one keeps its parallelism. (Narrow coalesce, no shuffle.)
    gbt_parts = max(1, math.ceil(total / GBT_ROWS_PER_PARTITION))
    inputs = {name: (prepared.coalesce(gbt_parts) if name == "gradient_boosting" else prepared)
              for name in names}
    # The classifiers are independent Spark jobs on the same staged input;
    # submitting them from parallel driver threads lets the scheduler
    # interleave their (many, small) stages, as CrossValidator's
    # `parallelism` does.
    with ThreadPoolExecutor(max_workers=MODEL_PARALLELISM) as pool:
        futures = {name: pool.submit(estimators(total)[name].fit, inputs[name]) for name in names}
        models = {name: PipelineModel(stages=[prep, assembler, f.result()])
                  for name, f in futures.items()}
    if not stage_dir:
        prepared.unpersist()
    return models


def churn_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


# ---------------------------------------------------------------- training

def _model_path(root: str, name: str) -> str:
    return f"{root}/models/{name}"


def _saved(spark, path) -> bool:
    return store.is_done(spark, path)


def quality(model: PipelineModel, frame: DataFrame, name: str) -> DataFrame:
    """Metrics of a model on each split. They read the scores several times, so
    these are written first."""
    scored = store.materialize(frame.sparkSession, churn_probability(model, frame).select(
        "split", F.col("churn_probability").alias("p"), F.col(LABEL).alias("y")), "model-scores")
    return metrics.evaluation_table(scored, ["split"]).withColumn("model_name", F.lit(name))


def train_all(spark: SparkSession, tables_dir: str, seed: int = SEED) -> str:
    """Fit, save and evaluate all models unless a finished run exists.
    Returns the run folder."""
    root = run_root(spark, tables_dir, seed)
    if store.is_done(spark, f"{root}/metrics"):
        return root
    frame = model_frame(spark, tables_dir, seed)
    train = frame.filter(F.col("split") == "train")
    missing = [n for n in MODEL_NAMES if not _saved(spark, _model_path(root, n))]
    if missing:
        fitted = fit_models(spark, train, seed, missing, stage_dir=root)
        for name, model in fitted.items():
            store.save_model(model, _model_path(root, name))
    rows = []
    for name in MODEL_NAMES:
        model = store.load_model(spark, _model_path(root, name))
        rows.append(quality(model, frame, name))
    table = rows[0]
    for r in rows[1:]:
        table = table.unionByName(r)
    table = table.select("model_name", "split", "rows", "tn", "fp", "fn", "tp", "roc_auc",
                         "accuracy", "precision", "recall", "f1", "average_precision")
    store.write_table(table.coalesce(1), f"{root}/metrics_table")
    table = store.read_table(spark, f"{root}/metrics_table")
    test = {r.model_name: r.roc_auc for r in table.filter("split = 'test'").collect()}
    best = max(MODEL_NAMES, key=lambda n: (test.get(n) if test.get(n) is not None else -1.0,
                                           -MODEL_NAMES.index(n)))
    store.save_model(store.load_model(spark, _model_path(root, best)), f"{root}/models/best")
    info = spark.createDataFrame([(best, json.dumps({"best_model": best, "seed": seed,
                                                     "models": list(MODEL_NAMES)}))],
                                 "best_model string, info string")
    store.write_json_document(spark, info, f"{root}/model_info")
    store.write_json_document(spark, table.agg(F.collect_list(F.struct(*table.columns))
                                               .alias("metrics")), f"{root}/metrics")
    return root


def best_model_name(spark: SparkSession, root: str) -> str:
    return store.read_json_document(spark, f"{root}/model_info").collect()[0].best_model


def train_churn_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the three classifiers, measure them on train and test, mark and
    save the best by test ROC AUC."""
    root = train_all(spark, tables_dir)
    best = best_model_name(spark, root)
    return (store.read_table(spark, f"{root}/metrics_table")
            .select("model_name", "split", "rows", "tn", "fp", "fn", "tp", "roc_auc",
                    (F.col("model_name") == best).alias("is_best")))


def _one_model(spark, tables_dir, name):
    root = train_all(spark, tables_dir)
    return (store.read_table(spark, f"{root}/metrics_table").filter(F.col("model_name") == name)
            .select("model_name", "split", "rows", "tn", "fp", "fn", "tp", "roc_auc"))


def train_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test quality of a logistic regression on inputs in their own units.

    It is fitted and saved apart from the models of train_churn_models, whose
    inputs are standardised."""
    name, root = "logistic_regression", f"{run_root(spark, tables_dir)}/unscaled"
    frame = model_frame(spark, tables_dir)
    if not _saved(spark, _model_path(root, name)):
        fitted = fit_models(spark, frame.filter(F.col("split") == "train"), SEED, [name], stage_dir=root, standardise=False)
        store.save_model(fitted[name], _model_path(root, name))
    model = store.load_model(spark, _model_path(root, name))
    return (store.stage_table(spark, lambda: quality(model, frame, name), f"{root}/metrics_table")
            .select("model_name", "split", "rows", "tn", "fp", "fn", "tp", "roc_auc"))


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test quality of the random forest classifier."""
    return _one_model(spark, tables_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test quality of the gradient-boosted trees classifier."""
    return _one_model(spark, tables_dir, "gradient_boosting")


# --------------------------------------------------- split and sampling jobs

def split_train_test(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Stratified 80/20 split of the cohort; writes train/test feature and
    target tables keyed by customer_id."""
    root = run_root(spark, tables_dir, seed)
    frame = model_frame(spark, tables_dir, seed)
    for split in ("train", "test"):
        part = frame.filter(F.col("split") == split)
        store.stage_table(spark, lambda p=part: p.select(KEY, *INPUTS), f"{root}/{split}_features")
        store.stage_table(spark, lambda p=part: p.select(KEY, LABEL), f"{root}/{split}_target")
    return split_table(spark, tables_dir, seed).select(KEY, LABEL, "split")


def stratified_folds(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Five folds of the training rows, balanced per churn class."""
    train = split_table(spark, tables_dir, seed).filter(F.col("split") == "train").select(KEY, LABEL)
    return sampling.stratified_folds(train, KEY, LABEL, FOLDS, seed)


def class_weights(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Balanced class weights of the training split after oversampling."""
    train = split_table(spark, tables_dir, seed).filter(F.col("split") == "train")
    n0, n1 = sampling.class_counts(train, LABEL)
    counts = sampling.oversampled_counts(n0, n1, OVERSAMPLE_RATIO)
    w = sampling.balanced_weights(counts)
    return spark.createDataFrame([(c, counts[c], w[c]) for c in (0, 1)],
                                 "churned int, rows bigint, weight double")


def smote_oversample(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Synthetic churner rows between training churners and their nearest
    churner neighbours (inputs imputed with the training medians)."""
    frame = model_frame(spark, tables_dir, seed)
    train = frame.filter(F.col("split") == "train")
    imputer = preprocess.MedianImputer(INPUTS).fit(train)
    synthetic, _, _ = oversample(imputer.transform(train.select(KEY, LABEL, *INPUTS)), seed)
    return synthetic


# ------------------------------------------------------- cross-validation

def cross_validated_auc(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Five-fold ROC AUC per classifier, the whole preparation (imputation,
    projection, oversampling) refitted inside every fold."""
    root = run_root(spark, tables_dir, seed)
    path = f"{root}/cv_auc"
    if not store.is_done(spark, path):
        frame = model_frame(spark, tables_dir, seed).filter(F.col("split") == "train")
        folds = sampling.stratified_folds(frame.select(KEY, LABEL), KEY, LABEL, FOLDS, seed)
        data = frame.join(folds.select(KEY, "fold"), KEY)
        data = store.stage_table(spark, lambda: data, f"{root}/cv_frame")

        def run_fold(f):
            fit_on = data.filter(F.col("fold") != f)
            held = data.filter(F.col("fold") == f)
            models = fit_models(spark, fit_on, seed, MODEL_NAMES, stage_dir=f"{root}/cv_fold{f}")
            out = []
            for name, model in models.items():
                r = quality(model, held, name).collect()[0]
                out.append((name, f, r.rows, r.roc_auc))
            return out

        with ThreadPoolExecutor(max_workers=FOLD_PARALLELISM) as pool:
            results = [row for rows in pool.map(run_fold, range(FOLDS)) for row in rows]
        table = spark.createDataFrame(results, "model_name string, fold int, rows bigint, roc_auc double")
        store.write_table(table.coalesce(1), path)
    folds_t = store.read_table(spark, path)
    summary = folds_t.groupBy("model_name").agg(
        F.sum("rows").alias("rows"), F.avg("roc_auc").alias("cv_mean"),
        F.stddev_pop("roc_auc").alias("cv_std"))
    return (folds_t.select("model_name", "fold", "rows", "roc_auc",
                           F.lit(None).cast("double").alias("cv_mean"),
                           F.lit(None).cast("double").alias("cv_std"))
            .unionByName(summary.select("model_name", F.lit(None).cast("int").alias("fold"),
                                        F.col("rows").cast("long"),
                                        F.lit(None).cast("double").alias("roc_auc"),
                                        "cv_mean", "cv_std")))


# --------------------------------------------------------- importance

def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input importance of each saved model: impurity importance for the
    tree models, absolute coefficient for logistic regression."""
    root = train_all(spark, tables_dir)
    rows = []
    for name in MODEL_NAMES:
        pm = store.load_model(spark, _model_path(root, name))
        names = pm.stages[1].getInputCols()
        clf = pm.stages[-1]
        values = ([abs(v) for v in clf.coefficients.toArray()] if name == "logistic_regression"
                  else list(clf.featureImportances.toArray()))
        rows += [(name, n, float(v)) for n, v in zip(names, values)]
    table = spark.createDataFrame(rows, "model_name string, feature string, importance double")
    order = Window.partitionBy("model_name").orderBy(F.col("importance").desc(), F.col("feature"))
    return table.withColumn("rank", F.row_number().over(order))


# ------------------------------------------------------------- scoring

def in_use_path(spark: SparkSession, tables_dir: str) -> str:
    """Where retraining records which model scores the customers of `tables_dir`."""
    return store.run_dir(spark, "model_in_use", tables_dir)


def root_in_use(spark: SparkSession, tables_dir: str) -> str:
    """The run folder of the model in use: the one that retraining decided
    on, else that of the best model trained on the current feed."""
    _, version, _ = store.latest_version(spark, in_use_path(spark, tables_dir))
    return store.read_json_document(spark, version).first().root if version else train_all(spark, tables_dir)


def load_best(spark: SparkSession, tables_dir: str) -> PipelineModel:
    return store.load_model(spark, f"{root_in_use(spark, tables_dir)}/models/best")


def with_bands(scored: DataFrame) -> DataFrame:
    p = F.col("churn_probability")
    return scored.withColumns({"prediction": bands.prediction(p), "risk_level": bands.risk_level(p),
                               "confidence": bands.confidence(p)})


def customer_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = current_wide_table(spark, tables_dir)
    return wide.select(KEY, *[F.col(c).cast("double").alias(c) for c in INPUTS])


def score_customers_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Churn probability, prediction, risk level and confidence of every
    current customer from the saved best model; the scored table is written."""
    model = load_best(spark, tables_dir)
    scored = with_bands(churn_probability(model, customer_inputs(spark, tables_dir)))
    out = scored.select(KEY, "churn_probability", "prediction", "risk_level", "confidence")
    target = target or f"{run_root(spark, tables_dir)}/scored_customers"
    store.write_table(out, target)
    return store.read_table(spark, target)


def contributions(model: PipelineModel) -> list[tuple[str, Column]]:
    """Each input of a linear pipeline's classifier with its coefficient times its value."""
    names, weights = model.stages[1].getInputCols(), model.stages[-1].coefficients.toArray()
    return [(n, F.col(n) * F.lit(float(w))) for n, w in zip(names, weights, strict=True)]


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five linear-model contributions (coefficient x preprocessed
    value) per customer, with the best model's probability and risk level.

    All models share the fitted preprocessing, so the component columns the
    best model's pipeline adds are the logistic regression's inputs too;
    contributions are Column arithmetic on them, no join."""
    root = root_in_use(spark, tables_dir)
    lr = store.load_model(spark, _model_path(root, "logistic_regression"))
    best = store.load_model(spark, f"{root}/models/best")
    scored = churn_probability(best, customer_inputs(spark, tables_dir))
    items = F.array(*[F.struct(F.abs(c).alias("a"), F.lit(n).alias("feature"), c.alias("contribution"))
                      for n, c in contributions(lr)])
    ordered = F.array_sort(items, lambda x, y: F.when(x["a"] > y["a"], -1).when(x["a"] < y["a"], 1)
                           .when(x["feature"] < y["feature"], -1).when(x["feature"] > y["feature"], 1)
                           .otherwise(0))
    top = F.transform(F.slice(ordered, 1, 5), lambda e: F.struct(
        e["feature"].alias("feature"), e["contribution"].alias("contribution"),
        F.when(e["contribution"] > 0, "Positive").otherwise("Negative").alias("impact")))
    return scored.select(KEY, "churn_probability",
                         bands.risk_level("churn_probability").alias("risk_level"),
                         top.alias("top_factors"))


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Validated requests with status 'scored' or 'rejected', probability,
    prediction and risk level (NULL for rejected rows). All rows take one way
    through the model; what it gives for rejected ones is dropped."""
    from churnlens.operators import requests as rq
    v = rq.validate(requests)
    scored = churn_probability(model, rq.model_inputs(v)).select(*v.columns, "churn_probability")
    accepted, p = F.col("status") == "accepted", F.col("churn_probability")
    return (scored.withColumn("churn_probability", F.when(accepted, p))
            .withColumns({"status": F.when(accepted, "scored").otherwise("rejected"),
                          "prediction": bands.prediction(p), "risk_level": bands.risk_level(p)}))


def score_request_file(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Score uploaded request files: quarantine rejected rows with a reason,
    score the rest with the saved best model, write one summary per upload."""
    from churnlens.operators import requests as rq
    model = load_best(spark, tables_dir)
    reqs = rq.one_per_request(tables.scoring_requests(spark, tables_dir)
                              .filter(F.col("source") == "file"))
    out = score_requests(model, reqs).select(
        "request_id", "batch_id", "customer_id", "status", "reject_reason", "churn_probability",
        "prediction", "risk_level")
    target = target or f"{run_root(spark, tables_dir)}/request_files"
    store.write_table(out, f"{target}/results")
    results = store.read_table(spark, f"{target}/results")
    store.write_table(results.filter("status = 'rejected'"), f"{target}/quarantine")
    store.write_table(results.filter("status = 'scored'"), f"{target}/scored")
    store.write_table(results.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("status") == "scored", True)).alias("scored"),
        F.count(F.when(F.col("status") == "rejected", True)).alias("rejected"),
        F.avg("churn_probability").alias("avg_probability")), f"{target}/summary")
    return results


def score_upload_csv(spark: SparkSession, csv_path: str, tables_dir: str,
                     target: str | None = None) -> DataFrame:
    """Score one uploaded CSV of requests with the saved best model.

    The file must have a customer_id column; every row is validated (a
    missing required input, a negative one or text that is no number
    quarantines it with its reason), repeated request ids count once, and the
    rest is scored; rows without an id stay apart. The results are written to
    a fresh attempt under `target`."""
    from churnlens.operators import requests as rq
    from churnlens.sources.schema import read_uploaded_requests
    model = load_best(spark, tables_dir)
    reqs = read_uploaded_requests(spark, csv_path)
    named = F.col("request_id").isNotNull()
    reqs = rq.one_per_request(reqs.filter(named)).unionByName(reqs.filter(~named))
    out = score_requests(model, tables.nan_to_null(reqs)).select(
        "request_id", "customer_id", "status", "reject_reason", "churn_probability",
        "prediction", "risk_level")
    target = target or f"{run_root(spark, tables_dir)}/uploads/{os.path.basename(csv_path)}"
    store.write_table(out, target)
    return store.read_table(spark, target)


# ------------------------------------------------------------- end to end

def usage_pipeline() -> Pipeline:
    """Imputation of the 18 usage inputs, features, selection and robust scaling, not fitted yet."""
    from churnlens.operators import features as feats
    from churnlens.operators import ml_stages
    names = feats.CLEAN_FEATURES
    return Pipeline(stages=[ml_stages.MedianImputation(INPUTS), ml_stages.UsageFeatures(),
                            ml_stages.FeatureSelection(names), ml_stages.RobustScaling(names)])


def _preprocessed(spark: SparkSession, pipeline: Pipeline, cohort: DataFrame, root: str) -> DataFrame:
    """Fit a pipeline on the cohort's training rows, save it, and write the features,
    targets and ids of all rows; returns the features, made by the saved pipeline."""
    store.save_model(pipeline.fit(cohort.filter(F.col("split") == "train").drop(LABEL, "split")), f"{root}/preprocessor")
    fitted = store.load_model(spark, f"{root}/preprocessor")
    store.write_table(fitted.transform(cohort.drop(LABEL, "split")), f"{root}/features")
    store.write_table(cohort.select(KEY, LABEL), f"{root}/target")
    store.write_table(cohort.select(KEY), f"{root}/customer_ids")
    return store.read_table(spark, f"{root}/features")


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled cohorts -> imputed, engineered, selected and robustly scaled
    features, with separate target and id tables and the saved pipeline.

    The usage feed and the wide subscriber table are two cohorts with ids of
    their own, so each has its pipeline and tables. Every step is fitted on
    the training split only; the churn month (9) never enters the features.
    Returns both, told apart by `cohort`; a feature of one is null in the other."""
    from churnlens.operators import ml_stages
    from churnlens.plans import wide
    root = run_root(spark, tables_dir)
    usage = _preprocessed(spark, usage_pipeline(), model_frame(spark, tables_dir), f"{root}/usage")

    subscribers = wide.prepare_wide_cohort(spark, tables_dir)
    columns = [c for c in wide.model_feature_columns(subscribers) if c not in (KEY, "customer_value", "high_value", LABEL)]
    # Of the few ids with several rows, one row counts.
    rows = subscribers.dropDuplicates([KEY]).select(F.col(KEY).cast("string").alias(KEY), LABEL, *(F.col(c).cast("double").alias(c) for c in columns))
    split = store.stage_table(spark, lambda: sampling.stratified_split(rows, KEY, LABEL, TEST_SHARE, SEED),
                              f"{root}/subscribers/{store.input_fingerprint(spark, [tables.table_path(tables_dir, 'subscriber_wide')])}")
    pipeline = Pipeline(stages=[ml_stages.MedianImputation(columns), ml_stages.FeatureSelection(columns), ml_stages.RobustScaling(columns)])
    wide_features = _preprocessed(spark, pipeline, split, f"{root}/subscribers")
    return (usage.withColumn("cohort", F.lit("usage"))
            .unionByName(wide_features.withColumn("cohort", F.lit("subscribers")), allowMissingColumns=True))


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted scoring requests as scaled features, one row for each request and feature.

    The pipeline is fitted on all customers once for each state of the feed and saved;
    requests only ever go through the saved one. The table with one column for each
    feature is written too."""
    from churnlens.operators import requests as rq
    root = f"{run_root(spark, tables_dir)}/request_features"
    if not store.is_done(spark, f"{root}/pipeline"):
        store.save_model(usage_pipeline().fit(customer_inputs(spark, tables_dir)), f"{root}/pipeline")
    fitted = store.load_model(spark, f"{root}/pipeline")
    accepted = rq.validate(rq.one_per_request(tables.scoring_requests(spark, tables_dir))).filter("status = 'accepted'")
    store.write_table(fitted.transform(rq.model_inputs(accepted).select("request_id", *INPUTS)), f"{root}/table")
    written = store.read_table(spark, f"{root}/table")
    return written.unpivot("request_id", fitted.stages[-1].columns, "feature", "value")


def training_run_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed -> cohort -> split -> models -> evaluation report, each
    stage resumable. Returns the metrics of every model and split."""
    from churnlens.plans.feed import prepare_long_cohort
    root = run_root(spark, tables_dir)
    prepare_long_cohort(spark, tables_dir, target=f"{root}/cohort")
    split_train_test(spark, tables_dir)
    train_all(spark, tables_dir)
    table = store.read_table(spark, f"{root}/metrics_table")
    best = best_model_name(spark, root)
    report = table.filter("split = 'test'").agg(
        F.collect_list(F.struct(*table.columns)).alias("test_metrics"),
        F.lit(best).alias("best_model"))
    store.write_json_document(spark, report, f"{root}/evaluation_report")
    return table.withColumn("is_best", F.col("model_name") == best)


def read_json(spark: SparkSession, path: str) -> dict:
    """A JSON document written by this module, as a dict."""
    return store.read_json_document(spark, path).collect()[0].asDict(recursive=True)


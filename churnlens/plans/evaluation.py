"""Evaluation, banding and reporting jobs over the prediction log.

The log may hold a customer re-scored by the same model; the *evaluation
rows* keep, per (customer_id, model_name, model_version), the row with the
latest scored_at (ties: highest prediction_id), chosen with a partial
max(struct) aggregate, and then drop rows without a probability or an
observed outcome.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.operators import metrics, segment
from churnlens.plans.segmentation import high_value_flag_long
from churnlens.sources import store, tables

MODEL = ["model_name", "model_version"]
GROUP = ["model_name", "model_version", "split"]


def latest_scores(log: DataFrame) -> DataFrame:
    """Per (customer, model, version) the latest row (ties: highest id)."""
    packed = F.struct("scored_at", "prediction_id", *[c for c in log.columns
                                                     if c not in ("scored_at", "prediction_id")])
    latest = log.groupBy("customer_id", *MODEL).agg(F.max(packed).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in log.columns])


def evaluation_rows(log: DataFrame) -> DataFrame:
    return (latest_scores(log)
            .filter(F.col("churn_probability").isNotNull() & F.col("observed_churn").isNotNull())
            .select(*GROUP, "customer_id", F.col("churn_probability").alias("p"),
                    F.col("observed_churn").alias("y")))


def _log(spark, tables_dir):
    return tables.churn_predictions(spark, tables_dir)


def evaluation_rows_table(spark: SparkSession, tables_dir: str, test_only: bool = False) -> DataFrame:
    """evaluation_rows of the prediction log (optionally of its test rows),
    written once per version of the log and shared by the evaluation jobs,
    which read it several times (confusion, thresholds, totals)."""
    src = tables.table_path(tables_dir, "churn_predictions")
    path = store.run_dir(spark, "evaluation_rows", tables_dir, store.input_fingerprint(spark, [src]),
                         test_only)

    def build():
        log = _log(spark, tables_dir)
        return evaluation_rows(log.filter(F.col("split") == "test") if test_only else log)
    return store.stage_table(spark, build, path)


def _thresholds(spark: SparkSession, ev: DataFrame, groups) -> DataFrame:
    """The threshold table, written once: the curve jobs join it to itself
    (neighbours, last point, numbering), so every branch reads the written
    rows instead of recomputing them."""
    return store.materialize(spark, metrics.threshold_table(ev, groups), "thresholds")


METRIC_COLUMNS = ["rows", "base_rate", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall",
                  "f1", "roc_auc", "average_precision"]


def model_metric_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test quality of every logged model side by side."""
    ev = evaluation_rows_table(spark, tables_dir)
    return metrics.evaluation_table(ev, GROUP).select(*GROUP, *METRIC_COLUMNS)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model and split, without redundant collinear points."""
    ev = evaluation_rows_table(spark, tables_dir)
    return metrics.roc_points(_thresholds(spark, ev, GROUP), GROUP)


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points per model and split, ending at (1, 0)."""
    ev = evaluation_rows_table(spark, tables_dir)
    return metrics.pr_points(_thresholds(spark, ev, GROUP), GROUP)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support and averages per model and split."""
    ev = evaluation_rows_table(spark, tables_dir)
    return metrics.classification_report(metrics.confusion(ev, GROUP), GROUP)


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction label, risk level and confidence band of every logged probability."""
    log = _log(spark, tables_dir).filter(F.col("churn_probability").isNotNull())
    p = F.col("churn_probability")
    return log.select("prediction_id", "model_name", "churn_probability",
                      bands.prediction(p).alias("prediction"),
                      bands.risk_level(p).alias("risk_level"),
                      bands.confidence(p).alias("confidence"))


def retention_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier and the tier's four retention actions for every logged probability."""
    log = _log(spark, tables_dir).filter(F.col("churn_probability").isNotNull())
    p = F.col("churn_probability")
    return log.select("prediction_id", bands.recommendation_tier(p).alias("tier"),
                      bands.recommendations(p).alias("recommendations"))


def risk_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and actual churners per model and risk level."""
    ev = evaluation_rows_table(spark, tables_dir)
    return (ev.withColumn("risk_level", bands.risk_level("p"))
            .groupBy(*MODEL, "risk_level")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("y") == 1, True)).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: rows, predicted churners, churn rate, high risk, mean probability."""
    log = _log(spark, tables_dir).filter(F.col("churn_probability").isNotNull())
    p = F.col("churn_probability")
    return (log.groupBy(*MODEL).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(p > bands.CHURN_CUTOFF, True)).alias("predicted_churners"),
        F.count(F.when(p >= bands.HIGH_RISK_CUTOFF, True)).alias("high_risk"),
        F.avg(p).alias("avg_probability"))
        .select(*MODEL, "total_customers", "predicted_churners",
                (F.col("predicted_churners") / F.col("total_customers")).alias("churn_rate"),
                "high_risk", "avg_probability"))


def evaluate_on_test_rows(log: DataFrame, ev: DataFrame | None = None) -> DataFrame:
    """Metrics of every model on its test rows, with is_best on the highest
    ROC AUC (ties: alphabetically first model_name). The ranking window
    runs over the per-model table, one row per model. `ev` may pass the
    test evaluation rows already materialised."""
    if ev is None:
        ev = evaluation_rows(log.filter(F.col("split") == "test"))
    table = metrics.evaluation_table(ev, MODEL).select(*MODEL, *METRIC_COLUMNS)
    best = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_name").asc(),
                          F.col("model_version").asc())
    return table.withColumn("is_best", (F.row_number().over(best) == 1) & F.col("roc_auc").isNotNull())


def evaluate_models(spark: SparkSession, tables_dir: str, report_to: str | None = None) -> DataFrame:
    """Test metrics per model with the best by ROC AUC; also writes the
    comparison report as one nested JSON document."""
    table = evaluate_on_test_rows(None, evaluation_rows_table(spark, tables_dir, test_only=True))
    path = report_to or os.path.join(store.run_dir(spark, "evaluation", tables_dir), "report")
    doc = table.agg(
        F.count(F.lit(1)).alias("models"),
        F.collect_list(F.struct(*table.columns)).alias("results"),
        F.max_by(F.struct(*MODEL, "roc_auc"), F.when(F.col("is_best"), 1).otherwise(0))
        .alias("best_model"))
    store.write_json_document(spark, doc, path)
    return table


def retention_target_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers the best model rates High or Very High, with actions.

    The best model is one row, attached by a broadcast semi-join."""
    log = _log(spark, tables_dir)
    best = (evaluate_on_test_rows(None, evaluation_rows_table(spark, tables_dir, test_only=True))
            .filter("is_best").select(*MODEL))
    rows = latest_scores(log.join(F.broadcast(best), MODEL, "left_semi"))
    p = F.col("churn_probability")
    return (rows.filter(p.isNotNull() & (p >= bands.HIGH_RISK_CUTOFF))
            .select("customer_id", "model_name", "churn_probability",
                    F.when(p >= 0.8, "Very High").otherwise("High").alias("risk_level"),
                    bands.recommendations(p).alias("recommendations")))


def by_expected_loss(customers: DataFrame) -> DataFrame:
    """Add priority, cumulative_loss and cumulative_share to rows with a unique
    customer_id and an expected_loss, largest loss first, ties by customer_id.
    The order is global, yet no task sorts more than a range of it."""
    ranged = metrics.in_ranges(customers.withColumn("priority", F.lit(1).cast("long")), F.desc("expected_loss"), F.asc("customer_id"))
    order = F.struct(-F.col("expected_loss"), F.col("customer_id"))
    summed = metrics.prefix_sums(ranged, [], order, F.col("range"), ["priority", "expected_loss"])
    ranked = store.materialize(customers.sparkSession, summed.select(
        *customers.columns, F.col("cum_priority").alias("priority"), F.col("cum_expected_loss").alias("cumulative_loss")), "priorities")
    total = ranked.agg(F.max_by("cumulative_loss", "priority")).first()[0]
    return ranked.withColumn("cumulative_share", F.col("cumulative_loss") / F.lit(total) if total else F.lit(None).cast("double"))


def campaign_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-value customers by the revenue their churn would cost, with running totals.

    The expected loss is the best model's latest churn probability times the
    customer's value. Cutting the list at a cumulative loss or share gives
    the campaign for a budget."""
    best = (evaluate_on_test_rows(None, evaluation_rows_table(spark, tables_dir, test_only=True))
            .filter("is_best").select(*MODEL))
    scores = latest_scores(_log(spark, tables_dir).join(F.broadcast(best), MODEL, "left_semi")).filter(F.col("churn_probability").isNotNull())
    valued = high_value_flag_long(spark, tables_dir).filter("high_value = 1").select("customer_id", "customer_value")
    loss = F.col("churn_probability") * F.col("customer_value")
    return by_expected_loss(scores.join(valued, "customer_id").select(
        "customer_id", "model_name", "churn_probability", "customer_value", loss.alias("expected_loss"))).select(
        "customer_id", "model_name", "churn_probability", "customer_value", "expected_loss", "priority", "cumulative_loss", "cumulative_share")


# Probability bins of the stability index, and the share used for an empty bin.
PSI_BINS = 10
PSI_FLOOR = 1e-4


def score_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of each model's churn probabilities,
    test customers against training customers: sum over ten equal-width
    probability bins of (test share - train share) * ln(test share / train
    share), an empty bin counting as a share of 1e-4. Large values warn
    that the scored population has moved away from the one the model was
    fitted on. Uses the latest score per customer and model."""
    log = latest_scores(_log(spark, tables_dir)).filter(F.col("churn_probability").isNotNull())
    b = F.least(F.floor(F.col("churn_probability") * PSI_BINS), F.lit(PSI_BINS - 1)).cast("int")
    counts = (log.filter(F.col("split").isin("train", "test"))
              .groupBy(*MODEL, b.alias("bin"))
              .agg(F.count(F.when(F.col("split") == "train", True)).alias("n_train"),
                   F.count(F.when(F.col("split") == "test", True)).alias("n_test")))
    totals = counts.groupBy(*MODEL).agg(F.sum("n_train").alias("train_rows"),
                                        F.sum("n_test").alias("test_rows"))
    grid = totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(PSI_BINS - 1))).alias("bin"))
    full = grid.join(counts, [*MODEL, "bin"], "left").fillna(0, ["n_train", "n_test"])
    e = F.greatest(F.col("n_train") / F.col("train_rows"), F.lit(PSI_FLOOR))
    a = F.greatest(F.col("n_test") / F.col("test_rows"), F.lit(PSI_FLOOR))
    return (full.filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
            .groupBy(*MODEL, "train_rows", "test_rows")
            .agg(F.sum((a - e) * F.log(a / e)).alias("psi"),
                 F.max(F.abs(a - e)).alias("max_bin_shift")))


def read_report(spark: SparkSession, path: str) -> dict:
    """Load a JSON report written by evaluate_models, as a dict."""
    return store.read_json_document(spark, path).collect()[0].asDict(recursive=True)


# ------------------------------------------------------------ oracle SQL

EVAL_ROWS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, model_name, model_version
                               ORDER BY scored_at DESC, prediction_id DESC) AS rn
  FROM churn_predictions {where}
), ev AS (
  SELECT model_name, model_version, split, customer_id,
         CASE WHEN isnan(churn_probability) THEN NULL ELSE churn_probability END AS p,
         observed_churn AS y
  FROM latest WHERE rn = 1 AND churn_probability IS NOT NULL AND observed_churn IS NOT NULL
)"""


def _metrics_sql(groups: str, where: str = "") -> str:
    return EVAL_ROWS_SQL.format(where=where) + f""",
g AS (
  SELECT {groups}, count(*) AS rows, avg(y) AS base_rate,
    count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp,
    count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N
  FROM ev GROUP BY {groups}
), pairs AS (
  SELECT {', '.join('a.' + c.strip() for c in groups.split(','))},
    sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
  FROM ev a JOIN ev b ON {' AND '.join(f'a.{c.strip()} = b.{c.strip()}' for c in groups.split(','))}
   AND a.y = 1 AND b.y = 0
  GROUP BY {', '.join('a.' + c.strip() for c in groups.split(','))}
), th AS (
  SELECT {groups}, t,
    (SELECT count(*) FROM ev e WHERE {' AND '.join(f'e.{c.strip()} = d.{c.strip()}' for c in groups.split(','))} AND e.p >= d.t AND e.y = 1) AS tp_t,
    (SELECT count(*) FROM ev e WHERE {' AND '.join(f'e.{c.strip()} = d.{c.strip()}' for c in groups.split(','))} AND e.p >= d.t) AS pp_t,
    pos_at
  FROM (SELECT {groups}, p AS t, count(*) FILTER (WHERE y = 1) AS pos_at FROM ev GROUP BY {groups}, p) d
), ap AS (
  SELECT {groups}, sum(pos_at * tp_t / pp_t) AS ap_sum FROM th GROUP BY {groups}
)
SELECT {', '.join('g.' + c.strip() for c in groups.split(','))}, CAST(rows AS BIGINT) AS rows, base_rate,
  CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
  (tp + tn) / rows AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 OR tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN P > 0 AND N > 0 THEN coalesce(wins, 0) / (P * N) END AS roc_auc,
  CASE WHEN P > 0 THEN ap_sum / P END AS average_precision
FROM g LEFT JOIN pairs USING ({groups}) LEFT JOIN ap USING ({groups})
"""


MODEL_METRIC_TABLE_SQL = _metrics_sql("model_name, model_version, split")

EVALUATE_MODELS_SQL = "WITH m AS (" + _metrics_sql("model_name, model_version", "WHERE split = 'test'") + """)
SELECT *, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name, model_version) = 1
          AND roc_auc IS NOT NULL AS is_best FROM m
"""

ROC_CURVE_SQL = EVAL_ROWS_SQL.format(where="") + """,
g AS (SELECT model_name, model_version, split, count(*) FILTER (WHERE y = 1) AS P,
             count(*) FILTER (WHERE y = 0) AS N FROM ev GROUP BY ALL HAVING P > 0 AND N > 0),
d AS (SELECT DISTINCT model_name, model_version, split, p AS t FROM ev),
c AS (
  SELECT d.*, g.P, g.N,
    (SELECT count(*) FROM ev e WHERE e.model_name = d.model_name AND e.model_version = d.model_version
       AND e.split = d.split AND e.p >= d.t AND e.y = 1) AS tp,
    (SELECT count(*) FROM ev e WHERE e.model_name = d.model_name AND e.model_version = d.model_version
       AND e.split = d.split AND e.p >= d.t AND e.y = 0) AS fp
  FROM d JOIN g USING (model_name, model_version, split)
), n AS (
  SELECT *, lag(tp) OVER w AS tp_prev, lead(tp) OVER w AS tp_next,
            lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next
  FROM c WINDOW w AS (PARTITION BY model_name, model_version, split ORDER BY t DESC)
), k AS (
  SELECT * FROM n WHERE tp_prev IS NULL OR tp_next IS NULL
     OR NOT (2 * fp = fp_prev + fp_next AND 2 * tp = tp_prev + tp_next)
)
SELECT model_name, model_version, split, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM g
UNION ALL
SELECT model_name, model_version, split,
  CAST(row_number() OVER (PARTITION BY model_name, model_version, split ORDER BY t DESC) AS INTEGER),
  t, fp / N, tp / P FROM k
"""

PR_CURVE_SQL = EVAL_ROWS_SQL.format(where="") + """,
g AS (SELECT model_name, model_version, split, count(*) FILTER (WHERE y = 1) AS P, count(*) AS rows
      FROM ev GROUP BY ALL HAVING P > 0),
d AS (SELECT DISTINCT model_name, model_version, split, p AS t FROM ev),
c AS (
  SELECT d.*, g.P, g.rows,
    (SELECT count(*) FROM ev e WHERE e.model_name = d.model_name AND e.model_version = d.model_version
       AND e.split = d.split AND e.p >= d.t AND e.y = 1) AS tp,
    (SELECT count(*) FROM ev e WHERE e.model_name = d.model_name AND e.model_version = d.model_version
       AND e.split = d.split AND e.p >= d.t) AS pp
  FROM d JOIN g USING (model_name, model_version, split)
), cut AS (SELECT model_name, model_version, split, max(t) AS tstar FROM c WHERE tp = P GROUP BY ALL),
k AS (SELECT c.* FROM c JOIN cut USING (model_name, model_version, split) WHERE t >= tstar)
SELECT model_name, model_version, split,
  CAST(row_number() OVER (PARTITION BY model_name, model_version, split ORDER BY t) - 1 AS INTEGER) AS point,
  t AS threshold, tp / pp AS precision, tp / P AS recall, P / rows AS baseline FROM k
UNION ALL
SELECT model_name, model_version, split, CAST(count(*) AS INTEGER), NULL::DOUBLE, 1.0, 0.0, any_value(P / rows)
FROM k GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = EVAL_ROWS_SQL.format(where="") + """,
g AS (
  SELECT model_name, model_version, split, count(*) AS rows,
    count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp
  FROM ev GROUP BY ALL
), c AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
            CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
            CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0
  FROM g
), f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0 FROM c
)
SELECT model_name, model_version, split, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT model_name, model_version, split, '1', p1, r1, f1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT model_name, model_version, split, 'accuracy', NULL, NULL, (tp + tn) / rows, CAST(rows AS BIGINT) FROM f
UNION ALL SELECT model_name, model_version, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(rows AS BIGINT) FROM f
UNION ALL SELECT model_name, model_version, split, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / rows,
  (r0 * (tn + fp) + r1 * (tp + fn)) / rows, (f0 * (tn + fp) + f1 * (tp + fn)) / rows, CAST(rows AS BIGINT) FROM f
"""

RISK_LEVEL_SQL = """CASE WHEN p >= 0.8 THEN 'Very High' WHEN p >= 0.6 THEN 'High'
  WHEN p >= 0.4 THEN 'Medium' WHEN p >= 0.2 THEN 'Low' ELSE 'Very Low' END"""

RISK_BANDS_SQL = f"""
SELECT prediction_id, model_name, churn_probability,
  CASE WHEN churn_probability > 0.5 THEN 'Churn' ELSE 'No Churn' END AS prediction,
  {RISK_LEVEL_SQL.replace('p >=', 'churn_probability >=')} AS risk_level,
  CASE WHEN abs(churn_probability - 0.5) >= 0.4 THEN 'Very High' WHEN abs(churn_probability - 0.5) >= 0.3 THEN 'High'
       WHEN abs(churn_probability - 0.5) >= 0.2 THEN 'Medium' ELSE 'Low' END AS confidence
FROM churn_predictions WHERE churn_probability IS NOT NULL
"""


def _recommendations_sql(p: str) -> str:
    arms = []
    for cond, tier in ((f"{p} >= 0.8", "immediate"), (f"{p} >= 0.6", "proactive"),
                       (f"{p} >= 0.4", "campaign")):
        texts = ", ".join("'" + t + "'" for t in bands.RECOMMENDATIONS[tier])
        arms.append(f"WHEN {cond} THEN [{texts}]")
    std = ", ".join("'" + t + "'" for t in bands.RECOMMENDATIONS["standard"])
    return "CASE " + " ".join(arms) + f" ELSE [{std}] END"


RETENTION_RECOMMENDATIONS_SQL = f"""
SELECT prediction_id,
  CASE WHEN churn_probability >= 0.8 THEN 'immediate' WHEN churn_probability >= 0.6 THEN 'proactive'
       WHEN churn_probability >= 0.4 THEN 'campaign' ELSE 'standard' END AS tier,
  {_recommendations_sql('churn_probability')} AS recommendations
FROM churn_predictions WHERE churn_probability IS NOT NULL
"""

RISK_LEVEL_DISTRIBUTION_SQL = EVAL_ROWS_SQL.format(where="") + f"""
SELECT model_name, model_version, {RISK_LEVEL_SQL} AS risk_level, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS churned, count(*) FILTER (WHERE y = 1) / count(*) AS churn_rate
FROM ev GROUP BY ALL
"""

BATCH_SUMMARY_SQL = """
SELECT model_name, model_version, CAST(count(*) AS BIGINT) AS total_customers,
  CAST(count(*) FILTER (WHERE churn_probability > 0.5) AS BIGINT) AS predicted_churners,
  count(*) FILTER (WHERE churn_probability > 0.5) / count(*) AS churn_rate,
  CAST(count(*) FILTER (WHERE churn_probability >= 0.6) AS BIGINT) AS high_risk,
  avg(churn_probability) AS avg_probability
FROM churn_predictions WHERE churn_probability IS NOT NULL GROUP BY ALL
"""

RETENTION_TARGET_LIST_SQL = "WITH best AS (SELECT model_name, model_version FROM (" + EVALUATE_MODELS_SQL + f""") WHERE is_best),
latest AS (
  SELECT c.*, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
  FROM churn_predictions c JOIN best USING (model_name, model_version)
)
SELECT customer_id, model_name, churn_probability,
  CASE WHEN churn_probability >= 0.8 THEN 'Very High' ELSE 'High' END AS risk_level,
  {_recommendations_sql('churn_probability')} AS recommendations
FROM latest WHERE rn = 1 AND churn_probability >= 0.6
"""

CAMPAIGN_PRIORITY_SQL = "WITH best AS (SELECT model_name, model_version FROM (" + EVALUATE_MODELS_SQL + """) WHERE is_best),
latest AS (
  SELECT c.*, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, prediction_id DESC) AS rn
  FROM churn_predictions c JOIN best USING (model_name, model_version)
), valued AS (""" + segment.HIGH_VALUE_FLAG_LONG_SQL + """),
losses AS (
  SELECT customer_id, model_name, churn_probability, customer_value, churn_probability * customer_value AS expected_loss
  FROM latest JOIN valued USING (customer_id)
  WHERE rn = 1 AND high_value = 1 AND churn_probability IS NOT NULL AND NOT isnan(churn_probability)
)
SELECT *, row_number() OVER o AS priority, sum(expected_loss) OVER o AS cumulative_loss,
  sum(expected_loss) OVER o / nullif(sum(expected_loss) OVER (), 0) AS cumulative_share
FROM losses WINDOW o AS (ORDER BY expected_loss DESC, customer_id ROWS UNBOUNDED PRECEDING)
"""

SCORE_STABILITY_INDEX_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, model_name, model_version
                               ORDER BY scored_at DESC, prediction_id DESC) AS rn
  FROM churn_predictions
), s AS (
  SELECT model_name, model_version, split, LEAST(floor(churn_probability * 10), 9)::INT AS bin
  FROM latest WHERE rn = 1 AND churn_probability IS NOT NULL AND split IN ('train', 'test')
), t AS (
  SELECT model_name, model_version, count(*) FILTER (WHERE split = 'train') AS train_rows,
         count(*) FILTER (WHERE split = 'test') AS test_rows
  FROM s GROUP BY ALL HAVING train_rows > 0 AND test_rows > 0
), g AS (
  SELECT t.*, b.range::INT AS bin FROM t, range(10) b
), c AS (
  SELECT g.model_name, g.model_version, g.train_rows, g.test_rows, g.bin,
    greatest((SELECT count(*) FROM s WHERE s.model_name = g.model_name AND s.model_version = g.model_version
              AND s.split = 'train' AND s.bin = g.bin) / g.train_rows, 1e-4) AS e,
    greatest((SELECT count(*) FROM s WHERE s.model_name = g.model_name AND s.model_version = g.model_version
              AND s.split = 'test' AND s.bin = g.bin) / g.test_rows, 1e-4) AS a
  FROM g
)
SELECT model_name, model_version, CAST(train_rows AS BIGINT) AS train_rows, CAST(test_rows AS BIGINT) AS test_rows,
       sum((a - e) * ln(a / e)) AS psi, max(abs(a - e)) AS max_bin_shift
FROM c GROUP BY ALL
"""

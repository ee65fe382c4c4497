"""Binary-classification evaluation on a scored table (group, score, label).

Everything is derived from one *threshold table*: per group and distinct
score t (descending), the churners and non-churners scored exactly t and
the cumulative counts tp(t), fp(t) of rows scored >= t. ROC AUC (ties
count one half), average precision, ROC points and precision-recall points
are simple expressions or aggregates over it.

Running sums are computed without a window over a whole group: rows are
first dealt into ranges of their order, range totals get their offsets from
a window over the (small) table of ranges, and the window inside a range only
sees that range's rows. The boundaries come from the rows themselves, so
scores that crowd near one value still spread evenly over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.bands import CHURN_CUTOFF
from churnlens.functions.rowwise import safe_div
from churnlens.sources import store

INDEX_BUCKET_SIZE = 4096


def in_ranges(df: DataFrame, *order: Column) -> DataFrame:
    """`df`, written once, with the int column `range` that rises in the given
    order. Ranges hold about equal numbers of rows; rows that tie on the first
    columns are parted by the later ones."""
    dealt = df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    return store.materialize(df.sparkSession, dealt, "ranges")


def prefix_sums(df: DataFrame, groups: list[str], order: Column, bucket: Column,
                values: list[str]) -> DataFrame:
    """Add `cum_<v>` = inclusive running sum of each value column within
    `groups`, ordered by `order` (unique within a group). `bucket` must be
    monotone in `order` (same direction)."""
    b = df.withColumn("__b", bucket)
    totals = b.groupBy(*groups, "__b").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "__b", *[
        F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}") for v in values])
    within = Window.partitionBy(*groups, "__b").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    run = b.select("*", *[F.sum(v).over(within).alias(f"__r_{v}") for v in values])
    out = run.join(offsets, [*groups, "__b"])
    return out.select(*df.columns, *[(F.col(f"__r_{v}") + F.col(f"__o_{v}")).alias(f"cum_{v}")
                                     for v in values])


def threshold_table(scored: DataFrame, groups: list[str], score="p", label="y") -> DataFrame:
    """groups, t, pos_at, neg_at, tp, fp, idx (0 = highest score), P, N."""
    per_score = (scored.groupBy(*groups, F.col(score).alias("t"))
                 .agg(F.count(F.when(F.col(label) == 1, True)).alias("pos_at"),
                      F.count(F.when(F.col(label) == 0, True)).alias("neg_at"))
                 .withColumn("one", F.lit(1)))
    ranged = in_ranges(per_score, *[F.col(g) for g in groups], F.desc("t"))
    cum = prefix_sums(ranged, groups, -F.col("t"), F.col("range"), ["pos_at", "neg_at", "one"])
    totals = scored.groupBy(*groups).agg(
        F.count(F.when(F.col(label) == 1, True)).alias("P"),
        F.count(F.when(F.col(label) == 0, True)).alias("N"))
    return (cum.join(totals, groups)
            .select(*groups, "t", "pos_at", "neg_at",
                    F.col("cum_pos_at").alias("tp"), F.col("cum_neg_at").alias("fp"),
                    (F.col("cum_one") - 1).alias("idx"), "P", "N"))


def confusion(scored: DataFrame, groups: list[str], score="p", label="y") -> DataFrame:
    """rows, base_rate, tn, fp, fn, tp (predicted churn = score > 0.5),
    accuracy, precision, recall, f1 (0 when undefined)."""
    pred = F.col(score) > CHURN_CUTOFF
    y = F.col(label) == 1
    c = scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(label).cast("double")).alias("base_rate"),
        F.count(F.when(~pred & ~y, True)).alias("tn"),
        F.count(F.when(pred & ~y, True)).alias("fp"),
        F.count(F.when(~pred & y, True)).alias("fn"),
        F.count(F.when(pred & y, True)).alias("tp"))
    prec = safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select("*",
                    safe_div(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                    prec.alias("precision"), rec.alias("recall"),
                    safe_div(2 * prec * rec, prec + rec).alias("f1"))


def ranking_metrics(thresholds: DataFrame, groups: list[str]) -> DataFrame:
    """roc_auc (NULL if a class is missing) and average_precision (NULL
    without churners) per group."""
    auc_term = F.col("pos_at") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg_at"))
    ap_term = F.col("pos_at") * F.col("tp") / (F.col("tp") + F.col("fp"))
    agg = thresholds.groupBy(*groups).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(auc_term).alias("auc_sum"), F.sum(ap_term).alias("ap_sum"))
    return agg.select(
        *groups,
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("auc_sum") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("ap_sum") / F.col("P")).alias("average_precision"))


def evaluation_table(scored: DataFrame, groups: list[str], score="p", label="y") -> DataFrame:
    """Confusion counts, threshold metrics and ranking metrics per group."""
    conf = confusion(scored, groups, score, label)
    rank = ranking_metrics(threshold_table(scored, groups, score, label), groups)
    return conf.join(rank, groups, "left")


def roc_points(thresholds: DataFrame, groups: list[str]) -> DataFrame:
    """Start point (NULL threshold, 0, 0) and one point per distinct score,
    dropping interior points collinear with both neighbours; groups lacking
    a class are left out. Neighbours are found by equi-joins on the
    threshold index, and kept points are numbered by a bucketed prefix sum."""
    th = thresholds.filter((F.col("P") > 0) & (F.col("N") > 0))
    last = th.groupBy(*groups).agg(F.max("idx").alias("last_idx"))
    prev = th.select(*groups, (F.col("idx") + 1).alias("idx"),
                     F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = th.select(*groups, (F.col("idx") - 1).alias("idx"),
                    F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    j = (th.join(last, groups).join(prev, [*groups, "idx"], "left")
         .join(nxt, [*groups, "idx"], "left"))
    collinear = ((2 * F.col("fp") == F.col("fp_prev") + F.col("fp_next"))
                 & (2 * F.col("tp") == F.col("tp_prev") + F.col("tp_next")))
    keep = (F.col("idx") == 0) | (F.col("idx") == F.col("last_idx")) | ~F.coalesce(collinear, F.lit(False))
    kept = j.filter(keep).select(*groups, "idx", "t", "tp", "fp", "P", "N").withColumn("one", F.lit(1))
    numbered = prefix_sums(kept, groups, F.col("idx"),
                           F.floor(F.col("idx") / INDEX_BUCKET_SIZE), ["one"])
    pts = numbered.select(*groups, F.col("cum_one").cast("int").alias("point"),
                          F.col("t").alias("threshold"),
                          (F.col("fp") / F.col("N")).alias("fpr"),
                          (F.col("tp") / F.col("P")).alias("tpr"))
    start = th.select(*groups).distinct().select(
        *groups, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def pr_points(thresholds: DataFrame, groups: list[str]) -> DataFrame:
    """Precision-recall points in ascending threshold order, from the
    highest threshold reaching recall 1 upwards, then (NULL, 1, 0); groups
    without churners are left out. baseline = churn share of the group."""
    th = thresholds.filter(F.col("P") > 0)
    full = th.filter(F.col("tp") == F.col("P")).groupBy(*groups).agg(F.min("idx").alias("k"))
    kept = th.join(full, groups).filter(F.col("idx") <= F.col("k"))
    base = F.col("P") / (F.col("P") + F.col("N"))
    pts = kept.select(*groups, (F.col("k") - F.col("idx")).cast("int").alias("point"),
                      F.col("t").alias("threshold"),
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      (F.col("tp") / F.col("P")).alias("recall"), base.alias("baseline"))
    end = (th.join(full, groups).groupBy(*groups)
           .agg(F.first("k").alias("k"), F.first(base).alias("baseline"))
           .select(*groups, (F.col("k") + 1).cast("int").alias("point"),
                   F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
                   F.lit(0.0).alias("recall"), "baseline"))
    return pts.unionByName(end)


def classification_report(conf: DataFrame, groups: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages, from a confusion table (one row per group)."""
    def prf(tp, fp, fn):
        p = safe_div(tp, tp + fp)
        r = safe_div(tp, tp + fn)
        return p, r, safe_div(2 * p * r, p + r)

    tn, fp, fn, tp, rows = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp

    def w(a, b):
        return safe_div(a * s0 + b * s1, rows)

    entries = [
        ("0", p0, r0, f0, s0),
        ("1", p1, r1, f1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
         safe_div(tp + tn, rows), rows),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows),
        ("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), rows),
    ]
    structs = F.array(*[F.struct(F.lit(n).alias("label"), p.cast("double").alias("precision"),
                                 r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                                 s.cast("long").alias("support"))
                        for n, p, r, f, s in entries])
    return conf.select(*groups, F.inline(structs))

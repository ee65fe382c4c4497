"""Long-feed jobs against their SQL statements, plus the upsert laws."""


import pytest
from pyspark.sql import functions as F

from churnlens.plans import feed, returning
from churnlens.sources import tables
from tests.oracle import assert_matches_sql, dataset as dataset_dir

CASES = [
    (feed.upsert_customer_months, feed.UPSERT_CUSTOMER_MONTHS_SQL),
    (feed.monthly_usage_summary, feed.MONTHLY_USAGE_SUMMARY_SQL),
    (feed.long_to_wide_pivot, feed.LONG_TO_WIDE_PIVOT_SQL),
    (feed.validate_customer_months, feed.VALIDATE_CUSTOMER_MONTHS_SQL),
    (feed.column_profile, feed.COLUMN_PROFILE_SQL),
    (feed.distinct_customers_by_month, feed.DISTINCT_CUSTOMERS_BY_MONTH_SQL),
    (feed.mean_calls_by_churn, feed.MEAN_CALLS_BY_CHURN_SQL),
    (feed.prepare_long_cohort, feed.PREPARE_LONG_COHORT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, dataset, job, sql):
    tables_dir = dataset_dir(data_root, dataset)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_distinct_customers_approx_within_bound(spark, data_root):
    tables_dir = dataset_dir(data_root, "odd")
    exact = {r.month: r.customers for r in feed.distinct_customers_by_month(spark, tables_dir).collect()}
    est = {r.month: r.customers_estimate for r in feed.distinct_customers_approx(spark, tables_dir).collect()}
    assert set(exact) == set(est)
    for m, n in exact.items():
        if n < 100:
            assert est[m] == n
        else:
            assert abs(est[m] - n) <= 0.05 * n


def test_upsert_is_idempotent_and_order_free(spark, data_root, tmp_path):
    tables_dir = dataset_dir(data_root, "odd")
    raw = tables.read_table(spark, tables_dir, "subscriber_months")
    a, b = raw.randomSplit([0.5, 0.5], seed=7)
    t1, t2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    feed.upsert(spark, a, t1)
    once = feed.upsert(spark, b, t1)
    feed.upsert(spark, b, t2)
    other_order = feed.upsert(spark, a, t2)
    again = feed.upsert(spark, raw, t1)
    key = ["customer_id", "month"]
    base = sorted(map(tuple, once.orderBy(*key).collect()))
    assert base == sorted(map(tuple, other_order.orderBy(*key).collect()))
    assert base == sorted(map(tuple, again.orderBy(*key).collect()))
    assert once.count() == once.select(*key).distinct().count()


def test_small_batch_leaves_other_parts_unwritten(spark, data_root, tmp_path):
    raw = tables.read_table(spark, dataset_dir(data_root, "odd"), "subscriber_months")
    feed.upsert(spark, raw, str(tmp_path))
    table = feed.customer_months(spark, str(tmp_path))
    before, rows = table.folders(), {(r.customer_id, r.month): r for r in table.read().collect()}
    some = table.read().where("month = 7").orderBy("customer_id").limit(2)
    # One row is delivered again as it was, another one corrected later, and a third one is new.
    changed = some.withColumn("total_calls", F.when(F.col("customer_id") == some.first().customer_id, F.col("total_calls")).otherwise(123456))
    changed = changed.withColumn("loaded_at", F.when(F.col("total_calls") == 123456, F.expr("loaded_at + interval 1 day")).otherwise(F.col("loaded_at")))
    batch = changed.unionByName(some.limit(1).withColumn("customer_id", F.lit("invented")))
    assert len(table.merge(batch).collect()) == 2
    after = table.folders()
    assert before.keys() == after.keys() and 1 <= sum(before[p] != after[p] for p in before) <= 2
    new = {(r.customer_id, r.month): r for r in table.read().collect()}
    assert len(new) == len(rows) + 1 and sum(new[k] != rows[k] for k in rows) == 1
    assert table.merge(batch).isEmpty() and table.folders() == after


def test_returning_customers_without_reading_old_deliveries(spark, data_root, tmp_path):
    tables_dir = dataset_dir(data_root, "sf0.01")
    rows = tables.read_table(spark, tables_dir, "subscriber_months").where("month IN (6, 7, 8, 9)").select("month", "customer_id").distinct().collect()
    active = {m: {r.customer_id for r in rows if r.month == m} for m in tables.MONTHS}
    expected = {(a, b): (len(active[a]), len(active[b]), len(active[a] & active[b])) for a in active for b in active if a < b}
    target = str(tmp_path / "summaries")
    for _ in range(2):  # the second time only the newest delivery is read
        found = {tuple(r)[:2]: tuple(r)[2:] for r in returning.returning_customers_approx(spark, tables_dir, target).collect()}
        assert found == expected
    assert returning.summaries(spark, target).groupBy("delivery", "month").count().where("count > 1").select("delivery").distinct().count() == 1


def test_estimates_beyond_the_sketch_size(spark, tmp_path):
    rows = spark.range(60_000).select(F.col("id").cast("string").alias("customer_id"), F.explode(F.when(F.col("id") % 4 == 0, F.array(F.lit(6), F.lit(7))).otherwise(F.array(F.lit(6)))).alias("month"))
    returning.add_deliveries(spark, rows.withColumn("delivery", F.lit("2026-07")), str(tmp_path))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in returning.returning_customers(spark, str(tmp_path)).collect()}
    assert len(found) == 6 and found[8, 9] == (0, 0, 0)
    assert all(abs(a - b) < 0.05 * 60_000 for a, b in zip(found[6, 7], (60_000, 15_000, 15_000)))

"""Shape-agnostic cohort preparation on small hand-checked tables."""

import pytest
from pyspark.sql import functions as F

from churnlens.plans.segmentation import prepare_cohort
from churnlens.sources import schema

# Customers invented for this test: each row repeats the customer's monthly metrics, and there
# is no metric of month 9. "east" shows no calls and no data in its first month's columns.
LONG_VALUES = {
    "north": (60, 80, 70, 31, 27, 29, 84, 73, 66, 12, 9, 11, 19, 18, 18, 310, 290, 405),
    "south": (210, 190, 20, 66, 71, 14, 240, 255, 31, 25, 30, 6, 41, 41, 8, 900, 760, 45),
    "east": (35, 45, 0, 0, 8, 0, 0, 17, 0, 0, 3, 0, 0, 5, 0, 0, 22, 0),
    "west": (120, 100, 90, 44, 39, 52, 130, 118, 149, 20, 15, 23, 24, 24, 29, 0, 0, 64),
}
MEASURES = ("recharge_amount", "total_calls", "total_duration", "incoming_calls", "outgoing_calls",
            "data_usage")


@pytest.fixture(scope="module")
def long_table(spark):
    cols = [f"{m}_m{k}" for m in MEASURES for k in (6, 7, 8)]
    rows = [(cid, month, *vals) for cid, vals in LONG_VALUES.items() for month in (6, 7, 8, 9)]
    schema_ddl = "customer_id string, month int, " + ", ".join(f"{c} bigint" for c in cols)
    return spark.createDataFrame(rows, schema_ddl)


def test_long_fixture_value_and_label(spark, long_table):
    out = prepare_cohort(long_table, high_value_only=False)
    per = {r.customer_id: r for r in out.select("customer_id", "customer_value", "high_value",
                                                 "churned").distinct().collect()}
    # Means of months 6 and 7. Of 16 rows, the 70th percentile lies among those of "west".
    assert {k: v.customer_value for k, v in per.items()} == {"north": 70, "south": 200, "east": 40, "west": 110}
    assert {k for k, v in per.items() if v.high_value == 1} == {"south", "west"}
    assert {k: v.churned for k, v in per.items()} == {"north": 0, "south": 0, "east": 1, "west": 0}
    hv = prepare_cohort(long_table)
    assert hv.select("customer_id").distinct().count() == 2 and hv.count() == 8


def test_customers_without_churn_month_stay(spark):
    # Invented rows: "b" has no record of month 9, so its label is unknown.
    rows = [("a", 6, 10, 1), ("a", 9, 10, 0), ("b", 6, 20, 1)]
    df = spark.createDataFrame(rows, "customer_id string, month int, recharge_amount int, total_calls int")
    out = prepare_cohort(df, high_value_only=False).collect()
    assert {(r.customer_id, r.month, r.churned) for r in out} == {("a", 6, 1), ("a", 9, 1), ("b", 6, None)}


def test_wide_alternative_churn_names(spark):
    # Made-up wide rows using the alternative month-9 names.
    rows = [(1, 100.0, 120.0, 0.0, 0.0, 0.0), (2, 300.0, 280.0, 0.0, None, 0.0),
            (3, 500.0, 520.0, 5.0, 0.0, 0.0), (4, 700.0, None, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "mobile_number bigint, total_rech_amt_6 double, "
                                     "total_rech_amt_7 double, incoming_calls_m9 double, "
                                     "outgoing_calls_m9 double, data_usage_m9 double")
    assert schema.detect_format(df) == "wide"
    assert schema.wide_churn_columns(df) == ["incoming_calls_m9", "outgoing_calls_m9", "data_usage_m9"]
    out = {r.customer_id: r for r in prepare_cohort(df, high_value_only=False).collect()}
    assert [out[i].churned for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    # values 110, 290, 510, 700: the exact 70th percentile is 573 (linear)
    assert [out[i].high_value for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert "mobile_number" not in prepare_cohort(df).columns


def test_wide_keyword_fallback_when_no_churn_columns(spark):
    # Made-up rows without any standard or alternative month-9 names.
    df = spark.createDataFrame([(1, 10.0, None, None), (2, 20.0, 3.0, None)],
                               "mobile_number bigint, arpu_6 double, onnet_mou_9 double, vol_2g_mb_9 double")
    out = {r.customer_id: r.churned for r in prepare_cohort(df, identify_high_value=False,
                                                            high_value_only=False).collect()}
    assert out == {1: 1, 2: 0}


def test_missing_flag_and_shape_errors(spark):
    df = spark.createDataFrame([(1, 1.0)], "mobile_number bigint, x double")
    with pytest.raises(ValueError):
        prepare_cohort(df)
    df2 = spark.createDataFrame([(1, 1.0)], "mobile_number bigint, arpu_6 double")
    with pytest.raises(ValueError):
        prepare_cohort(df2, identify_high_value=False, define_churn=False)
    with pytest.raises(ValueError):
        schema.id_column(spark.createDataFrame([(1,)], "month int").withColumn("x_6", F.lit(1)))


def test_cohort_follows_its_input(spark, tmp_path, data_root):
    """A second delivery is in the cohort, and a feed without months fails."""
    import os

    from churnlens.plans import feed
    source = os.path.join(data_root, "sf0.001", "subscriber_months.parquet")
    rows = spark.read.parquet(source)
    target = str(tmp_path / "subscriber_months.parquet")
    rows.where("month != 9 or customer_id < 'C010000000100'").write.parquet(target)
    before = feed.prepare_long_cohort(spark, str(tmp_path)).count()
    rows.write.mode("append").parquet(target)
    assert feed.prepare_long_cohort(spark, str(tmp_path)).count() > before
    other = tmp_path / "other"
    rows.drop("month").write.parquet(str(other / "subscriber_months.parquet"))
    with pytest.raises(ValueError):
        feed.prepare_long_cohort(spark, str(other))
    assert not feed.validate_customer_months(spark, str(other)).collect()[0].passed


def test_cohort_checks_fail_on_empty_or_keyless_tables(spark):
    from churnlens.plans import feed, wide
    from churnlens.sources import tables
    empty_long = spark.createDataFrame([], tables.SUBSCRIBER_MONTHS)
    with pytest.raises(ValueError):
        feed.check_long_feed(empty_long)
    with pytest.raises(ValueError):
        feed.check_long_feed(empty_long.drop("month"))
    empty_wide = spark.createDataFrame([], tables.SUBSCRIBER_WIDE)
    with pytest.raises(ValueError):
        wide.check_wide_table(empty_wide)
    with pytest.raises(ValueError):
        wide.check_wide_table(empty_wide.drop("mobile_number"))
    no_months = spark.createDataFrame([(1,)], "mobile_number bigint")
    with pytest.raises(ValueError):
        wide.check_wide_table(no_months)

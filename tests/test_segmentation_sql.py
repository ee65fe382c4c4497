"""Segmentation and churn-label jobs against their SQL statements."""

import os

import pytest

from churnlens.operators import label, segment
from churnlens.plans import segmentation as seg
from tests.oracle import assert_matches_sql, dataset as dataset_dir

CASES = [
    (seg.high_value_threshold_long, segment.HIGH_VALUE_THRESHOLD_LONG_SQL),
    (seg.high_value_flag_long, segment.HIGH_VALUE_FLAG_LONG_SQL),
    (seg.high_value_long_calls_fallback, segment.HIGH_VALUE_LONG_CALLS_FALLBACK_SQL),
    (seg.churn_label_long, label.CHURN_LABEL_LONG_SQL),
    (seg.churn_label_long_absent, label.CHURN_LABEL_LONG_ABSENT_SQL),
    (seg.churn_label_long_usage_fallback, label.CHURN_LABEL_LONG_USAGE_FALLBACK_SQL),
    (seg.churn_rate_by_segment, seg.CHURN_RATE_BY_SEGMENT_SQL),
    (seg.high_value_flag_wide, segment.HIGH_VALUE_FLAG_WIDE_SQL),
    (seg.high_value_minutes_fallback, segment.HIGH_VALUE_MINUTES_FALLBACK_SQL),
    (seg.churn_label_wide, label.CHURN_LABEL_WIDE_SQL),
    (seg.churn_label_wide_keyword_fallback, label.CHURN_LABEL_WIDE_KEYWORD_FALLBACK_SQL),
    (seg.churn_by_circle_segment, seg.CHURN_BY_CIRCLE_SEGMENT_SQL),
    (seg.churn_by_tenure_band, seg.CHURN_BY_TENURE_BAND_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, dataset, job, sql):
    tables_dir = dataset_dir(data_root, dataset)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {dataset} tables")
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_threshold_approx_rank_bound(spark, data_root):
    import duckdb
    tables_dir = os.path.join(data_root, "sf0.01")
    row = seg.high_value_threshold_approx(spark, tables_dir).collect()[0]
    con = duckdb.connect()
    vals = sorted(v for (v,) in con.execute(
        "SELECT CASE WHEN a6 IS NULL AND a7 IS NULL THEN NULL ELSE "
        "(coalesce(a6,0)+coalesce(a7,0))/((a6 IS NOT NULL)::INT+(a7 IS NOT NULL)::INT) END "
        "FROM (SELECT CASE WHEN isnan(total_rech_amt_6) THEN NULL ELSE total_rech_amt_6 END a6, "
        "CASE WHEN isnan(total_rech_amt_7) THEN NULL ELSE total_rech_amt_7 END a7 "
        f"FROM read_parquet('{tables_dir}/subscriber_wide.parquet'))").fetchall() if v is not None)
    n = len(vals)
    import math
    assert row.n == n
    lo, hi = vals[math.floor(0.69 * n) - 1], vals[math.ceil(0.71 * n) - 1]
    assert lo <= row.threshold_estimate <= hi
    assert row.threshold_estimate in set(vals)
    assert row.high_value_rows == sum(1 for v in vals if v >= row.threshold_estimate)

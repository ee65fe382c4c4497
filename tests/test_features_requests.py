"""Feature and scoring-request jobs: SQL statements and brute force."""

import math

import duckdb
import pytest

from churnlens.plans import features as fp
from churnlens.plans import requests as rp
from churnlens.sources import tables
from tests.oracle import assert_matches_sql, dataset as dataset_dir

CASES = [
    (fp.features_clean, fp.FEATURES_CLEAN_SQL),
    (fp.engagement_score, fp.ENGAGEMENT_SCORE_SQL),
    (fp.monthly_decline_flags, fp.MONTHLY_DECLINE_FLAGS_SQL),
    (rp.validate_scoring_requests, rp.VALIDATE_SCORING_REQUESTS_SQL),
    (rp.rule_risk_score, rp.RULE_RISK_SCORE_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, dataset, job, sql):
    tables_dir = dataset_dir(data_root, dataset)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_magnitude_top_factors_brute_force(spark, data_root):
    tables_dir = dataset_dir(data_root, "odd")
    got = {r.request_id: r for r in rp.magnitude_top_factors(spark, tables_dir).collect()}
    status = {r.request_id: r.status for r in rp.validate_scoring_requests(spark, tables_dir).collect()}
    assert set(got) == {k for k, s in status.items() if s == "accepted"}
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT ON (request_id) * FROM read_parquet('{tables_dir}/scoring_requests.parquet')").df()
    for _, row in rows.iterrows():
        if row.request_id not in got:
            continue
        vals = []
        for c in tables.REQUEST_INPUTS:
            v = row[c]
            if c in tables.OPTIONAL_INPUTS and (v is None or (isinstance(v, float) and math.isnan(v))):
                v = 0.0
            vals.append((c, float(v)))
        mean_abs = sum(abs(v) for _, v in vals) / len(vals)
        order = sorted(range(len(vals)), key=lambda i: (-abs(vals[i][1]), i))[:5]
        expect = [(vals[i][0], vals[i][1], "High" if abs(vals[i][1]) > mean_abs else "Low") for i in order]
        actual = [(e.feature, e.value, e.impact) for e in got[row.request_id].top_factors]
        assert actual == expect


def test_features_parity_runs_with_expected_columns(spark, data_root):
    tables_dir = dataset_dir(data_root, "odd")
    df = fp.features_parity(spark, tables_dir)
    cols = set(df.columns)
    for c in ("customer_id", "total_calls_m8", "calls_change", "calls_trend", "data_trend",
              "onnet_offnet_ratio", "days_since_last_recharge", "incoming_outgoing_ratio", "risk_score", "value_retention", "engagement_score"):
        assert c in cols, c
    assert not any(c.endswith("_m6") or c.endswith("_m7") for c in cols)
    assert df.count() == df.select("customer_id").distinct().count()

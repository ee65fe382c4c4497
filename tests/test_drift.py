"""Drift jobs against their SQL statements, and distances of small distributions."""

import pytest

from churnlens.plans import drift
from tests.oracle import assert_matches_sql, dataset as dataset_dir

CASES = [
    (drift.request_input_drift, drift.REQUEST_INPUT_DRIFT_SQL),
    (drift.score_drift_by_version, drift.SCORE_DRIFT_BY_VERSION_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, dataset, job, sql):
    tables_dir = dataset_dir(data_root, dataset)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_distance_of_small_distributions(spark):
    # Made-up values: equal sides, disjoint ones, ties, one side without values.
    sides = {"equal": ([1, 2, 2], [1, 2, 2, 1, 2, 2]), "apart": ([1, 2], [3, 4, None]), "part": ([1, 1, 5], [1, 5, 5]), "none": ([1, None], [None])}
    rows = [(g, None if v is None else float(v), s) for g, both in sides.items() for s, side in zip("ab", both) for v in side]
    found = {r.g: r for r in drift.compare(spark.createDataFrame(rows, "g string, value double, side string"), ["g"]).collect()}
    assert {g: r.ks for g, r in found.items()} == {"equal": 0, "apart": 1, "part": pytest.approx(1 / 3), "none": None}
    assert [found["apart"][c] for c in ("a_rows", "b_rows", "a_values", "b_values", "a_median", "b_median")] == [2, 3, 2, 2, 1.5, 3.5]
    assert [found["none"][c] for c in ("a_median", "b_median", "b_rows", "b_values")] == [1, None, 1, 0]

"""Bounded-memory exact quantiles against numpy."""

import numpy as np
import pytest

from churnlens.operators import segment
from churnlens.operators.quantile import exact_quantiles


def _linear(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("bins,max_exact", [(4, 1), (4, 10), (16, 50), (1024, 1024)])
def test_matches_numpy_with_forced_narrowing(spark, bins, max_exact):
    rng = np.random.default_rng(3)
    # Made-up values: continuous, heavy ties, negatives, nulls and NaN.
    a = rng.normal(size=900).round(3).tolist() + [None] * 20 + [float("nan")] * 5
    b = (rng.integers(0, 7, size=925) * 10.0).tolist()
    rows = list(zip(a, b))
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.25, 0.5, 0.7, 0.75, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, bins=bins, max_exact=max_exact)
    clean_a = [x for x in a if x is not None and x == x]
    for p in probs:
        assert got[("a", p)] == pytest.approx(_linear(clean_a, p), abs=1e-12)
        assert got[("b", p)] == pytest.approx(_linear(b, p), abs=1e-12)


def test_weights_equal_expanded_rows(spark):
    rng = np.random.default_rng(5)
    vals = rng.uniform(0, 100, size=300).round(2)
    weights = rng.integers(1, 9, size=300)
    df = spark.createDataFrame([(float(v), int(w)) for v, w in zip(vals, weights)], "v double, w long")
    got = exact_quantiles(df, ["v"], [0.7, 0.5], weight="w", bins=8, max_exact=20)
    fast = exact_quantiles(df, ["v"], [0.7, 0.5], weight="w")
    assert fast[("v", 0.7)] == pytest.approx(got[("v", 0.7)], abs=1e-9)
    expanded = np.repeat(vals, weights)
    assert got[("v", 0.7)] == pytest.approx(_linear(expanded, 0.7), abs=1e-9)
    assert got[("v", 0.5)] == pytest.approx(_linear(expanded, 0.5), abs=1e-9)


def test_empty_and_single(spark):
    df = spark.createDataFrame([(None, 4.0)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5])
    assert got[("a", 0.5)] is None and got[("b", 0.5)] == 4.0


def test_extreme_values_end_in_a_result(spark):
    values = [float("-inf"), -1e308, -5e-324, 0.0, 5e-324, 1e-323, 1.0, float("inf"), float("inf")]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "v double"), ["v"], [0.25, 0.5, 0.75], bins=4, max_exact=1)
    assert [got[("v", p)] for p in (0.25, 0.5, 0.75)] == [-5e-324, 5e-324, 1.0]


def test_thresholds_hold_no_column_in_one_task(spark):
    """No plan merges the values of all rows with `percentile`."""
    rows = spark.range(500).selectExpr("id AS customer_id", "7 AS month", "id * 0.5 AS recharge_amount")
    plan = segment.high_value_long(rows)._jdf.queryExecution().toString()
    assert "percentile" not in plan
    assert segment.high_value_long(rows).where("high_value = 1").count() == 150


def test_infinite_values_give_infinite_quantiles(spark):
    inf = float("inf")
    df = spark.createDataFrame([(-inf,), (1.0,), (2.0,), (3.0,), (inf,), (inf,), (inf,)], "x double")
    found = exact_quantiles(df, ["x"], [0.0, 1 / 6, 0.5, 0.6, 1.0])
    assert [found["x", p] for p in (0.0, 1 / 6, 0.5, 0.6, 1.0)] == [-inf, 1.0, 3.0, inf, inf]

"""Wide-table jobs against SQL statements or brute-force computations."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import preprocess
from churnlens.plans import wide
from churnlens.sources import store, tables
from tests.oracle import assert_matches_sql, dataset as dataset_dir, duck

CASES = [
    (wide.null_counts_wide, wide.NULL_COUNTS_WIDE_SQL),
    (wide.duplicate_keys_wide, wide.DUPLICATE_KEYS_WIDE_SQL),
    (wide.circle_frequency, wide.CIRCLE_FREQUENCY_SQL),
    (wide.recharge_histogram, wide.RECHARGE_HISTOGRAM_SQL),
    (wide.recharge_box_stats_by_churn, wide.RECHARGE_BOX_STATS_BY_CHURN_SQL),
    (wide.label_correlation_top, wide.LABEL_CORRELATION_TOP_SQL),
    (wide.correlation_matrix, wide.CORRELATION_MATRIX_SQL),
    (wide.median_impute_values, wide.MEDIAN_IMPUTE_VALUES_SQL),
    (wide.robust_scaler_fit, wide.ROBUST_SCALER_FIT_SQL),
    (wide.prepare_wide_cohort, wide.PREPARE_WIDE_COHORT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, dataset, job, sql):
    tables_dir = dataset_dir(data_root, dataset)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def _features_frame(tables_dir):
    cols = [f.name for f in tables.SUBSCRIBER_WIDE.fields
            if f.name != "mobile_number" and not f.name.endswith("_9")
            and f.dataType.typeName() in ("double", "integer", "long")]
    df = duckdb.connect().execute(
        f"SELECT {', '.join(cols)} FROM read_parquet('{tables_dir}/subscriber_wide.parquet')").df()
    return df.astype(float), cols


def test_feature_selection_brute_force(spark, data_root):
    tables_dir = dataset_dir(data_root, "odd")
    df, cols = _features_frame(tables_dir)
    got = {r.column_name: r for r in wide.feature_selection(spark, tables_dir).collect()}
    assert list(got) == cols or set(got) == set(cols)
    remaining = []
    for c in cols:
        x = df[c]
        ratio = x.isna().mean()
        var = x.var(ddof=1)
        assert math.isclose(got[c].null_ratio, ratio, abs_tol=1e-9)
        if ratio >= 0.5:
            assert got[c].status == "missing"
            continue
        if not (var > 0.01):
            assert got[c].status == "variance"
            continue
        best = None
        for e in remaining:
            pair = df[[e, c]].dropna()
            if len(pair) >= 2 and pair[e].std() > 0 and pair[c].std() > 0:
                r = abs(np.corrcoef(pair[e], pair[c])[0, 1])
                best = r if best is None else max(best, r)
        remaining.append(c)
        if best is None:
            assert got[c].max_abs_corr is None
        else:
            assert math.isclose(got[c].max_abs_corr, best, rel_tol=1e-6)
        assert got[c].status == ("correlated" if best is not None and best > 0.95 else "kept")


def test_pca_components_match_numpy(spark, data_root):
    tables_dir = dataset_dir(data_root, "odd")
    df, cols = _features_frame(tables_dir)
    x = df.fillna(df.median()).to_numpy()
    ev = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    got = wide.pca_components(spark, tables_dir).orderBy("component").collect()
    assert [r.component for r in got] == list(range(1, len(cols) + 1))
    for r, e in zip(got, ev):
        assert math.isclose(r.explained_variance, max(e, 0.0), rel_tol=1e-6, abs_tol=1e-6 * ev[0])
    cum = np.cumsum(ev / ev.sum())
    k = int(np.nonzero(cum > 0.95)[0][0]) + 1
    assert [r.kept for r in got] == [i < k for i in range(len(cols))]


def test_column_rename_plan(spark, data_root):
    tables_dir = dataset_dir(data_root, "odd")
    rows = wide.column_rename_plan(spark, tables_dir).orderBy("position").collect()
    names = tables.read_table(spark, tables_dir, "subscriber_wide").columns
    assert [r.source_name for r in rows] == names
    aliases = duckdb.connect().execute(
        f"SELECT DISTINCT source_name, target_name FROM read_parquet('{tables_dir}/column_aliases.parquet')").fetchall()
    by_src = {}
    for s, t in aliases:
        by_src.setdefault(s, set()).add(t)
    targets = []
    for r in rows:
        ts = by_src.get(r.source_name)
        expected = next(iter(ts)) if ts and len(ts) == 1 else r.source_name
        assert r.target_name == expected
        targets.append(expected)
        low = r.source_name.lower()
        roles = [role for role, kws in wide.ROLE_KEYWORDS.items() if any(k in low for k in kws)]
        assert list(r.roles) == roles
        assert r.conflict == (targets.count(expected) > 1 or sum(
            1 for x in rows if (next(iter(by_src[x.source_name])) if x.source_name in by_src
                                and len(by_src[x.source_name]) == 1 else x.source_name) == expected) > 1)
    missing = "customer_id" not in targets or "month" not in targets
    assert all(r.missing_required == missing for r in rows)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_adapted_table_counts_every_column(spark, data_root, dataset, tmp_path):
    tables_dir = dataset_dir(data_root, dataset)
    rows = wide.adapt_raw_table(spark, tables_dir, str(tmp_path / "adapted")).orderBy("position").collect()
    con = duck(tables_dir)
    types = dict(con.execute("SELECT column_name, column_type FROM (DESCRIBE subscriber_wide)").fetchall())
    assert [r.source_name for r in rows] == list(types) and len({r.column_name for r in rows}) == len(rows)
    for r in rows:
        known = f"{r.source_name} IS NOT NULL" + (f" AND NOT isnan({r.source_name})" if types[r.source_name] == "DOUBLE" else "")
        assert con.execute(f"SELECT count(*), count(DISTINCT {r.source_name}) FROM subscriber_wide WHERE {known}").fetchone() == (r.filled, r.distinct_values)
    written = {r.written for r in rows}
    assert written == {"customer_id" in [r.column_name for r in rows]}
    if written == {True}:
        assert store.read_table(spark, str(tmp_path / "adapted")).columns == [r.column_name for r in rows]


def test_names_that_would_clash_stay(spark, tmp_path, data_root):
    assert wide.distinct_names([("a", "x"), ("b", "x"), ("c", "c")]) == ["a", "b", "c"]
    # Keeping one name can cause the next clash.
    assert wide.distinct_names([("a", "x"), ("b", "x"), ("c", "a"), ("x", "x")]) == ["a", "b", "c", "x"]
    assert wide.distinct_names([("a", "b"), ("b", "a")]) == ["b", "a"]
    assert wide.missing_information(["a", "calls_m6"]) == ["customer_id"] and wide.missing_information(["customer_id"]) == ["month"]


def test_saved_projection_applies_to_other_rows(spark, data_root, tmp_path):
    tables_dir = dataset_dir(data_root, "odd")
    state = str(tmp_path / "pca")
    kept = wide.pca_components(spark, tables_dir, save_to=state).where("kept").collect()
    rows = tables.subscriber_wide(spark, tables_dir)
    whole = wide.projected(spark, rows, state)
    assert whole.columns == ["mobile_number", *(f"pc{r.component}" for r in kept)]
    for r in kept:
        assert whole.agg(F.var_samp(f"pc{r.component}")).first()[0] == pytest.approx(r.explained_variance, rel=1e-6)
    one = rows.orderBy("mobile_number").limit(1)
    assert wide.projected(spark, one, state).first() in whole.where(F.col("mobile_number") == one.first().mobile_number).collect()


def test_saved_figures_load_as_they_were(spark, data_root, tmp_path):
    tables_dir = dataset_dir(data_root, "odd")
    rows = tables.subscriber_wide(spark, tables_dir)
    columns = ["arpu_6", "arpu_7", "total_rech_amt_8"]
    for name, fitted in (("imputer", preprocess.MedianImputer(columns).fit(rows)), ("scaler", preprocess.RobustScaler(columns).fit(rows)),
                         ("selector", preprocess.FeatureSelector(columns).fit(rows))):
        fitted.save(spark, str(tmp_path / name))
        assert type(fitted).load(spark, str(tmp_path / name)) == fitted

"""Compare a Spark result with the same result stated in DuckDB SQL."""

import math
import os

import duckdb
import pandas as pd

TABLES = ("subscriber_months", "subscriber_wide", "scoring_requests",
          "churn_predictions", "version_scores", "column_aliases")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, places) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of(records, columns, places):
    return sorted((tuple(_norm(r[c], places) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches_sql(df, sql, tables_dir, places=6):
    """Same columns (names, order), same row multiset, doubles rounded."""
    spark_rows = [r.asDict(recursive=False) for r in df.collect()]
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = [dict(zip(names, r)) for r in res.fetchall()]
    assert list(df.columns) == names, (df.columns, names)
    a = rows_of(spark_rows, names, places)
    b = rows_of(duck_rows, names, places)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)


def dataset(data_root, name):
    """Folder of a named test dataset; the small odd-rows copy falls back
    to sf0.001 where it is not provided."""
    path = os.path.join(data_root, name)
    if name == "odd" and not os.path.isdir(path):
        return os.path.join(data_root, "sf0.001")
    return path

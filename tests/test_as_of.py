"""Requests completed with what was known at the time, against a plain search."""

import os
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.operators import as_of
from churnlens.plans import requests
from churnlens.sources import tables


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_completed_requests_equal_a_plain_search(spark, data_root, dataset):
    tables_dir = os.path.join(data_root, dataset)
    same = lambda i: unicodedata.normalize("NFKC", i).strip().upper()
    history = defaultdict(list)
    for r in tables.subscriber_months(spark, tables_dir).where("month IN (6, 7, 8)").collect():
        history[same(r.customer_id), r.month].append(r)
    sent = {r.request_id: r for r in tables.scoring_requests(spark, tables_dir).collect()}
    found = requests.complete_scoring_requests(spark, tables_dir).collect()
    assert sorted(r.request_id for r in found) == sorted(sent)
    filled = 0
    for r in found:
        s, expected = sent[r.request_id], {}
        for c in tables.REQUEST_INPUTS:
            measure, month = c[:-3], int(c[-1])
            expected[c] = s[c]
            if s[c] is None:
                known = [(h.loaded_at, float(h[measure])) for h in history[same(s.customer_id), month] if h[measure] is not None and h.loaded_at <= s.requested_at]
                expected[c] = max(known)[1] if known else None
        assert {c: r[c] for c in expected} == expected and r.customer_id == s.customer_id
        assert r.filled_inputs == sum(s[c] is None and expected[c] is not None for c in expected)
        assert r.complete == all(expected[c] is not None for c in tables.REQUIRED_INPUTS)
        filled += r.filled_inputs
    assert filled > 10


def test_last_known_values_of_a_hot_key(spark):
    # Made-up readings of one key, several a second, some without a value.
    start = pd.Timestamp("2026-07-01", tz="UTC").timestamp()
    at = lambda seconds: F.timestamp_seconds(F.lit(start) + seconds)
    history = spark.range(30_000).select(F.lit("k").alias("key"), at(F.floor(F.col("id") / 3) * 7).alias("at"), F.when(F.col("id") % 5 == 0, F.col("id").cast("double")).alias("x"))
    asked = spark.range(200).select(F.lit("k").alias("key"), at(F.col("id") * 351 - 5).alias("at"), "id")
    rows = [(r.at, r.x) for r in history.where("x IS NOT NULL").collect()]
    found = as_of.last_known(asked, history, ["key"], "at", ["x"]).collect()
    assert len(found) == 200
    for r in found:
        assert r.x == (max((row for row in rows if row[0] <= r.at), default=(None, None))[1])

"""CSV deliveries: columns by name, typed values, unreadable rows kept apart."""

import pytest
from pyspark.sql import types as T

from churnlens.operators import requests as rq
from churnlens.sources import deliveries, schema, tables

ALIASES = tables.SCHEMAS["column_aliases"]
READINGS = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType()),
                         T.StructField("x", T.DoubleType()), T.StructField("at", T.TimestampType())])


def test_csv_sources_use_declared_schema(spark, tmp_path):
    # Made-up alias rows written as a CSV upload.
    path = tmp_path / "aliases.csv"
    path.write_text("source_name,target_name\n" + "".join(f"col{i},name{i}\n" for i in range(8)))
    df = deliveries.read_csv(spark, [str(path)], ALIASES).select(*ALIASES.fieldNames())
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string"]
    assert df.count() == 8
    assert schema.peek(spark, str(path), fmt="csv").count() == 5
    with pytest.raises(Exception):
        deliveries.read_csv(spark, [str(tmp_path / "missing.csv")], ALIASES).count()
    with pytest.raises(FileNotFoundError):
        deliveries.read_csv(spark, [], ALIASES)


def test_csv_columns_go_by_header_name(spark, tmp_path):
    # Invented uploads whose columns stand in other orders than declared.
    (tmp_path / "a.csv").write_text("target_name,source_name\nnew,old\n")
    (tmp_path / "b.csv").write_text("source_name,more,target_name\nold,1,new\n")
    rows = deliveries.read_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], ALIASES).collect()
    assert [(r.source_name, r.target_name) for r in rows] == [("old", "new")] * 2
    (tmp_path / "c.csv").write_text("target_name\nnew\n")
    with pytest.raises(ValueError, match="source_name"):
        deliveries.read_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "c.csv")], ALIASES)
    folder = tmp_path / "mixed"
    folder.mkdir()
    (folder / "1.csv").write_text("target_name,source_name\nnew,old\n")
    (folder / "2.csv").write_text("source_name,target_name\nold,new\n")
    with pytest.raises(Exception, match="header"):
        deliveries.read_csv(spark, [str(folder)], ALIASES).collect()


def test_texts_keep_blanks_quotes_and_line_breaks(spark, tmp_path):
    # Made-up texts that CSV files must quote.
    texts = ["  pad ", "a\nb", "a\r\nb", "a\rb", 'say "x", y', "back\\slash", "", "NULL", "é🎉"]
    rows = [(t, i, None, None) for i, t in enumerate(texts)] + [(None, 99, 1.5, None)]
    lines = ["name,n,x,at"] + ["{},{},{},".format("" if t is None else '"' + t.replace('"', '""') + '"', i, x or "") for t, i, x, _ in rows]
    (tmp_path / "t.csv").write_text("\n".join(lines) + "\n", newline="")
    found = deliveries.read_csv(spark, [str(tmp_path / "t.csv")], READINGS).collect()
    assert sorted(tuple(r)[:4] for r in found if r.n < 99) == sorted(rows[:-1])
    assert all(r.unreadable is None for r in found) and [r.name for r in found if r.n == 99] == [None]


def test_unreadable_rows_are_kept_apart_whole(spark, tmp_path):
    # Invented rows: text in number columns, a number with a letter, a fraction in a whole number, broken rows.
    bad = ["b,x,2,", "c,1,12.5 CR,", "d,1,1d,", "e,5.5,1,", "f,1,1,yesterday", "g,1", "h,1,2,,9"]
    good = ["a,1,2,2026-07-01T10:00:00.123456Z", "z,,,", "y,-3,1e3,", "y,-3,1e3,"]
    (tmp_path / "t.csv").write_text("\n".join(["name,n,x,at", *good, *bad]) + "\n")
    loaded, apart = deliveries.load(spark, [str(tmp_path / "t.csv")], READINGS, ["name"], str(tmp_path / "out"))
    assert loaded.schema == READINGS
    rows = sorted(tuple(r)[:3] for r in loaded.collect())
    assert rows == [("a", 1, 2.0), ("y", -3, 1000.0), ("y", -3, 1000.0), ("z", None, None)]
    assert loaded.where("name = 'a'").first().at.microsecond == 123456
    found = {r.row[9]: [(u.column, u.text) for u in r.unreadable] for r in apart.collect()}
    assert found == {"b": [("n", "x")], "c": [("x", "12.5 CR")], "d": [("x", "1d")], "e": [("n", "5.5")], "f": [("at", "yesterday")],
                     "g": [(None, "g,1")], "h": [(None, "h,1,2,,9")]}
    assert {r.delivery.rsplit("/", 1)[1] for r in apart.collect()} == {"t.csv"}


def test_unreadable_number_rejects_the_row_only(spark, tmp_path):
    # Invented upload with text in number columns, one of which may be missing.
    path = tmp_path / "requests.csv"
    inputs = [c for c in tables.REQUEST_INPUTS]
    row = lambda name, **changed: ",".join([name, *(str(changed.get(c, 1)) for c in inputs)])
    path.write_text("\n".join([",".join(["customer_id", *inputs]), row("x", total_calls_m6="abc"), row("u", data_usage_m7="lots"), row("y", total_calls_m6=7)]))
    rows = {r.customer_id: r for r in rq.validate(schema.read_uploaded_requests(spark, str(path))).collect()}
    assert {i: (r.total_calls_m6, r.status, r.reject_reason) for i, r in rows.items()} == {
        "x": (None, "rejected", "unreadable_value"), "u": (1.0, "rejected", "unreadable_value"), "y": (7.0, "accepted", None)}

"""The output store never overwrites and reads the newest finished attempt."""

import os

from churnlens.sources import store


def test_attempts_are_kept_and_newest_finished_wins(spark, tmp_path):
    path = str(tmp_path / "table")
    first = store.write_table(spark.createDataFrame([(1,)], "x int"), path)
    second = store.write_table(spark.createDataFrame([(2,)], "x int"), path)
    assert first != second and os.path.isdir(first) and os.path.isdir(second)
    assert [r.x for r in store.read_table(spark, path).collect()] == [2]
    # An attempt that never finished (no success marker) is ignored.
    os.makedirs(store.attempt_path(path))
    assert [r.x for r in store.read_table(spark, path).collect()] == [2]
    assert store.is_done(spark, path)
    assert not store.is_done(spark, str(tmp_path / "missing"))


def test_stage_table_computes_once(spark, tmp_path):
    path = str(tmp_path / "stage")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(7,)], "x int")

    assert store.stage_table(spark, build, path).collect()[0].x == 7
    assert store.stage_table(spark, build, path).collect()[0].x == 7
    assert len(calls) == 1


def test_versions_are_never_reused(spark, tmp_path):
    base = str(tmp_path / "current")
    assert store.latest_version(spark, base) == (0, None, 0)
    store.write_table(spark.createDataFrame([(1,)], "x int"), os.path.join(base, "v=1"))
    os.makedirs(os.path.join(base, "v=2"))  # a version whose write never finished
    n, path, highest = store.latest_version(spark, base)
    assert (n, highest) == (1, 2) and path.endswith("v=1")


def test_intermediate_tables_are_removed_on_request(spark):
    store.remove_intermediate_tables(spark)
    kept = store.write_table(spark.range(3), f"{store.output_root(spark)}/kept")
    made = [store.materialize(spark, spark.range(n), "numbers") for n in (1, 2)]
    assert [t.count() for t in made] == [1, 2]
    folders = list(store._intermediate)
    assert store.remove_intermediate_tables(spark) == 2 and store.remove_intermediate_tables(spark) == 0
    assert not any(store.exists(spark, f) for f in folders) and spark.read.parquet(kept).count() == 3


def test_tables_behind_a_result_go_when_it_is_written(spark):
    store.remove_intermediate_tables(spark)
    before = store.materialize(spark, spark.range(5), "numbers")

    def build():
        inner = store.materialize_alone(spark, lambda: store.materialize(spark, before, "more-numbers").where("id > 0"), "some-numbers")
        return inner.where("id > 1")

    found = store.materialize_alone(spark, build, "few-numbers")
    assert found.count() == 3 and before.count() == 5
    assert store.remove_intermediate_tables(spark) == 2

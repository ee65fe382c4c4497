"""Ring shards, fill-in-the-middle texts and hard negatives, on rows invented for these tests."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import fill_in_middle, hard_negatives, ring_shards


def shards_of(df, key="id", **kw):
    return ring_shards.with_shards(df, key, **kw).collect()


def check_slots(rows):
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    return [len(s) for s in by_shard.values()]


def test_shards_differ_by_one_row_at_most(spark):
    df = spark.range(5003).withColumns({"slot": F.lit("replaced"), "n": F.lit("kept"), "cell": F.col("id") % 3})
    rows = shards_of(df)
    sizes = check_slots(rows)
    assert len(sizes) == 24 and max(sizes) - min(sizes) == 1
    assert sorted(r.id for r in rows) == list(range(5003)) and {r.n for r in rows} == {"kept"}


def test_most_rows_stay_home_and_few_move(spark):
    df = spark.range(20_000)
    at = {n: {r.id: r.shard for r in shards_of(df, shards=n, headroom=h)} for n, h in ((24, 0.1), (25, 0.1))}
    moved = sum(at[24][i] != at[25][i] for i in range(20_000)) / 20_000
    assert moved < 0.15
    assert max(Counter(at[24].values()).values()) <= np.ceil(20_000 * 1.1 / 24)


def test_overflow_goes_to_the_next_shards_clockwise(spark):
    """Compares with rows that walk the ring one by one."""
    rows = spark.range(700).withColumn("cell", F.shiftright(F.shiftrightunsigned(F.xxhash64("id"), 1), 63 - ring_shards.CELL_BITS)).collect()
    nodes, cells = (t.collect() for t in ring_shards.ring(spark, 5, 4))
    nodes, home = sorted((n.node, n.shard) for n in nodes), {c.cell: (c.node, c.shard) for c in cells}
    assert len(home) == 1 << ring_shards.CELL_BITS
    for cell in (0, 777, nodes[3][0], nodes[3][0] + 1, (1 << ring_shards.CELL_BITS) - 1):
        assert home[cell] == next((n for n in nodes if n[0] >= cell), nodes[0])
    load, waiting = Counter(), []
    for r in sorted(rows, key=lambda r: r.cell):
        shard = home[r.cell][1]
        if load[shard] < 140:
            load[shard] += 1
        else:
            waiting.append(r)
    went, queue = Counter(), []
    for _ in range(2):
        for node, shard in nodes:
            queue += [r for r in waiting if home[r.cell][0] == node]
            waiting = [r for r in waiting if home[r.cell][0] != node]
            while queue and load[shard] < 140:
                queue.pop(0)
                load[shard] += 1
                went[shard] += 1
    assert not queue and set(load.values()) == {140}
    found = {r.id: r.shard for r in shards_of(spark.range(700), shards=5, virtual_nodes=4)}
    arrived = Counter(found[r.id] for r in rows if found[r.id] != home[r.cell][1])
    assert arrived == +went


def test_shards_of_odd_keys(spark, monkeypatch):
    monkeypatch.setattr(ring_shards, "GROUP_ROWS", 50)
    rows = [("hot",)] * 400 + [(None,)] * 100 + [(str(i),) for i in range(300)]
    sizes = check_slots(shards_of(spark.createDataFrame(rows, "shard string").withColumnRenamed("shard", "a b"), "a b", shards=7))
    assert sum(sizes) == 800 and max(sizes) - min(sizes) <= 1
    assert shards_of(spark.range(0)) == []
    assert {(r["shard"], r["slot"]) for r in shards_of(spark.range(1))} == {(0, 0)}


TEXTS = [None, "", "a", "plain words here", "naïve café 日本語🎉🎉 end", "has <P> inside", "<", "P><S", "<<M", "x>" * 50, "é" * 3000, "S>ab<P", "dup", "dup"]


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_fill_in_middle_equals_slicing_and_restores(spark, window, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "WINDOW", window)
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(300)] + [(None, "no key", "clash"), (3, TEXTS[3], "clash")]
    data = np.frombuffer("".join(t or "" for t in TEXTS).encode(), np.uint8)
    assert fill_in_middle.code_point_offsets(data, np.array([0, 5]))[0] == 0
    df = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    out = fill_in_middle.restore(fill_in_middle.transform(df, "doc_id")).collect()
    assert len(out) == len(rows)
    forms = Counter()
    for r in out:
        text = r.text or ""
        assert r.restored == text and r.n == len(text)
        h = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        p, m, s = text[:a], text[a:b], text[b:]
        if r.doc_id is None or not text or any(k in text for k in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", a, b - a, f"<S>{s}<P>{p}<M>{m}")
        else:
            expected = ("psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        forms[r.form] += 1
    assert len(forms) == 3
    assert fill_in_middle.restore(fill_in_middle.transform(df.limit(0), "doc_id")).count() == 0


def brute_force(rows, is_anchor):
    """All anchors against all rows, in plain Python integers."""
    ok = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows
          if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(ok[a][1], ok[b][1]))
    for a in filter(is_anchor, ok):
        ranked = sorted((-score(a, b), b) for b in ok if b != a)
        for p, i in [(s, b) for s, b in ranked if ok[b][0] == ok[a][0]][:5]:
            fits = [(s, b) for s, b in ranked if ok[b][0] != ok[a][0] and -50 * p <= -100 * s <= -95 * p]
            yield from ((a, i, rank, b, -p, -s) for rank, (s, b) in enumerate(fits[:3], 1))


@pytest.mark.parametrize("scale", [1, 3000, 200_000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(np.float32(scale * x)) for x in centres[i % 6] + rng.normal(size=8) / 2], i % 4) for i in range(400)]
    rows += [(i + 400, rows[i][1], rows[(i + 1) % 400][2]) for i in range(0, 60)]  # copies, some with another label
    rows += [(900, None, 1), (903, [None] * 8, 1), (906, [float("nan")] * 8, 2), (909, rows[0][1], None), (912, [0.0] * 8, 1), (915, rows[1][1][:5], 1)]
    df = spark.createDataFrame([*rows, rows[0]], "anchor bigint, x array<float>, y int")
    found = hard_negatives.mine(df, F.col("anchor") % 3 == 0, "anchor", "x", "y").collect()
    expected = list(brute_force(rows, lambda i: i % 3 == 0))
    assert len(expected) > 300 and sorted(map(tuple, found)) == sorted(expected)


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id bigint, embedding array<double>, label string"
    mine = lambda rows: hard_negatives.mine(spark.createDataFrame(rows, schema), F.lit(True)).collect()
    assert mine([]) == [] and mine([(1, [1.0], "a")]) == []
    assert [tuple(r) for r in mine([(1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (3, [0.75, 9.0], "b")])] == [
        (1, 2, 1, 3, 65536, 49152), (2, 1, 1, 3, 65536, 49152)]
    with pytest.raises(Exception, match="too large"):
        mine([(1, [1e12], "a"), (2, [1e12], "a")])

"""Vector links and search, language-model scores and source mixing."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import backoff_lm, source_mix, vector_dedup, vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    """Invented vectors: groups around centres, copies, and unusable ones."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = (centres[rng.integers(0, 40, 600)] + rng.normal(scale=0.25, size=(600, 16))).astype(np.float32).tolist()
    rows += [rows[5], rows[5], None, [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] + [1.0] * 15]
    return spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<float>")


def usable(vectors):
    rows = {r.vec_id: r.embedding for r in vectors.collect()}
    good = {i: v for i, v in rows.items() if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return rows, np.array(sorted(good)), np.array([good[i] for i in sorted(good)], float)


def test_vector_links_and_groups(vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 8)
    rows, ids, v = usable(vectors)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.9
    np.fill_diagonal(link, False)
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(vectors, recall=0.9999).collect()}
    assert found.keys() == rows.keys()
    assert sum(found[i].n_links == n for i, n in zip(ids, link.sum(1), strict=True)) >= 0.99 * len(ids)
    assert all(found[i].n_links <= n for i, n in zip(ids, link.sum(1), strict=True))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in rows.keys() - set(ids.tolist()))
    assert vector_dedup.near_duplicates(vectors.limit(0)).count() == 0


def test_vectors_travel_to_few_tables():
    """Each table of buckets moves all vectors, so their number sets what a large run takes of the disk."""
    for n, most in ((600_000, 12), (15_000_000, 35)):
        tables, projections = vector_dedup.tables_for(n, 0.9, 0.98)
        near = vector_dedup.agreement(math.sqrt(0.2)) ** projections
        assert tables <= most and 1 - (1 - near) ** tables >= 0.98


def test_vector_search_recall(vectors):
    _, ids, v = usable(vectors)
    found = vector_search.search(vectors, F.col("vec_id") % 7 == 0, k=10).collect()
    score, hits, wanted = v @ v.T, 0, 0
    np.fill_diagonal(score, -np.inf)
    for at, i in enumerate(ids):
        if i % 7 == 0:
            mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == i)
            best = set(ids[np.lexsort((ids, -score[at]))[:10]].tolist())
            hits, wanted = hits + len(best & {x[1] for x in mine}), wanted + 10
            assert [x[0] for x in mine] == list(range(1, 11))
            assert all(math.isclose(s, score[at, np.searchsorted(ids, j)], rel_tol=1e-9) for _, j, s in mine)
    assert hits >= 0.95 * wanted > 0
    assert vector_search.search(vectors.limit(0), F.lit(True)).count() == 0


def test_codes_leave_few_vectors_to_score():
    # Made-up vectors in all directions, among which the nearest ones stand out least.
    rng = np.random.default_rng(8)
    v, q = rng.normal(size=(4000, 64)), rng.normal(size=(50, 64))
    turn = vector_search.rotation(64)
    estimate, bound = vector_search.OneBitIndex(v, turn).estimate(q @ turn)
    score = q @ v.T
    assert (np.abs(estimate - score) <= bound).mean() > 0.99
    assert (estimate + bound >= np.sort(score, axis=1)[:, -20:-19]).mean() < 0.05


def test_language_model(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    fold = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in docs.collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    import re
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(lower)), None] for r in docs.collect()}
    counts = Counter(t for i, ts in tokens.items() if not fold[i] for t in ts)
    total = sum(counts.values())
    found = backoff_lm.scored_documents(spark, f"{data_root}/odd").collect()
    assert len(found) == len(tokens)
    for r in found:
        ts = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in ts)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold[r.doc_id], len(ts), sum(t in counts for t in ts), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)

    # Every pair of words is an arc, however rare the words are.
    arcs = Counter(p for i, ts in tokens.items() if not fold[i] for p in zip([None, *ts], ts, strict=False))
    left, kinds = Counter(), Counter(v for v, _ in arcs)
    single = lambda t: (counts[t] - 0.7 if t in counts else 0.7 * len(counts)) / total
    for v, w in arcs:
        left[v] += single(w)

    def weight(v, w):
        if (v, w) in arcs:
            return (arcs[v, w] - 0.7) / counts[v]
        return single(w) * (0.7 * kinds[v] / counts[v] / (1 - left[v]) if v in counts else 1)

    for r in found:
        ts = tokens[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(weight(v, w)) for v, w in zip([None, *ts], ts, strict=False)), rel_tol=1e-6)


def test_language_model_of_few_texts(spark):
    # Invented texts, fewer than there are parts; with nothing learned, every word is unknown.
    docs = spark.createDataFrame([(1, "a b c"), (2, None), (3, "a b x")], "doc_id bigint, text string")
    for held_out, known in ((F.lit(True), [0, 0, 0]), (F.lit(False), [4, 1, 4]), (F.col("doc_id") == 3, [4, 1, 3])):
        found = backoff_lm.score(docs, held_out).orderBy("doc_id").collect()
        assert [r.n_known for r in found] == known and all(math.isfinite(r.score) for r in found)


def test_automaton_weights_add_up():
    # Invented counts of (state, word) pairs among three words; the last one in a row is any unknown word.
    pairs = np.array([[3, 5, 0, 0], [0, 2, 0, 0], [0, 0, 0, 0]])
    count, n = np.array([4, 7, 2, 0]), 13
    lowest = 10 ** backoff_lm.lowest(count, n, 3)
    assert math.isclose(lowest.sum(), 1)
    failure = 10 ** backoff_lm.failure((pairs > 0).sum(1), (pairs > 0) @ count, n)
    for row, back in zip(pairs, failure, strict=True):
        weights = np.where(row > 0, row - backoff_lm.DISCOUNT, back * lowest) / max(row.sum(), 1)
        assert math.isclose(weights.sum(), 1)


def test_shortages_go_to_siblings_first():
    weights = {("a",): 0.5, ("b",): 0.5}
    room = {("a", "x", "1"): 10.0, ("a", "x", "2"): 100.0, ("b", "x", "1"): 100.0}
    assert source_mix.allocate(room, weights, 80) == {("a", "x", "1"): 10.0, ("a", "x", "2"): 30.0, ("b", "x", "1"): 40.0}
    assert source_mix.allocate(room, weights, 1000) == room


def test_mix_takes_prefixes_of_epochs(spark):
    # Invented documents: a scarce source, a rich one, nulls and an empty text.
    rows = [(i, "word " * 10, "en", "rich" if i % 10 else "scarce") for i in range(400)] + [(900, None, None, None), (901, "", "en", "rich")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    weights = {("rich",): 0.5, ("scarce",): 0.5}
    out = source_mix.mix(df, weights, F.col("source"), budget_share=0.5, max_epochs=3)
    words = {r.source: r.w for r in out.groupBy("source").agg(F.sum(source_mix.n_tokens("text")).alias("w")).collect()}
    assert words["scarce"] == 1000 and abs(words["rich"] - 1000) <= 10
    epochs = Counter((r.doc_id, r.epoch) for r in out.collect())
    assert max(epochs.values()) == 1 and {e for _, e in epochs} == {0, 1, 2}
    assert source_mix.mix(df, weights, F.col("source"), max_epochs=1).distinct().count() >= 400
    assert source_mix.mix(df.limit(0), weights, F.col("source")).count() == 0

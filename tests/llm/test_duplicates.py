"""Removal of repeated passages and near-duplicate documents, against brute force."""

import itertools
import random
import re

import pytest

from churnlens.llm import components, near_dedup, suffix_dedup, window_dedup

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: shared passages with other surroundings, copies, periodic texts, null and empty ones."""
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    passage, boiler = text(80), text(55)
    rows = [text(5), passage, text(30) + " " + passage + "\n" + text(9), None, "", "ab" * 200, "x" + "ab" * 90, "go " * 130, "go " * 60]
    rows += [text(rng.randint(0, 40)) + " " + boiler + " " + text(rng.randint(0, 40)) for _ in range(25)]
    rows += [rows[12], rows[12].upper(), rows[13] + " end", boiler[20:180], "a " * 3]
    data = [(i * 3 - 5, t, float(i)) for i, t in enumerate(rows)]
    rng.shuffle(data)
    return spark.createDataFrame(data, "doc_id int, text string, start double").repartition(3)


def repeated(docs, units, size=50):
    """For each document, whether each unit is in a window that starts in a smaller document."""
    rows, first = sorted((r.doc_id, units(r.text or "")) for r in docs.collect()), {}
    for key, u in rows:
        for i in range(len(u) - size + 1):
            first.setdefault(tuple(u[i:i + size]), key)
    for key, u in rows:
        gone = [False] * len(u)
        for i in range(len(u) - size + 1):
            if first[tuple(u[i:i + size])] < key:
                gone[i:i + size] = [True] * size
        yield key, u, gone


def test_byte_passages(docs):
    found = {r.doc_id: r for r in suffix_dedup.without_repeats(docs).collect()}
    for key, data, gone in repeated(docs, lambda t: t.encode()):
        assert bytes(found[key].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (found[key].n_bytes, found[key].n_removed) == (len(data), sum(gone))
        assert found[key].n_spans == sum(k for k, _ in itertools.groupby(gone))
        assert found[key].start is not None
    assert sum(r.n_removed > 0 for r in found.values()) > 20


def test_texts_are_exchanged_once(docs):
    """Other columns travel with the texts, in the exchange that both joins share."""
    kept = suffix_dedup.without_repeats(docs)
    kept.collect()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    # One for the entries of runs, one for the texts.
    assert plan.partition("Initial Plan")[0].count("ReusedExchange") == 2


def test_several_suffix_arrays_merge(docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD", 200)
    import numpy as np
    import pyarrow as pa
    text = b"0123456789" * 12
    table = pa.table({"doc": [[4, 2, 9]], "n": pa.array([[71, 31, 1]], pa.list_(pa.int8())), "payload": [text + text[5:85] + b"z" * 50]})
    hits = suffix_dedup.in_smaller_document(table)
    assert hits[:71].all() and not hits[71:].any() and len(hits) == 103 and hits.dtype == np.bool_


def test_word_passages(docs):
    found = {r.doc_id: r for r in window_dedup.without_repeats(docs).collect()}
    for key, words, gone in repeated(docs, lambda t: WORDS.findall(t.encode())):
        assert found[key].kept.encode() == b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (found[key].n_words, found[key].n_removed) == (len(words), sum(gone))
    assert sum(r.n_removed > 0 for r in found.values()) > 20


def test_empty_table(docs):
    for remove in (suffix_dedup.without_repeats, window_dedup.without_repeats, near_dedup.near_duplicates):
        assert remove(docs.limit(0)).count() == 0


def test_near_duplicates(spark):
    # Invented: a chain of texts in which neighbours share 95 % of their words, copies and strangers.
    rng = random.Random(8)
    text = [f"w{rng.randrange(9999)}" for _ in range(200)]
    rows = []
    for _ in range(12):
        rows.append(" ".join(text))
        at = rng.randrange(200)
        text[at] = "changed"
    rows += [rows[3], rows[3].upper() + "  ", None, "", "hi", "Hi", *(" ".join(f"s{rng.randrange(9999)}" for _ in range(60)) for _ in range(5))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id bigint, text string")
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in enumerate(rows) if (w := (t or "").lower().split())}
    group = {i: i for i in range(len(rows))}
    for _ in rows:
        for a, b in itertools.combinations(sets, 2):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_dedup.near_duplicates(df).collect()}
    assert {i: r.group_id for i, r in found.items()} == group
    assert all(r.kept == (r.group_id == i) for i, r in found.items()) and found[13].class_id == 3


def test_near_duplicates_that_repeat_a_line(spark):
    # Invented texts: each second one has ten more words, twenty times over.
    rows = []
    for i in range(8):
        words = [f"w{i}x{j}" for j in range(104)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + [f"line{i}x{j}" for j in range(10)] * 20))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: i - i % 2 for i in range(16)}


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 99), (100, 99)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_marked_rows_pass(spark, monkeypatch):
    rows, ids = spark.range(5000).withColumnRenamed("id", "doc_id"), spark.range(0, 5000, 50).withColumnRenamed("id", "doc_id")
    found = {r.doc_id for r in near_dedup.among(rows, ids).collect()}
    assert found >= set(range(0, 5000, 50)) and len(found) < 300
    assert near_dedup.among(rows, ids.limit(0)).count() == 0
    monkeypatch.setattr(near_dedup, "MOST_MARKS", 128)  # full bitmaps let others pass, but lose none
    assert {r.doc_id for r in near_dedup.among(rows, ids).collect()} >= set(range(0, 5000, 50))

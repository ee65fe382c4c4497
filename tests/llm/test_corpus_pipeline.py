"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

import os

import corpus_pipeline
from churnlens.sources import store

ENGLISH, GERMAN = "the cat and the dog went to the house with that thing", "der Hund und die Katze gingen nicht in das Haus"
COLUMNS = "doc_id bigint, text string, lang string, source string"


def test_missing_languages_are_filled_in(spark):
    rows = [(i, f"{ENGLISH if i % 2 else GERMAN} {i}", "en" if i % 2 else "de", "src1") for i in range(20)]
    rows += [(20, GERMAN, None, "src1"), (21, ENGLISH, None, "src1"), (22, "12 345", None, "src1"), (23, "xqxq 77", None, "src1"), (24, "xqxq 77", "en", "src1"), (25, "xqxq 77", "de", "src1")]
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, spark.createDataFrame(rows, COLUMNS), "").collect()}
    assert found == {r[0]: r[2] for r in rows[:20]} | {20: "de", 21: "en", 24: "en", 25: "de"}


def test_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None, "src1"), (2, GERMAN, None, "src1"), (3, "12 345", None, "src1")], COLUMNS)
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {(1, None), (2, None)}


def test_a_corpus_at_the_target_weights_stays_whole(spark):
    # 30 % crawl and 70 % curated, each with 55 % English and 15 % of each other language.
    rows = [(source, lang) for source, n in (("src0", 3), ("src1", 7)) for lang, m in (("en", 11), ("de", 3), ("fr", 3), ("es", 3)) for _ in range(n * m)]
    docs = spark.createDataFrame([(i, "word " * 10, lang, source) for i, (source, lang) in enumerate(rows)], COLUMNS)
    found = corpus_pipeline.mixed_to_weights(spark, docs, "").collect()
    assert sorted((r.doc_id, r.epoch) for r in found) == [(i, 0) for i in range(len(rows))]


def test_a_scarce_crawl_repeats(spark):
    docs = spark.createDataFrame([(i, "word " * 10, "en", "src0" if i % 10 == 0 else "src1") for i in range(400)], COLUMNS)
    found = [r.source for r in corpus_pipeline.mixed_to_weights(spark, docs, "").collect()]
    assert abs(len(found) - 400) <= 2 and abs(found.count("src0") - 120) <= 1


def test_each_stage_keeps_columns_of_any_name(spark):
    # Extra columns that carry names used inside the stages.
    clashes = ["score", "lang_pred", "ambiguous", "kept", "n_removed", "end", "full", "rest", "epoch"]
    rows = [(i, f"{ENGLISH} number {i} " * 3, "en", "src1") for i in range(12)]
    docs = spark.createDataFrame([(*r, *([7.5] * len(clashes))) for r in rows], ", ".join([COLUMNS, *(f"`{c}` double" for c in clashes)]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert [c for c in docs.columns if c != "epoch"] == [c for c in out.columns if c != "epoch"], name
        assert all(r[c] == 7.5 for r in out.collect() for c in clashes if c != "epoch"), name
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_one_document_of_each_group_stays(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(3, words), (5, words + " more"), (4, words.upper()), (7, "something else"), (8, None), (9, ""), (None, "no id"), (7, "something else")]
    docs = spark.createDataFrame([(i, t, "en", "src1") for i, t in rows], COLUMNS)
    found = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((str(r.doc_id) for r in found)) == ["3", "7", "7", "8", "9", "None"]


def test_whole_pipeline(spark, tmp_path):
    """Copies and repeated passages go, other documents reach their token ids whole."""
    from churnlens.llm import byte_bpe
    passage = " ".join(f"passage{i}" for i in range(40))
    short = ENGLISH[:37]  # too short to count as a repeated passage
    texts = [f"{short} {i} " + " ".join(f"own{i}x{j}" for j in range(30)) for i in range(10)]
    texts += [texts[0], texts[1] + " !", f"{short} first {passage}", f"{passage} {GERMAN} second " + " ".join(f"last{j}" for j in range(30)), "123", None]
    docs = spark.createDataFrame([(i, t, None if i == 2 else "en", "src1", len(t or "")) for i, t in enumerate(texts)], COLUMNS + ", n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    found = {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode(out, path).collect()}
    assert set(found) == {*range(10), 12, 13}
    assert found[0] == texts[0] and found[12] == texts[12]
    assert "passage20" not in found[13] and "last29" in found[13]


def test_only_a_list_is_left_of_the_search_for_near_duplicates(spark):
    store.remove_intermediate_tables(spark)
    docs = spark.createDataFrame([(i, f"{ENGLISH} {i // 2} " * 5, "en", "src1") for i in range(10)], COLUMNS)
    assert corpus_pipeline.one_of_each_group(spark, docs, "").count() < 10
    assert store.remove_intermediate_tables(spark) == 1

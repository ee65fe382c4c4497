"""Byte-level BPE, token counts and language identification."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from churnlens.llm import byte_bpe, language_id, token_counts

# Texts invented for these tests, with the odd cases: null, empty, runs, other scripts, no white space.
TEXTS = [None, "", " ", "a", "aaaaaaa bb\n\n\n  cc", "it's 12345 o'clock!!", "naïve café Ärger", "日本語🎉🎉", "<|endoftext|></s>",
         "=" * 3001, "x" * 5000, "one two, three " * 700, "é" * 900 + " and " + "$$$ " * 300]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "clash") for i, t in enumerate([*TEXTS, TEXTS[4]])]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_equals_tiktoken_and_decodes(texts, folder):
    import tiktoken

    path = os.path.join(folder, byte_bpe.RANK_FILE)
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path)) if t}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.decode(byte_bpe.encode(texts, path), path).collect()
    assert len(out) == len(TEXTS) + 1
    for row in out:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_merge_that_lowers_the_rank_keeps_word_order():
    # An invented vocabulary in which "abc" (256 + 0) ranks below "ab" and has no other way to form.
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"ab", b"ca"]
    table = byte_bpe.MergeTable(tokens)
    import regex
    words = ["abcabc", "ababc", "cab", "abcab"]
    ids, bounds = table.encode(words, regex.compile(r"\w+"))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [table.encode_word(w.encode()) for w in words]


@pytest.mark.parametrize("chunk,overlap", [(50_000, 500), (300, 20)])
def test_token_counts_equal_the_library(texts, folder, chunk, overlap):
    import sentencepiece

    path = os.path.join(folder, token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in token_counts.with_token_counts(texts, path, chunk=chunk, overlap=overlap).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text[:30]


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = language_id.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_odd_texts(spark):
    # Invented texts of two languages, and texts without letters.
    rows = [(1, "the cat and the dog and the house", "en"), (2, "der Hund und die Katze und das Haus", "de"), (3, None, "en"), (4, "12 %%% 34", None), (5, "", "de")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumnRenamed("doc_id", "score")
    found = {r.text: r for r in language_id.with_language(df, language_id.fit(df)).collect()}
    assert found[rows[0][1]].lang_pred == "en" and found[rows[1][1]].lang_pred == "de"
    assert {found[t].lang_pred for t in (None, "12 %%% 34", "")} == {"und"}
    assert language_id.with_language(df, language_id.fit(df.limit(0))).count() == 5


def test_many_languages_have_distant_codewords():
    code = language_id.codewords(12)
    assert min((code[i] != code[j]).sum() for i in range(12) for j in range(i)) >= code.shape[1] // 4


def test_language_of_many_texts_takes_little_memory():
    model = language_id.OutputCodes(list("abcdefg"), np.random.default_rng(0).random((7, language_id.SLOTS)))
    texts = pa.array([" made up for this test " * 200] * 500)
    tracemalloc.start()
    found = language_id.predicted(model, texts, pa.array([True] * 500))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 500 and len(set(found.field("score").to_pylist())) == 1
    assert peak < 50 << 20

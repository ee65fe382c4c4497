"""Prepare a document corpus for training, from raw documents to token ids.

Each stage takes the documents that the one before it kept and returns a
DataFrame; run() writes every stage's result as Parquet and hands it on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import byte_bpe, language_id, near_dedup, source_mix, suffix_dedup
from churnlens.sources import store


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in missing languages and keep documents whose language can be told.

    Texts without letters go, and those without a language of their own that lie
    between two. If no document has a language, there is none to fill in.
    """
    # The classifier adds columns, which must not replace any of the documents'.
    own = {c: f"{c}__own" for c in docs.columns if c in ("lang_pred", "score", "ambiguous")}
    found = language_id.with_language(docs.withColumnsRenamed(own), language_id.fit(docs))
    told = found.where((F.col("score") > 0) & (F.col("lang").isNotNull() | ~F.col("ambiguous")))
    told = told.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(language_id.UNDETERMINED))))
    return told.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. A document without an id stays.

    The tables of the search are as large as the corpus and go before the next stage needs the disk."""
    others = store.materialize_alone(spark, lambda: near_dedup.near_duplicates(docs).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat from an earlier document. A character that a cut splits goes as a
    whole. If there is a column n_chars, it follows."""
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.regexp_replace(F.make_valid_utf8(text), "�", ""))
    own = {c: f"{c}__own" for c in docs.columns if c in ("kept", "n_bytes", "n_removed", "n_spans")}
    cut = suffix_dedup.without_repeats(docs.withColumnsRenamed(own)).withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many words as there are, at the target weights. Scarce branches repeat, with their
    number of `epoch`, and documents go only where a branch has more than its weight."""
    return source_mix.mix(docs, source_mix.TARGET_WEIGHTS, source_mix.corpus_domain())


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in each of its epochs, ready for training."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.encode(docs, ranks, keep=["doc_id", "lang", "source", "epoch"]).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_to_weights),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

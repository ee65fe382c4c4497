"""Remove word passages that repeat from an earlier document, by recompression.

Words are replaced by ever longer symbols in rounds: first short runs of one
word, then pairs of neighbours. Which pairs join depends on the two symbols
alone, and a symbol's name is a hash of its parts, so a round names runs and
pairs alike in all documents of the corpus without an exchange. Equal passages
therefore have the same symbols inside, whatever stands around them. A shared
symbol reveals a possible repeat, and the names of whole windows verify it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks, repeats

WINDOW = 50
#: Words that a symbol has at most after the run round and after each pair round.
RUN_WORDS, PAIR_WORDS = 4, (6, 8)
#: What stands outside a window can change the symbols in this many words at either end:
#: a round looks as far as the symbols before it reach.
EDGE = (RUN_WORDS + 1) + RUN_WORDS + PAIR_WORDS[0]
#: Inside, at least one symbol starts in this many words and ends in time.
INNER = WINDOW - 2 * EDGE - PAIR_WORDS[-1] + 1
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_CODES = blocks.mix(np.arange(1, 257, dtype=np.uint64))


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, first and end offset of each word in them, and the texts' bounds in words."""
    data, bounds = blocks.utf8(column)
    space = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(~space & (np.r_[True, space[:-1]][:len(data)] | edge[:-1]))
    ends = np.flatnonzero(~space & (np.r_[space[1:], True][:len(data)] | edge[1:])) + 1
    return data, starts, ends, np.searchsorted(starts, bounds)


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for each word, and the texts' bounds in words."""
    data, starts, ends, bounds = words(column)
    return repeats.Fingerprints(BYTE_CODES[data])(starts, ends), bounds


def symbols(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and name of every symbol after all rounds."""
    n = len(codes)
    first = np.zeros(n, bool)
    first[bounds[:-1][bounds[:-1] < n]] = True
    start, name = np.arange(n), codes
    # Runs of one word, where they are short enough to be seen whole.
    new = first | np.r_[True, codes[1:] != codes[:-1]][:n]
    heads = np.flatnonzero(new)
    size = np.diff(np.r_[heads, n])
    short = (size > 1) & (size <= RUN_WORDS)
    keep = new | ~np.repeat(short, size)
    name = np.where(np.repeat(short, size), blocks.mix(codes + np.repeat(size, size).astype(np.uint64)), codes)[keep]
    start = start[keep]
    for number, most in enumerate(PAIR_WORDS):
        stop = np.r_[start[1:], n]
        left = (blocks.mix(name + np.uint64(number + 1)) >> np.uint64(63)) == 0
        joins = left[:-1] & ~left[1:] & ~first[start[1:]] & (stop[1:] - start[:-1] <= most)
        at = np.flatnonzero(joins)
        name = name.copy()
        name[at] = blocks.mix(name[at] * repeats.BASE + name[at + 1])
        keep = np.ones(len(start), bool)
        keep[at + 1] = False
        start, name = start[keep], name[keep]
    return start, name


def codes_and_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes, bounds = word_codes(column)
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return codes, bounds, codes[:0]
    named = np.full(len(codes), repeats.TOP)
    start, name = symbols(codes, bounds)
    named[start] = name
    return codes, bounds, repeats.sliding_min(named[EDGE:], INNER)[:n]


def window_names(column: pa.Array, text: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, bounds = word_codes(column)
    names = repeats.Fingerprints(codes).windows(WINDOW)[blocks.ranges(bounds[text] + start, n)]
    return names.astype("<u8").view(np.uint8), 8 * np.r_[0, np.cumsum(n)]


def in_smaller_document(table: pa.Table) -> np.ndarray:
    """For every window of the passages of one part: does it stand in a smaller document?"""
    doc = np.repeat(repeats.flat(table["doc"]), repeats.flat(table["n"]))
    name = np.concatenate([blocks.utf8(c)[0] for c in table["payload"].chunks]).view("<u8")
    _, number = np.unique(name, return_inverse=True)
    smallest = np.full(len(name), np.iinfo(np.int64).max)
    np.minimum.at(smallest, number, doc)
    return smallest[number] < doc


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add kept (string: the remaining words, joined by one space), n_words and n_removed.

    A word goes if a window of 50 words that covers it also starts in a row with
    a smaller `key`; windows are judged on the input. Words are what ASCII white
    space separates. All columns are returned; older ones of the new names are
    replaced. The key is unique and not null. A null text has no words.
    """
    def cut(texts: pa.Array, start: pa.Array, n: pa.Array) -> list[pa.Array]:
        data, starts, ends, bounds = words(texts)
        gone = repeats.covered(bounds, start, n, WINDOW)
        # Each kept word takes one more byte for a space; the last of a text gives it back.
        size = np.where(gone, 0, ends - starts + 1)
        stops = np.r_[0, np.cumsum(size)]
        joined = np.r_[data, np.uint8(0x20)][blocks.ranges(starts, size)]
        joined[stops[1:][~gone] - 1] = 0x20
        limits = stops[bounds]
        some = np.diff(limits) > 0
        stay = np.ones(len(joined), bool)
        stay[limits[1:][some] - 1] = False
        kept = blocks.strings(joined[stay], limits - np.r_[0, np.cumsum(some)], pa.string())
        return [kept, pa.array(np.diff(bounds)), pa.array(np.diff(np.r_[0, np.cumsum(gone)][bounds]))]

    return repeats.without_repeated(docs, text, key, WINDOW, {"kept": "string", "n_words": "bigint", "n_removed": "bigint"}, cut,
                                    codes_and_keys=codes_and_keys, payload=window_names, repeated=in_smaller_document)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the word passages of earlier ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

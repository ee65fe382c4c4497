"""Remove byte passages that repeat from an earlier document, with suffix arrays.

Passages that may be equal meet in one part, where suffix arrays of bounded
size sort all their suffixes (Larsson-Sadakane refinement: ranks of doubled
prefixes, only tied groups are sorted again). Common prefix lengths after
Kasai, carried on along all passages at once, cut the sorted suffixes into
groups of equal windows. The sorted windows of different arrays are merged by
binary search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks, repeats

WINDOW = 50
#: Bytes whose smallest hash is the key of a window.
GRAM = 20
#: Suffixes in one array.
SHARD = 1 << 20
BYTE_CODES = blocks.mix(np.arange(1, 257, dtype=np.uint64))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of `text`, with symbols from 0 to 511, in the order of their suffixes."""
    n, h = len(text), 6
    padded = np.r_[text, np.zeros(h, text.dtype)].astype(np.int64)
    key = np.zeros(n, np.int64)
    for i in range(h):
        key = key << 9 | padded[i:i + n]
    order = np.argsort(key)
    key = key[order]
    rank, slot = np.zeros(n + 1, np.int64), np.arange(n)
    while True:
        # A group of equal suffixes is known by its first slot; past the end of the text lies rank 0.
        new = np.r_[True, key[1:] != key[:-1]] if len(key) else np.empty(0, bool)
        rank[order[slot]] = np.maximum.accumulate(np.where(new, slot, 0)) + 1
        tied = ~(new & np.r_[new[1:], True]) if len(key) else new
        slot = slot[tied]
        if not len(slot):
            return order
        members = order[slot]
        key = rank[members] * (n + 2) + rank[np.minimum(members + h, n)]
        by_key = np.argsort(key)
        order[slot], key = members[by_key], key[by_key]
        h *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, heads: np.ndarray, sizes: np.ndarray, limit: int) -> np.ndarray:
    """Length, up to `limit`, of the prefix that each suffix shares with the one before it in `order`.

    The next suffix of a passage shares at least one symbol less than the last
    did; all passages (heads, sizes) take this step together."""
    previous = np.full(len(text), -1)
    previous[order[1:]] = order[:-1]
    shared, length = np.zeros(len(text), np.int64), np.zeros(len(heads), np.int64)
    padded = np.r_[text, np.arange(-1, -limit - 2, -1)]
    by_size = np.argsort(-sizes, kind="stable")
    heads, longest = heads[by_size], int(sizes.max(initial=0))
    # How many passages have a symbol at each step.
    lives = len(sizes) - np.cumsum(np.bincount(sizes, minlength=longest + 1))
    for step in range(longest):
        live = int(lives[step])
        at = heads[:live] + step
        before = previous[at]
        now = np.where(before < 0, 0, np.maximum(length[:live] - 1, 0))
        grow = np.flatnonzero(before >= 0)
        while len(grow):
            grow = grow[(now[grow] < limit) & (padded[at[grow] + now[grow]] == padded[before[grow] + now[grow]])]
            now[grow] += 1
        length[:live] = shared[at] = now
    return shared


def sorted_windows(data: np.ndarray, bounds: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct windows of some passages in order, the smallest document of each, and for
    every window of every passage its number among them."""
    sizes = np.diff(bounds)
    # Each passage ends with a symbol of its own kind, so that no window leaves it.
    heads = bounds[:-1] + np.arange(len(sizes))
    text = np.zeros(len(data) + len(sizes), np.int64)
    text[blocks.ranges(heads, sizes)] = data.astype(np.int64) + 1
    order = suffix_array(text)
    shared = common_prefixes(text, order, heads, sizes, WINDOW)
    owner = np.full(len(text), -1)
    owner[blocks.ranges(heads, sizes - WINDOW + 1)] = np.repeat(np.arange(len(sizes)), sizes - WINDOW + 1)
    # Suffixes that are no whole window can't stand between two equal ones.
    order = order[owner[order] >= 0]
    new = shared[order] < WINDOW
    new[:1] = True
    number = np.empty(len(text), np.int64)
    number[order] = np.cumsum(new) - 1
    first = order[new]
    strings = (text[first[:, None] + np.arange(WINDOW)] - 1).astype(np.uint8).view(f"S{WINDOW}")[:, 0]
    smallest = np.minimum.reduceat(doc[owner[order]], np.flatnonzero(new))
    return strings, smallest, number[owner >= 0]


def in_smaller_document(table: pa.Table) -> np.ndarray:
    """For every window of the passages of one part: does it stand in a smaller document?"""
    doc = repeats.flat(table["doc"]).astype(np.int64)
    n = repeats.flat(table["n"]).astype(np.int64)
    data = np.concatenate([blocks.utf8(c)[0] for c in table["payload"].chunks])
    bounds = np.r_[0, np.cumsum(n - 1 + WINDOW)]
    cuts = np.unique(np.r_[np.searchsorted(bounds, np.arange(0, bounds[-1], SHARD)), len(n)])
    shards = [sorted_windows(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], doc[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    found = []
    for i, (strings, own, number) in enumerate(shards):
        smallest = own.copy()
        for j, (others, theirs, _) in enumerate(shards):
            if i != j:
                at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
                smallest = np.minimum(smallest, np.where(others[at] == strings, theirs[at], smallest))
        found.append(smallest[number])
    return np.concatenate(found) < np.repeat(doc, n)


def codes_and_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = blocks.utf8(column)
    codes = BYTE_CODES[data]
    grams = repeats.Fingerprints(codes).windows(GRAM)
    return codes, bounds, repeats.sliding_min(grams, WINDOW - GRAM + 1) if len(codes) >= WINDOW else grams[:0]


def passages(column: pa.Array, text: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = blocks.utf8(column)
    size = n - 1 + WINDOW
    return data[blocks.ranges(bounds[text] + start, size)], np.r_[0, np.cumsum(size)]


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add kept (binary: the text's remaining bytes), n_bytes, n_removed and n_spans.

    A byte goes if a 50-byte string that covers it also starts in a row with a
    smaller `key`; strings are judged on the input. All columns are returned;
    older ones of the new names are replaced. The key is unique and not null. A
    null text counts as empty. Texts under 50 bytes stay as they are, and so
    does a passage that repeats inside one text only.
    """
    def cut(texts: pa.Array, start: pa.Array, n: pa.Array) -> list[pa.Array]:
        data, bounds = blocks.utf8(texts)
        gone = repeats.covered(bounds, start, n, WINDOW)
        removed = np.r_[0, np.cumsum(gone)][bounds]
        # A removed run opens after a kept byte and at the start of a text.
        opens = gone & ~np.r_[False, gone[:-1]]
        heads = bounds[:-1][np.diff(bounds) > 0]
        opens[heads] = gone[heads]
        spans = np.r_[0, np.cumsum(opens)][bounds]
        return [blocks.strings(data[~gone], bounds - removed, pa.binary()), *(pa.array(np.diff(x)) for x in (bounds, removed, spans))]

    return repeats.without_repeated(docs, text, key, WINDOW, {"kept": "binary", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint"}, cut,
                                    codes_and_keys=codes_and_keys, payload=passages, repeated=in_smaller_document)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

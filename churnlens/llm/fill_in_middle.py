"""Fill-in-the-middle training texts by displacement scatter.

A text is cut into prefix, middle and suffix, which change places between markers.
For all texts of a block at once, the bytes are scanned for the cuts, and difference
arrays record where the way from a byte's old place to its new one changes. Their
running sum sends every byte to its place. Restoring finds the markers and gathers
the bytes back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = 3  # bytes of each marker
BLOCK_BYTES = 8 << 20
#: Bytes that the number arrays cover at a time, however long a text is.
WINDOW = 1 << 20


def code_points_before(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many code points start before each of the rising byte offsets."""
    found, scanned = np.zeros(len(offsets), np.int64), 0
    for low in range(0, len(data), WINDOW):
        starts = low + np.flatnonzero(data[low:low + WINDOW] & 0xC0 != 0x80)
        a, b = np.searchsorted(offsets, [low, low + WINDOW])
        found[a:b] = scanned + np.searchsorted(starts, offsets[a:b])
        scanned += len(starts)
    found[np.searchsorted(offsets, len(data)):] = scanned
    return found


def code_point_offsets(data: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Where the code points with these rising numbers (from 0) start; behind the last one, the end."""
    found, scanned = np.full(len(numbers), len(data)), 0
    for low in range(0, len(data), WINDOW):
        starts = low + np.flatnonzero(data[low:low + WINDOW] & 0xC0 != 0x80)
        a, b = np.searchsorted(numbers, [scanned, scanned + len(starts)])
        found[a:b] = starts[numbers[a:b] - scanned]
        scanned += len(starts)
    return found


def moves(starts: np.ndarray, shifts: np.ndarray, size: int):
    """For each window of bytes, where it begins and the shift of each byte in it. The
    bytes from starts[i] on (in rising order) move by shifts[i]."""
    change = np.diff(shifts, prepend=0)
    for low in range(0, size, WINDOW):
        high = min(size, low + WINDOW)
        a, b = np.searchsorted(starts, [low, high])
        steps = np.zeros(high - low, np.int64)
        np.add.at(steps, starts[a:b] - low, change[a:b])
        steps[0] += shifts[a - 1] if a else 0
        yield low, np.cumsum(steps)


def arrangement(lengths: np.ndarray, plain: np.ndarray, suffix_first: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix begin in each output; `lengths` has theirs, a row each."""
    p, m, s = lengths.T
    at = np.stack([np.where(suffix_first, 2 * MARK + s, MARK), 3 * MARK + p + s, np.where(suffix_first, MARK, 2 * MARK + p)], 1)
    return np.where(plain[:, None], np.stack([0 * p, p, p + m], 1), at)


def scatter(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The outputs of all texts, as flat bytes and bounds. cuts: where middle and suffix begin."""
    plain, suffix_first = form == "plain", form == "spm"
    begins = np.concatenate([bounds[:-1, None], cuts], 1)
    lengths = np.diff(np.concatenate([begins, bounds[1:, None]], 1))
    out_bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) + np.where(plain, 0, 3 * MARK))])
    places = out_bounds[:-1, None] + arrangement(lengths, plain, suffix_first)
    out = np.empty(out_bounds[-1], np.uint8)
    for low, shift in moves(begins.ravel(), (places - begins).ravel(), len(data)):
        out[low + np.arange(len(shift)) + shift] = data[low:low + len(shift)]
    for part, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
        for i, byte in enumerate(mark.encode()):
            out[places[~plain, part] - MARK + i] = byte
    return out, out_bounds


def gather(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that outputs were made from, as flat bytes and bounds."""
    plain, suffix_first = form == "plain", form == "spm"
    marked = np.flatnonzero(~plain)
    places = np.repeat(bounds[:-1, None], 3, 1)
    for part, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
        a, b, c = mark.encode()
        at = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c))
        # A marker stands once in each marked output; what looks like one across two outputs doesn't count.
        owner = np.searchsorted(bounds, at, side="right") - 1
        at = at[~plain[owner] & (at + MARK <= bounds[owner + 1])]
        places[marked, part] = at + MARK
    p, m, s = places.T
    end = bounds[1:]
    lengths = np.stack([np.where(suffix_first, m, s) - MARK - p, end - m, np.where(suffix_first, p, m) - MARK - s], 1)
    lengths = np.where(plain[:, None], np.stack([np.diff(bounds), 0 * p, 0 * p], 1), lengths)
    text_bounds = np.concatenate([[0], np.cumsum(lengths.sum(1))])
    begins = text_bounds[:-1, None] + np.cumsum(lengths, 1) - lengths
    text = np.empty(text_bounds[-1], np.uint8)
    for low, shift in moves(begins.ravel(), (places - begins).ravel(), len(text)):
        text[low:low + len(shift)] = data[low + np.arange(len(shift)) + shift]
    return text, text_bounds


def _map_texts(df: DataFrame, column: str, new: str, kept: list[str], extra: list[str], run) -> DataFrame:
    """The columns `kept` and the text column `new` that run(bytes, bounds, batch) gives as bytes
    and bounds for the texts of `column`; it may also read the columns `extra`."""
    kept = [c for c in kept if c != new]
    rows = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{column}`").alias("__text"), *(F.col(c) for c in extra))
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept), f"`{new}` string"])

    def apply(batches):
        for batch in blocks.by_size(batches, "__text", BLOCK_BYTES):
            out = blocks.strings(*run(*blocks.utf8(batch.column("__text")), batch), pa.large_string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], out.cast(pa.string())], [*kept, new])

    return rows.mapInArrow(apply, schema)


def draws(key: Column) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that the key decides."""
    digest = F.sha2(F.concat(F.lit("1:"), key.cast("string")), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def transform(df: DataFrame, key: str, text: str = "text", marked_percent: int = 90, suffix_first_percent: int = 20,
              keep: list[str] | None = None) -> DataFrame:
    """Add n, form, prefix_chars, middle_chars and output to the columns `keep` (all by default).

    The key (not null) draws two cuts between the text's n code points and its form: psm
    is prefix, suffix, middle, each behind its marker; spm is suffix, prefix, middle;
    plain is the text itself, for the rest, for empty or null texts and for those that
    hold a marker. In plain rows prefix_chars and middle_chars are null. A null key
    leaves its row plain. Columns with these names are replaced, other columns stay.
    """
    own = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in (df.columns if keep is None else keep) if c not in own]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    n = F.char_length(whole).cast("long")
    h = draws(F.col(f"`{key}`"))
    usable = (n > 0) & ~whole.contains(PREFIX) & ~whole.contains(SUFFIX) & ~whole.contains(MIDDLE) & (h[2] % 100 < marked_percent)
    form = F.when(F.coalesce(usable, F.lit(False)), F.when(h[3] % 100 < suffix_first_percent, "spm").otherwise("psm")).otherwise("plain")
    rows = df.select(*(F.col(f"`{c}`") for c in kept), whole.alias("__whole"), n.alias("n"), form.alias("form"), form.alias("__form"),
                     *((h[i] % (n + 1)).alias(f"__cut{i}") for i in (0, 1)))
    marked = F.col("form") != "plain"
    rows = rows.withColumns({"__prefix": F.when(marked, F.least("__cut0", "__cut1")).otherwise(0), "__to": F.when(marked, F.greatest("__cut0", "__cut1")).otherwise(0)})
    rows = rows.withColumns({"prefix_chars": F.when(marked, F.col("__prefix")), "middle_chars": F.when(marked, F.col("__to") - F.col("__prefix"))})

    def run(data, bounds, batch):
        units = np.stack([batch.column(c).to_numpy() for c in ("__prefix", "__to")], 1)
        cuts = code_point_offsets(data, (code_points_before(data, bounds[:-1])[:, None] + units).ravel())
        return scatter(data, bounds, cuts.reshape(-1, 2), batch.column("__form").to_numpy(zero_copy_only=False))

    return _map_texts(rows, "__whole", "output", [*kept, *own[:4]], ["__form", "__prefix", "__to"], run)


def restore(df: DataFrame, output: str = "output", form: str = "form", restored: str = "restored", keep: list[str] | None = None) -> DataFrame:
    """Add the text that transform() made `output` from, exactly, to the columns `keep` (all by
    default). A null text comes back empty."""
    return _map_texts(df.withColumn("__form", F.col(form)), output, restored, df.columns if keep is None else keep, ["__form"],
                      lambda data, bounds, batch: gather(data, bounds, batch.column("__form").to_numpy(zero_copy_only=False)))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text and of the text restored from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    made = transform(docs, "doc_id", keep=["doc_id"]).withColumn("output_sha256", F.sha2("output", 256))
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return restore(made, keep=columns).select(*columns, F.sha2("restored", 256).alias("restored_sha256"))

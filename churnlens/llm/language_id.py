"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier for each
bit tells the languages with +1 from those with -1 by the byte trigrams of a
text; it is fitted from trigram counts over all training texts. Decoding
weighs the logistic loss of every bit by how well that bit separates the
training languages, and takes the language with the smallest loss. A text
whose two best languages lie close together is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks

SLOTS = 1 << 16
#: Small blocks stay in the processor's cache: each trigram looks up a weight for every bit.
BLOCK_BYTES = 1 << 17
UNDETERMINED = "und"
NEW = ["lang_pred", "score", "ambiguous"]
#: Loss gap between the two best languages below which a text is ambiguous.
AMBIGUOUS_GAP = 0.1
SHARPNESS = 5.0
#: Bytes of letters stay, all else separates words.
LETTERS = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


def prepared(text: str):
    """Lower-cased text between two spaces, so that every letter is in a trigram."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" "))


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of the trigram at every byte (SLOTS where it would leave the text), and the texts' bounds."""
    data, bounds = blocks.utf8(column)
    data = LETTERS[data].astype(np.uint32)
    slot = np.full(len(data), SLOTS, np.int64)
    if len(data) > 2:
        slot[:-2] = ((data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761)) >> np.uint32(16)
        slot[bounds[1:] - 1] = slot[bounds[1:] - 2] = SLOTS
    return slot, bounds


def codewords(n: int, seed: int = 17) -> np.ndarray:
    """n codewords of +1 and -1. Up to six languages get every split in two;
    more get the random code whose closest words differ most among 200."""
    if n <= 6:
        return np.array([(1, *signs) for signs in product((1, -1), repeat=n - 1)][1:] or [(1,) * n]).T
    rng, best = np.random.default_rng(seed), (-1, None)
    for _ in range(200):
        code = rng.choice((-1, 1), (n, 10 * int(np.ceil(np.log2(n)))))
        code = code[:, np.abs(code.sum(0)) < n]
        apart = (code.shape[1] - code @ code.T) // 2 + np.eye(n, dtype=int) * code.shape[1]
        best = max(best, (int(apart.min()), code), key=lambda x: x[0])
    return best[1]


class OutputCodes:
    """The fitted bit classifiers. counts: trigram slots of each language, languages x SLOTS."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * SLOTS)
        self.code = codewords(len(languages))
        plus, minus = self.code.T > 0, self.code.T < 0
        side = lambda members: np.stack([share[m].mean(0) if m.any() else share.mean(0) for m in members], 1)
        odds = np.log(side(plus) / side(minus))
        # What each language gives on average, bit by bit: the scale and the reliability of the bits.
        apart = np.maximum((share @ odds) * self.code, 0)
        scale = np.maximum(apart.mean(0), 1e-9)
        self.weights = np.vstack([odds / scale, np.zeros(odds.shape[1])]).astype(np.float32)
        self.reliability = (apart.min(0) + 0.1 * scale) / (apart.min(0) + 0.1 * scale).sum()

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, score from 0 to 1 and loss gap to the next language. Texts hold two bytes or more."""
        slot, bounds = trigrams(texts)
        margin = np.add.reduceat(self.weights[slot], bounds[:-1]) / np.maximum(np.diff(bounds) - 2, 1)[:, None]
        loss = np.logaddexp(0, -2 * margin[:, None, :] * self.code) @ self.reliability
        best = loss.argmin(1)
        chance = np.exp(-SHARPNESS * (loss - loss.min(1, keepdims=True)))
        ordered = np.sort(loss, 1)
        gap = ordered[:, 1] - ordered[:, 0] if loss.shape[1] > 1 else np.full(len(loss), np.inf)
        return best, 1 / chance.sum(1), gap


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> OutputCodes:
    """Fit on all rows with a text and a language. What reaches the driver is
    one count for each language and trigram slot, however many rows there are."""
    def count(batches):
        found: dict[str, np.ndarray] = {}
        for batch in blocks.by_size(batches, "text", BLOCK_BYTES):
            for name in batch.column("lang").unique().to_pylist():
                slot, _ = trigrams(batch.filter(pc.equal(batch.column("lang"), name)).column("text"))
                found[name] = found.get(name, 0) + np.bincount(slot, minlength=SLOTS + 1)[:SLOTS]
        for name, counts in found.items():
            slot = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot), pa.string()), pa.array(slot, pa.int32()), pa.array(counts[slot], pa.int64())], ["lang", "slot", "n"])

    rows = (labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
            .select(prepared(text).alias("text"), F.col(lang).cast("string").alias("lang"))
            .mapInArrow(count, "lang string, slot int, n bigint")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    if rows.empty:
        return OutputCodes([UNDETERMINED], np.zeros((1, SLOTS)))
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), SLOTS))
    counts[np.searchsorted(languages, rows["lang"]), rows["slot"]] = rows["n"]
    return OutputCodes(languages, counts)


def predicted(model: OutputCodes, texts: pa.Array, letters: pa.Array) -> pa.StructArray:
    """lang_pred, score and ambiguous of prepared texts; letters: has the text any?"""
    names, made = np.array(model.languages, object), []
    for part in blocks.by_size([pa.record_batch([texts, letters], ["text", "letters"])], "text", BLOCK_BYTES):
        best, score, gap = model.predict(part.column("text"))
        known = part.column("letters").to_numpy(zero_copy_only=False)
        made.append(pa.StructArray.from_arrays([pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                                                pa.array(np.where(known, score, 0.0), pa.float64()), pa.array(known & (gap < AMBIGUOUS_GAP))], NEW))
    return pa.concat_arrays(made)


def with_language(df: DataFrame, model: OutputCodes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous (boolean) from whole texts.

    `keep` names the columns to return beside them (all by default); older
    columns of these names are replaced. A text that is null or has no letter
    gets `und` with score 0 and is not ambiguous.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in NEW]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, letters in columns:
            yield predicted(shared.value, texts, letters)

    # Only the text goes to Python. If the result counted as deterministic, a filter on it would compute it again.
    found = F.arrow_udf(predict, "lang_pred string, score double, ambiguous boolean").asNondeterministic()
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return df.select(*keep, found(prepared(text), letters).alias("__found")).select(*keep, *(F.col(f"__found.{c}").alias(c) for c in NEW))


def remainder(column: str, n: int):
    """A stable fold number from 0 to n - 1 for an id column."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from a model fitted on three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", remainder("doc_id", 4) == 2)
    return with_language(docs, fit(docs.where(~F.col("held_out"))), keep=["doc_id", "held_out"])

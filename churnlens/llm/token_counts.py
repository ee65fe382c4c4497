"""Token counts of whole texts under a sentence-piece model.

Ordinary texts are encoded as they are. A huge text is cut into chunks that
overlap; each chunk is encoded with the offsets of its pieces, and neighbours
are spliced in the overlap at a stable boundary: a place where both encodings
have a piece boundary and which no piece of the vocabulary can span, so that
what stands on one side never changes the other. If an overlap holds no such
place, it is widened, at worst to the end of the text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_BYTES, OVERLAP_BYTES = 50_000, 500
BLOCK_BYTES = 4 << 20


class TokenCounter:
    """Counts the pieces of texts; `model` is the content of a model file."""

    def __init__(self, model: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        # A visible ASCII character followed by a space is never inside one piece, unless the vocabulary says otherwise.
        self.word_ends_split = not any("▁" in self.model.id_to_piece(i).lstrip("▁")
                                       for i in range(self.model.get_piece_size()))

    def boundaries(self, text: bytes, start: int, stop: int) -> np.ndarray:
        """Where the pieces of text[start:stop] begin, as offsets in the text."""
        pieces = self.model.encode(text[start:stop].decode(), return_type="proto").pieces
        return start + np.array([p.begin for p in pieces], np.int64)

    def stable(self, text: bytes, at: int) -> bool:
        return self.word_ends_split and text[at:at + 1] == b" " and 0x20 < text[at - 1] < 0x7F

    @staticmethod
    def between_characters(text: bytes, at: int) -> int:
        """The first offset from `at` on where a character of the UTF-8 text starts."""
        while at < len(text) and text[at] & 0xC0 == 0x80:
            at += 1
        return at

    def count(self, text: bytes) -> int:
        """Number of pieces, through overlapping chunks if the text is longer than one."""
        total, origin, start, n = 0, 0, 0, len(text)
        stop = self.between_characters(text, min(n, self.chunk))
        here = self.boundaries(text, start, stop)
        while stop < n:
            overlap = self.overlap
            while True:
                # The next chunk begins inside this one, which was encoded from `origin` and counts from `start`.
                begin = self.between_characters(text, max(origin, stop - overlap))
                reach = self.between_characters(text, min(n, max(begin + self.chunk, stop + overlap)))
                following = self.boundaries(text, begin, reach)
                common = np.intersect1d(here, following)
                common = common[(common > max(begin, start)) & (common < stop)]
                splice = next((int(c) for c in common[::-1] if self.stable(text, c)), None)
                if splice is not None:
                    total += int((here < splice).sum())
                    origin, start, stop, here = begin, splice, reach, following[following >= splice]
                    break
                if begin == origin:
                    # Nothing to splice at in the whole chunk: take it longer.
                    stop = self.between_characters(text, min(n, stop + max(self.chunk, stop - origin)))
                    here = self.boundaries(text, origin, stop)
                    here = here[here >= start]
                    break
                overlap *= 4
        return total + len(here)

    def counts(self, texts: list[str]) -> list[int]:
        # A character takes four bytes at most.
        whole = [i for i, t in enumerate(texts) if len(t) <= self.chunk // 4 or len(t.encode()) <= self.chunk]
        found = dict(zip(whole, map(len, self.model.encode([texts[i] for i in whole], num_threads=1)), strict=True))
        return [found[i] if i in found else self.count(t.encode()) for i, t in enumerate(texts)]


def with_token_counts(df: DataFrame, model_file: str, text: str = "text", tokens: str = "n_tokens",
                      keep: list[str] | None = None, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> DataFrame:
    """Add the number of pieces of `text` as long column `tokens`.

    `keep` names the columns to return beside it (all by default); a column
    that already has the new one's name is replaced. A null text counts as empty and
    has 0 tokens; texts of any length count whole. The model file is read once, on
    the machine that submits the job.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c != tokens]
    with open(model_file, "rb") as file:
        model = file.read()
    out = df.select(*keep, F.col(text).alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema if f.name != "__text"), f"`{tokens}` bigint"])

    def run(batches):
        counter = TokenCounter(model, chunk, overlap)
        for batch in blocks.by_size(batches, "__text", BLOCK_BYTES):
            counted = counter.counts([t or "" for t in batch.column("__text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counted, pa.int64())], [*keep, tokens])

    return out.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = with_token_counts(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

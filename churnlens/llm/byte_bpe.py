"""Byte-level BPE encoding and decoding of a text column.

Every task takes its share of the corpus in blocks. The distinct words of a
block form one array of bytes, over which the whole merge list is replayed
once: an index from token pair to the places where the pair stands is read in
rank order, each merge joins all its places in one step, and only the pairs
with the touched neighbours are looked up again and entered in the index.
Each document then gets the ids of its words. No row moves between tasks.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks

#: Words within which merges take place, for the public byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 8 << 20
NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank a line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class MergeTable:
    """Token ids and pair merges of a byte-level vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.ids = {token: i for i, token in enumerate(tokens) if token}
        self.byte_id = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.width = len(tokens)
        pairs = {self.ids[t[:i]] * self.width + self.ids[t[i:]]: rank for t, rank in self.ids.items()
                 for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_length = np.array([len(t) for t in tokens], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NONE where the pair doesn't merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NONE)

    def encode_word(self, word: bytes) -> list[int]:
        """Merge the lowest-ranked pair, leftmost first, until none is left."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while True:
            ranked = [(self.ids.get(a + b, NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            rank, i = min(ranked, default=(NONE, 0))
            if rank == NONE:
                return [self.ids[p] for p in parts]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def encode_words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay all merges over many non-empty words at once.

        Returns the ids of all words in one array and the words' bounds in it."""
        n = len(data)
        if not n:
            return np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
        token = self.byte_id[data]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[bounds[1:] - 1] = -1
        before[bounds[:-1]] = -1
        rank = np.full(n, NONE)
        inner = np.flatnonzero(after >= 0)
        rank[inner] = self.rank_of(token[inner], token[inner + 1])
        alive = np.ones(n, bool)

        places: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def enter(at: np.ndarray) -> None:
            at = at[rank[at] != NONE]
            at = at[np.argsort(rank[at], kind="stable")]
            found = rank[at]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for r, part in zip(found[np.r_[0, cuts]].tolist() if len(at) else (), np.split(at, cuts), strict=False):
                if r not in places:
                    heapq.heappush(queue, r)
                places[r].append(part)

        enter(inner)
        reordered = []
        while queue:
            r = heapq.heappop(queue)
            at = np.unique(np.concatenate(places.pop(r)))
            at = at[rank[at] == r]
            if not len(at):
                continue
            # In a run such as "aaaa" the places overlap: from the left, every second one merges.
            linked = np.r_[False, after[at[:-1]] == at[1:]]
            if linked.any():
                i = np.arange(len(at))
                at = at[(i - np.maximum.accumulate(np.where(linked, 0, i))) % 2 == 0]
            gone = after[at]
            alive[gone], rank[gone] = False, NONE
            token[at] = r
            after[at] = after[gone]
            followed = at[after[at] >= 0]
            before[after[followed]] = followed
            touched = np.unique(np.r_[at, before[at]])
            touched = touched[touched >= 0]
            rank[touched] = NONE
            touched = touched[after[touched] >= 0]
            rank[touched] = new = self.rank_of(token[touched], token[after[touched]])
            if (new < r).any():
                reordered.append(touched[new < r])
            enter(touched)

        word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        ids, size = token[alive], np.bincount(word[alive], minlength=len(bounds) - 1)
        ends = np.r_[0, np.cumsum(size)]
        if reordered:
            # A merge made a pair of lower rank: here the order among equal pairs of a word can matter.
            pieces = np.split(ids, ends[1:-1])
            for w in np.unique(word[np.concatenate(reordered)]).tolist():
                pieces[w] = np.array(self.encode_word(data[bounds[w]:bounds[w + 1]].tobytes()), np.int64)
            ids, ends = np.concatenate(pieces), np.r_[0, np.cumsum([len(p) for p in pieces])]
        return ids, ends

    def encode(self, texts: list[str | None], pattern) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the texts' bounds in it."""
        numbers: dict[str, int] = defaultdict(count().__next__)
        words = [np.fromiter(map(numbers.__getitem__, pattern.findall(text or "")), np.int32) for text in texts]
        per_text = np.array([len(w) for w in words], np.int64)
        data, bounds = blocks.utf8(pa.array(list(numbers), pa.large_string()))
        ids, ends = self.encode_words(data, bounds)
        words = np.concatenate(words) if words else np.empty(0, np.int32)
        size = np.diff(ends)[words]
        word_ends = np.r_[0, np.cumsum(size)]
        return ids[blocks.ranges(ends[words], size)], word_ends[np.r_[0, np.cumsum(per_text)]]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that runs of ids stand for, and the runs' bounds in them."""
        size = self.token_length[ids]
        ends = np.r_[0, np.cumsum(size)]
        return self.token_bytes[blocks.ranges(self.token_start[ids], size)], ends[bounds]


def encode(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids",
           decoded: str | None = None, keep: list[str] | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of `text` as array column `ids`.

    df: any rows with a string column `text`; `keep` names the columns to
        return beside the new ones (all by default). A column of the new
        ones' names is replaced.
    decoded: if given, a binary column of that name holds what the ids decode to.

    A null or empty text has no ids. Texts of any length are encoded whole.
    The rank file is read once, on the machine that submits the job.
    """
    import regex

    keep = [c for c in (df.columns if keep is None else keep) if c not in (ids, decoded)]
    tokens = read_ranks(rank_file)
    schema = ", ".join([f"`{ids}` array<int>"] + [f"`{decoded}` binary"] * bool(decoded))
    out = df.select(*keep, F.col(text).alias("__text"))
    fields = out.drop("__text").schema.simpleString()[len("struct<"):-1]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.drop("__text").schema) if fields else ""

    def run(batches):
        table, compiled = MergeTable(tokens), regex.compile(pattern)

        def encoded(held):
            block = pa.Table.from_batches(held).combine_chunks()
            values, bounds = table.encode(block["__text"].to_pylist(), compiled)
            columns = [*(block[c] for c in keep), pa.ListArray.from_arrays(bounds.astype(np.int32), values.astype(np.int32))]
            if decoded:
                columns.append(blocks.strings(*table.decode(values, bounds), pa.binary()))
            yield from pa.table(columns, [*keep, ids, *[decoded] * bool(decoded)]).to_batches(max_chunksize=1000)

        held, size = [], 0
        for batch in blocks.by_size(batches, "__text", BLOCK_BYTES // 4):
            held.append(batch)
            size += batch.column("__text").nbytes
            if size >= BLOCK_BYTES:
                yield from encoded(held)
                held, size = [], 0
        if held:
            yield from encoded(held)

    return out.mapInArrow(run, ", ".join(filter(None, [fields, schema])))


def decode(df: DataFrame, rank_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the bytes that the ids in array column `ids` stand for as binary
    column `text`. A null or empty array gives empty bytes."""
    tokens = read_ranks(rank_file)
    rest = [c for c in df.columns if c != text]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*rest).schema) + f", `{text}` binary"

    def run(batches):
        table = MergeTable(tokens)
        for batch in batches:
            lists = batch.column(rest.index(ids))
            size = np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
            data, bounds = table.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.r_[0, np.cumsum(size)])
            yield pa.RecordBatch.from_arrays([*batch.columns, blocks.strings(data, bounds, pa.binary())], [*rest, text])

    return df.select(*rest).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and give a digest of both.

    tokenizer_dir: folder of the rank file; the environment variable
    TOKENIZER_DIR by default."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return digests(encode(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE),
                          decoded="decoded", keep=["doc_id"]))


def digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 of the ids (decimal, joined by commas) and of the decoded bytes."""
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Score texts with a weighted backoff automaton of words.

The automaton reads a text word by word. Its state is the last word; its arcs are
all pairs of words seen in training, with discounted probabilities, and a weighted
failure arc leads to the state without a context, which knows every word. So both
states and arcs grow with the corpus.

No place holds the whole automaton. A pair is counted and looked up in the part of
its second word, or of its first if only that one is rare, and texts travel there in
packed arrays. A frequent word makes up a two-thousandth of the training tokens or
more: there are 2,000 at most, at any size of the corpus. Pairs of two such words are
looked up in place, so that no part gets a large share of a corpus. The failure arc of
a state needs all its arcs; their sums meet in the part of the state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks, repeats
from churnlens.llm.language_id import remainder
from churnlens.llm.source_mix import n_tokens as n_words
from churnlens.llm.window_dedup import BYTE_CODES, words
from churnlens.sources import store

FREQUENT = 2_000
#: Taken from every count of a seen event, for those not seen.
DISCOUNT = 0.7
#: Bytes of a state's number: the index of a frequent word, or the hash of another one.
STATE_BYTES = 5
LOWER_CODES = BYTE_CODES[[b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256)]]


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name for each token of all texts, letter case aside, and the texts' bounds
    in tokens. The last token of each text is its end, named 0."""
    data, starts, ends, bounds = words(column)
    limits = bounds + np.arange(len(bounds))
    names = np.zeros(int(limits[-1]), np.uint64)
    names[np.arange(len(starts)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = repeats.Fingerprints(LOWER_CODES[data])(starts, ends)
    return names.view(np.int64), limits


def symbols(names: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Index of each token in the sorted names of frequent ones, or their number for the rest."""
    if not len(frequent):
        return np.zeros(len(names), np.int64)
    at = np.minimum(np.searchsorted(frequent, names), len(frequent) - 1)
    return np.where(frequent[at] == names, at, len(frequent))


def states(names: np.ndarray, symbol: np.ndarray, n_frequent: int) -> np.ndarray:
    """The number of the state after each token; those of frequent words are below FREQUENT."""
    rare = np.maximum(names.view(np.uint64) >> np.uint64(64 - 8 * STATE_BYTES), np.uint64(FREQUENT))
    return np.where(symbol < n_frequent, symbol.astype(np.uint64), rare)


def neighbours(limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens before and after each one. A text starts in the state after an end: it is a ring."""
    before, after = np.arange(limits[-1]) - 1, np.arange(limits[-1]) + 1
    before[limits[:-1]], after[limits[1:] - 1] = limits[1:] - 1, limits[:-1]
    return before, after


def lowest(count: np.ndarray, n_tokens: int, distinct: int) -> np.ndarray:
    """Log10 weights in the state without a context, from training counts. All unknown words are one."""
    return np.log10(np.where(count > 0, count - DISCOUNT, DISCOUNT * max(distinct, 1)) / max(n_tokens, 1))


def failure(kinds: np.ndarray, total: np.ndarray, n_tokens: int) -> np.ndarray:
    """Log10 weights of failure arcs, times the count of the state. kinds: number of arcs of
    each state; total: training count of all words they read. A state without arcs costs nothing."""
    left = (n_tokens - total + DISCOUNT * kinds) / max(n_tokens, 1)
    return np.log10(np.where(kinds > 0, DISCOUNT * kinds / np.where(kinds > 0, left, 1), 1))


def counted(batches, numbers):
    """Distinct values of numbers(batch) over all batches, and how often each occurs."""
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in blocks.by_size(batches, "text", repeats.BLOCK_BYTES):
        key, count = np.unique(numbers(batch), return_counts=True)
        keys, inverse = np.unique(np.r_[keys, key], return_inverse=True)
        counts = np.bincount(inverse, np.r_[counts, count], len(keys)).astype(np.int64)
    return keys, counts


def count_pairs(training: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of all pairs of two frequent words: at most 2,000 x 2,000, however large the corpus."""
    def run(batches):
        def numbers(batch):
            names, limits = tokens(batch.column("text"))
            symbol = symbols(names, frequent)
            first = symbol[neighbours(limits)[0]]
            return (first * len(frequent) + symbol)[np.maximum(first, symbol) < len(frequent)]

        keys, counts = counted(batches, numbers)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "n"])

    found = training.mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    return found["pair"].to_numpy(), found["n"].to_numpy()


def count_frequent(training: DataFrame, n_tokens: int, parts: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Names and counts of the most frequent tokens, at most FREQUENT, and the number of distinct tokens."""
    def run(batches):
        keys, counts = counted(batches, lambda batch: tokens(batch.column("text"))[0])
        part = keys % parts
        for p in range(parts):
            here = np.flatnonzero(part == p)
            ends = np.array([0, len(here)])
            yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), repeats.lists(keys[here], ends, pa.int64()), repeats.lists(counts[here], ends, pa.int64())], ["part", "name", "n"])

    def add(table: pa.Table) -> pa.Table:
        names, inverse = np.unique(repeats.flat(table["name"]), return_inverse=True)
        count = np.bincount(inverse, repeats.flat(table["n"]), len(names)).astype(np.int64)
        often = count * FREQUENT >= n_tokens
        return pa.table({"name": pa.array([*names[often].tolist(), None], pa.int64()), "n": pa.array([*count[often].tolist(), len(names)], pa.int64())})

    rows = training.mapInArrow(run, "part int, name array<bigint>, n array<bigint>").groupBy("part").applyInArrow(add, "name bigint, n bigint").collect()
    often = sorted((r.name, r.n) for r in rows if r.name is not None)
    return np.array([x[0] for x in often], np.int64), np.array([x[1] for x in often], np.int64), sum(r.n for r in rows if r.name is None)


def score(df: DataFrame, held_out, text: str = "text", key: str = "doc_id") -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every text.

    held_out: boolean column; the model learns from all other rows.
    score is the model's log10 probability of the text, in which all unknown words are one. base_score takes every token on
    its own, by its training count c: log10((c + 0.5) / (N + 0.5 (V + 1))) for N training
    tokens, V of them distinct. A-Z count as a-z. Tokens are words between ASCII white
    space, and the end of the text. A null text has only its end. The key is a unique,
    non-null integer.
    """
    spark = df.sparkSession
    docs = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    training = docs.where(~F.col("held_out")).select("text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tokens = training.agg(F.sum(n_words("text") + 1)).first()[0] or 0
    frequent, often, distinct = count_frequent(training, n_tokens, parts)
    pair, count = count_pairs(training, frequent)
    shared = spark.sparkContext.broadcast((frequent, often, pair, count))

    def run(batches):
        frequent, often, pair, count = shared.value
        size = len(frequent)
        for batch in blocks.by_size(batches, "text", repeats.BLOCK_BYTES):
            name, limits = tokens(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(limits))
            symbol = symbols(name, frequent)
            state = states(name, symbol, size)
            before, after = neighbours(limits)
            known = symbol < size
            ids = batch.column("doc_id").to_numpy()
            learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)

            # Pairs of two frequent words.
            here = np.flatnonzero(known & known[before])
            wanted = symbol[before[here]] * size + symbol[here]
            at = np.minimum(np.searchsorted(pair, wanted), max(len(pair) - 1, 0))
            seen = pair[at] == wanted if len(pair) else np.zeros(len(here), bool)
            weight = np.zeros(len(name))
            weight[known] = -np.log10(often[symbol[known]])
            weight[here[seen]] += np.log10(count[at[seen]] - DISCOUNT)
            failed = here[~seen]
            weight[failed] += lowest(often[symbol[failed]], n_tokens, distinct)
            add = lambda values, at, n=batch.num_rows: np.bincount(at, values, n)
            whole, open_ = np.array([0, batch.num_rows]), np.array([0, len(failed)])
            own = [repeats.lists(v, cuts, kind) for v, cuts, kind in (
                (ids, whole, pa.int64()), (np.diff(limits), whole, pa.int32()), (np.bincount(text[known], minlength=batch.num_rows), whole, pa.int32()),
                (add(np.log10(often[symbol[known]] + 0.5), text[known]), whole, pa.float64()), (add(weight, text), whole, pa.float64()),
                (ids[text[failed]], open_, pa.int64()), (state[before[failed]].astype(np.int64), open_, pa.int64()))]

            # Every other word goes to the part of its name, with its neighbours, in the order of the texts.
            rest = np.flatnonzero(~known)
            part = (name[rest].view(np.uint64) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            rest, part = rest[order], part[order]
            cuts = np.searchsorted(part, np.arange(parts + 1))
            new = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (text[rest[1:]] != text[rest[:-1]])][:len(rest)])
            doc_cuts = np.searchsorted(new, cuts)
            numbers = lambda values, cuts=cuts: blocks.strings(repeats.packed(values, STATE_BYTES).ravel(), cuts * STATE_BYTES, pa.binary())
            rows = [pa.array(np.arange(parts), pa.int32()), repeats.lists(ids[text[rest[new]]], doc_cuts, pa.int64()),
                    repeats.lists(learned[text[rest[new]]], doc_cuts, pa.bool_()), repeats.lists(np.diff(np.r_[new, len(rest)]), doc_cuts, pa.int32()),
                    numbers(state[rest]), numbers(state[before[rest]]), repeats.lists(np.where(known, symbol, -1)[after[rest]], cuts, pa.int16())]
            home = int(ids[0] % parts) if len(ids) else 0
            own = [pa.concat_arrays([pa.nulls(home, x.type), x, pa.nulls(parts - home - 1, x.type)]) for x in own]
            yield pa.RecordBatch.from_arrays([*rows, *own], ["part", "doc", "learned", "n", "name", "before", "after", "own", "own_n", "own_known", "own_base", "own_score", "open", "open_state"])

    def add_up(table: pa.Table) -> pa.Table:
        often = shared.value[1]
        n = repeats.flat(table["n"]).astype(np.int64)
        doc = repeats.flat(table["doc"]).astype(np.int64)
        learned = np.repeat(repeats.flat(table["learned"]).astype(bool), n)
        names, word = np.unique(repeats.unpacked(table["name"], STATE_BYTES), return_inverse=True)
        c = np.bincount(word, learned, len(names))
        before, after = repeats.unpacked(table["before"], STATE_BYTES), repeats.flat(table["after"]).astype(np.int64)
        weight = -np.log10(np.maximum(c, 1))[word]
        followed = np.flatnonzero(after >= 0)
        failed, arcs = [], []
        # Pairs that end in a word of this part, then those of such a word and a frequent one.
        for at, first, second, lower in ((np.arange(len(word)), before, word, c[word]), (followed, names[word[followed]], after[followed], often[after[followed]])):
            order = np.lexsort((first, second))
            new = np.r_[True, (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])][:len(order)]
            number = np.empty(len(order), np.int64)
            number[order] = np.cumsum(new) - 1
            times = np.bincount(number, learned[at], int(new.sum()))
            seen = times[number] > 0
            weight[at] += np.where(seen, np.log10(np.maximum(times[number] - DISCOUNT, 1 - DISCOUNT)), lowest(lower, n_tokens, distinct))
            failed.append((np.repeat(np.arange(len(n)), n)[at[~seen]], first[~seen]))
            trained = order[new][times > 0]
            arcs.append((first[trained], lower[trained]))
        heads = np.cumsum(n) - n
        add = lambda values: np.add.reduceat(values, heads) if len(heads) else np.empty(0)
        rest = pa.table({"doc_id": doc, "n": np.zeros(len(n), np.int64), "known": add((c[word] > 0).astype(np.int64)).astype(np.int64),
                         "base": add(np.log10(c[word] + 0.5)), "score": add(weight)})
        own = {k: repeats.flat(table[v]) for k, v in (("doc_id", "own"), ("n", "own_n"), ("known", "own_known"), ("base", "own_base"), ("score", "own_score"))}
        sums = pa.concat_tables([rest, pa.table({k: v.astype(np.float64 if k in ("base", "score") else np.int64) for k, v in own.items()})])

        open_doc = np.r_[repeats.flat(table["open"]).astype(np.int64), *(doc[x] for x, _ in failed)]
        open_state = np.r_[repeats.flat(table["open_state"]).astype(np.int64), *(x.astype(np.int64) for _, x in failed)]
        state, number = np.unique(np.concatenate([x for x, _ in arcs]).astype(np.int64), return_inverse=True)
        kinds = np.bincount(number, minlength=len(state))
        total = np.bincount(number, np.concatenate([x for _, x in arcs]), len(state)).astype(np.int64)
        common = int(np.searchsorted(state, FREQUENT))
        known = pa.table({"often": repeats.lists(state[:common], np.array([0, common]), pa.int64()), "often_kinds": repeats.lists(kinds[:common], np.array([0, common]), pa.int64()),
                          "often_total": repeats.lists(total[:common], np.array([0, common]), pa.int64())})
        out = packed(sums, sums["doc_id"].to_numpy() % parts)
        for more in (packed(pa.table({"open": open_doc, "open_state": open_state}), np.where(open_state < FREQUENT, open_doc, open_state) % parts),
                     packed(pa.table({"state": state[common:], "kinds": kinds[common:], "total": total[common:]}), state[common:] % parts),
                     pa.concat_tables([known, pa.table({k: pa.nulls(parts - 1, pa.list_(pa.int64())) for k in known.column_names})])):
            for k in more.column_names:
                if k != "home":
                    out = out.append_column(k, more[k])
        return out

    def packed(values: pa.Table, home: np.ndarray) -> pa.Table:
        """One row for each part that some of the values go to."""
        order = np.argsort(home, kind="stable")
        cuts = np.searchsorted(home[order], np.arange(parts + 1))
        return pa.table({"home": pa.array(np.arange(parts), pa.int32())} | {c: repeats.lists(values[c].to_numpy()[order], cuts, values[c].type) for c in values.column_names})

    def failures(table: pa.Table) -> pa.Table:
        """What the failure arcs taken in each text add to its score."""
        state, number = np.unique(np.r_[np.arange(len(frequent_arcs.value[0])), repeats.flat(table["state"]).astype(np.int64)], return_inverse=True)
        kinds, total = (np.bincount(number, np.r_[x, repeats.flat(table[c])], len(state)) for x, c in zip(frequent_arcs.value, ("kinds", "total"), strict=True))
        weights = np.r_[failure(kinds, total, n_tokens), 0.0]
        state = np.r_[state, np.iinfo(np.int64).max]
        wanted = repeats.flat(table["open_state"]).astype(np.int64)
        at = np.searchsorted(state, wanted)
        ids, text = np.unique(repeats.flat(table["open"]).astype(np.int64), return_inverse=True)
        zero = np.zeros(len(ids), np.int64)
        return packed(pa.table({"doc_id": ids, "n": zero, "known": zero, "base": zero.astype(np.float64),
                                "score": np.bincount(text, np.where(state[at] == wanted, weights[at], 0.0), len(ids)).astype(np.float64)}), ids % parts)

    def finished(table: pa.Table) -> pa.Table:
        ids, number = np.unique(repeats.flat(table["doc_id"]), return_inverse=True)
        total = {c: np.bincount(number, repeats.flat(table[c]), len(ids)) for c in ("n", "known", "base", "score")}
        return pa.table({"doc_id": ids.astype(np.int64)} | {c: v.astype(np.int64 if c in ("n", "known") else np.float64) for c, v in total.items()})

    sent = docs.mapInArrow(run, "part int, doc array<bigint>, learned array<boolean>, n array<int>, name binary, before binary, after array<smallint>, own array<bigint>, "
                                "own_n array<int>, own_known array<int>, own_base array<double>, own_score array<double>, open array<bigint>, open_state array<bigint>")
    kind = "home int, doc_id array<bigint>, n array<bigint>, known array<bigint>, base array<double>, score array<double>"
    arcs = ", ".join(f"{c} array<bigint>" for c in ("open", "open_state", "state", "kinds", "total", "often", "often_kinds", "often_total"))
    found = store.materialize(spark, sent.groupBy("part").applyInArrow(add_up, f"{kind}, {arcs}"), "word-pairs")

    # The arcs of frequent words: those to each other, and those found in the parts.
    kinds, total = (np.bincount(pair // max(len(frequent), 1), x, len(frequent)) for x in (np.ones(len(pair)), often[pair % max(len(frequent), 1)]))
    for r in (found.select(F.explode(F.arrays_zip("often", "often_kinds", "often_total")).alias("x")).groupBy("x.often")
              .agg(F.sum("x.often_kinds").alias("kinds"), F.sum("x.often_total").alias("total")).collect()):
        kinds[r.often] += r.kinds
        total[r.often] += r.total
    frequent_arcs = spark.sparkContext.broadcast((kinds, total))
    columns = ["home", "doc_id", "n", "known", "base", "score"]
    sums = (found.select("home", "open", "open_state", "state", "kinds", "total").groupBy("home").applyInArrow(failures, kind)
            .unionByName(found.select(*columns)).groupBy("home").applyInArrow(finished, "doc_id bigint, n bigint, known bigint, base double, score double"))
    return docs.select("doc_id", "held_out").join(sums, "doc_id").select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n") * F.log10(F.lit(n_tokens + 0.5 * (distinct + 1)))).alias("base_score"), "score")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"), remainder("doc_id", 5) == 1)

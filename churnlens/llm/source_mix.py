"""Mix documents of many sources to target weights within a token budget.

Weights hang on a tree of domains, languages and sources. The budget flows
from the root to the leaves by weight; what a branch cannot supply goes to its
siblings first, and only what all of them lack reaches the next level up.
Each leaf then reads its documents in seeded random order, epoch after epoch,
and keeps the prefix that its share of tokens pays for.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.sources import store

LEVELS = ("domain", "lang", "source")
#: Leaves are planned in one place; a tree beyond this size is refused, not cut.
MAX_LEAVES = 100_000
BUCKET_BITS = 12
#: Shares of the corpus tables: the bulk crawl is held to 30 % of the tokens.
CRAWL_SOURCE = "src0"
TARGET_WEIGHTS = {("crawl",): 0.3, ("curated",): 0.7,
                  **{(d, lang): w for d in ("crawl", "curated") for lang, w in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}}


def share_out(budget: float, children: Mapping, capacity: Mapping) -> dict:
    """Split `budget` by the weights in `children`. A child gets its capacity at
    most; what it can't take goes to its siblings, again by weight."""
    given, open_ = {}, dict(children)
    while open_:
        total = sum(open_.values())
        part = {c: budget * w / total if total else budget / len(open_) for c, w in open_.items()}
        full = [c for c in open_ if part[c] >= capacity[c]]
        if not full:
            return given | part
        for c in full:
            given[c] = capacity[c]
            budget -= capacity[c]
            del open_[c]
        budget = max(budget, 0.0)
    return given


def allocate(capacity: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Tokens for each leaf. weights: by path from the root; a path without a weight counts 1."""
    tree: dict[tuple, dict[tuple, float]] = {}
    room: dict[tuple, float] = {}
    for leaf, tokens in capacity.items():
        for depth in range(len(leaf) + 1):
            room[leaf[:depth]] = room.get(leaf[:depth], 0.0) + tokens
            if depth:
                tree.setdefault(leaf[:depth - 1], {})[leaf[:depth]] = float(weights.get(leaf[:depth], 1.0))
    given = {(): min(budget, room.get((), 0.0))}
    for node in sorted(tree, key=len):
        given |= share_out(given[node], tree[node], room)
    return {leaf: given[leaf] for leaf in capacity}


def n_tokens(text: str):
    """Words of a text, the unit of budgets. A null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def leaf_columns(domain):
    """The three levels as columns; a missing value is a branch of its own, named ''."""
    return {"__domain": F.coalesce(domain, F.lit("")), "__lang": F.coalesce(F.col("lang"), F.lit("")), "__source": F.coalesce(F.col("source"), F.lit(""))}


def mix(df: DataFrame, weights: Mapping[tuple, float], domain, budget_share: float = 1.0, max_epochs: int = 4,
        seed: int = 11, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of the mixture, with their number of epoch from 0 on as `epoch`.

    df: documents with columns lang, source, `text` and a `key`; all columns are
        returned, and a column called epoch is replaced.
    domain: string column expression of the first level.
    budget_share: budget in tokens, as a share of the words in df.
    max_epochs: how often a document can occur at most.

    Repeated rows count as often as they occur. Texts without words cost
    nothing; they are taken with the part of the leaf that they fall in.
    """
    spark, leaf = df.sparkSession, ["__domain", "__lang", "__source"]
    rows = df.withColumns(leaf_columns(domain)).drop("epoch")
    measured = store.materialize(spark, rows.select(*leaf, F.xxhash64(F.col(key)).alias("id"), n_tokens(text).alias("tokens")), "mix-tokens")
    supply = {tuple(r[:3]): r[3] for r in measured.groupBy(*leaf).agg(F.sum("tokens")).limit(MAX_LEAVES + 1).collect()}
    if len(supply) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves of domain, language and source")
    budget = budget_share * sum(supply.values())
    given = allocate({k: float(v * max_epochs) for k, v in supply.items()}, weights, budget)
    plan = []
    for k, tokens in supply.items():
        epochs = min(max_epochs, int((given[k] + 1e-6) // tokens)) if tokens else 1
        plan.append((*k, epochs, int(round(given[k] - epochs * tokens)) if tokens else 0))
    names = ["__domain", "__lang", "__source", "__full", "__rest"]
    kinds = "__domain string, __lang string, __source string, __full int, __rest bigint"
    plan_rows = F.broadcast(spark.createDataFrame(plan, kinds))

    # Where the last, partial epoch ends: first the bucket of the seeded order, then the row in that bucket.
    order = lambda id_: F.xxhash64(id_, F.lit(seed), F.col("__full"))
    last = measured.join(plan_rows, leaf).where("__rest > 0").withColumn("order", order(F.col("id")))
    bucket = F.shiftright("order", 64 - BUCKET_BITS)
    sums = last.groupBy(*leaf, "__rest", bucket.alias("bucket")).agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("bucket"))
    edge = (sums.withColumn("before", upto - F.col("tokens")).where(F.col("before") <= F.col("__rest"))
            .groupBy(*leaf).agg(F.max("bucket").alias("edge"), F.max("before").alias("before")))
    within = (last.withColumn("bucket", bucket).join(F.broadcast(edge), leaf).where("bucket = edge")
              .groupBy(*leaf, "__rest", "before", "order").agg(F.sum("tokens").alias("tokens"))
              .withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("order"))))
    ends = {tuple(r[:3]): r[3] for r in within.where(F.col("upto") > F.col("__rest")).groupBy(*leaf).agg(F.min("order")).collect()}
    cuts = spark.createDataFrame([(*p, ends.get(p[:3], 2**63 - 1 if p[4] > 0 else -2**63)) for p in plan], kinds + ", __end bigint")

    taken = F.col("__full") + (order(F.xxhash64(F.col(key))) < F.col("__end")).cast("int")
    return (rows.join(F.broadcast(cuts), leaf).withColumn("__taken", taken).where("__taken > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__taken") - 1)))
            .drop(*names, "__end", "__taken"))


def corpus_domain():
    """The bulk crawl, or the curated sources."""
    return F.when(F.col("source") == CRAWL_SOURCE, "crawl").otherwise("curated")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture of all documents at the target weights: who is in, and in which epochs."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (mix(docs, TARGET_WEIGHTS, corpus_domain())
            .select("doc_id", corpus_domain().alias("domain"), "lang", "source", "epoch", n_tokens("text").alias("n_tokens")))

"""Even shards by consistent hashing with bounded loads.

Every shard has many virtual nodes on a ring of cells. A row's key decides its
cell, and the next node clockwise its home shard. A shard takes rows of its own up
to its capacity; the rest continue clockwise to the next nodes whose shards have
room. So no shard holds more than its capacity, and a changed number of shards
moves few rows.

The walk needs only the number of rows in each cell, so it runs over tables of fixed
size. Rows learn their shard and slot from their cell and their place in it.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.sources import store

SHARDS, VIRTUAL_NODES = 24, 64
#: Cells of the ring; what is broadcast has about as many rows at most.
CELL_BITS = 16
#: Rows that are numbered together; a cell with more of them is split.
GROUP_ROWS = 100_000


def ring(spark: SparkSession, shards: int, virtual_nodes: int) -> tuple[DataFrame, DataFrame]:
    """The nodes (node: its cell, shard) and the cells (cell, node, shard: the next
    node clockwise and its shard). Of nodes that fall on one cell, one stays."""
    n_cells = 1 << CELL_BITS
    copies = (spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("copy"))
              .withColumn("hash", F.xxhash64("shard", "copy")))
    nodes = copies.groupBy(F.pmod("hash", F.lit(n_cells)).alias("node")).agg(F.min_by("shard", "hash").alias("shard"))
    # A node closes the arc of cells since the node before it; cells behind the last node belong to the first.
    arcs = nodes.withColumn("since", F.lag("node", 1, -1).over(Window.orderBy("node")) + 1)
    ends = nodes.agg(F.max("node").alias("last"), F.min_by("shard", "node").alias("shard"), F.min("node").alias("node"))
    cells = (arcs.select("node", "shard", F.explode(F.sequence("since", "node")).alias("cell"))
             .unionByName(ends.where(F.col("last") < n_cells - 1)
                          .select("node", "shard", F.explode(F.sequence(F.col("last") + 1, F.lit(n_cells - 1))).alias("cell"))))
    return nodes, cells


def walk(nodes: Column, used: Column, capacity) -> Column:
    """Where the rows go that their home shards have no room for.

    nodes: array of (node, shard, over) in ring order, over being the rows that leave
    the node's arc; used: rows at home in each shard. The hand goes round twice: after
    the second time, rows could only be left if every shard were full. Rows on the way
    keep their order. Returns an array of (first, shard, slot): from the first-th row
    on, rows enter that shard, from that slot on."""
    twice = F.concat(nodes, F.transform(nodes, lambda n: F.struct(n["node"].alias("node"), n["shard"].alias("shard"), F.lit(0).cast("long").alias("over"))))

    def step(state: Column, node: Column) -> Column:
        full = state["used"][node["shard"]]
        waiting = state["waiting"] + node["over"]
        enter = F.least(capacity(node["shard"]) - full, waiting)
        entry = F.struct(state["moved"].alias("first"), node["shard"].alias("shard"), full.alias("slot"))
        return F.struct(
            F.transform(state["used"], lambda u, i: F.when(i == node["shard"], u + enter).otherwise(u)).alias("used"),
            (waiting - enter).alias("waiting"), (state["moved"] + enter).alias("moved"),
            F.when(enter > 0, F.array_append(state["entries"], entry)).otherwise(state["entries"]).alias("entries"))

    none = F.array().cast("array<struct<first:bigint,shard:int,slot:bigint>>")
    start = F.struct(used.alias("used"), F.lit(0).cast("long").alias("waiting"), F.lit(0).cast("long").alias("moved"), none.alias("entries"))
    return F.aggregate(twice, start, step, lambda state: state["entries"])


def places(counts: DataFrame, shards: int, virtual_nodes: int, headroom: float) -> DataFrame:
    """cell, places: array of (since, shard, slot), in order. The since-th row of the cell
    and those after it enter the shard, from that slot on. `counts` has cell and n."""
    nodes, cells = ring(counts.sparkSession, shards, virtual_nodes)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n
    if headroom > 0:
        capacity = lambda shard: F.lit(math.ceil(total * (1 + headroom) / shards)).cast("long")
    else:
        capacity = lambda shard: F.lit(total // shards).cast("long") + F.when(shard < total % shards, 1).otherwise(0)

    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    home = (counts.join(cells, "cell").withColumn("slot", before)
            .withColumn("stay", F.greatest(F.lit(0), F.least("n", capacity(F.col("shard")) - F.col("slot"))))
            .withColumn("over", F.col("n") - F.col("stay")))
    used = (counts.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
            .join(home.groupBy("shard").agg(F.sum("stay").alias("stay")), "shard", "left")
            .agg(F.array_sort(F.collect_list(F.struct("shard", F.coalesce("stay", F.lit(0)).alias("stay")))).alias("used")))
    leaving = (nodes.join(home.groupBy("node").agg(F.sum("over").alias("over")), "node", "left")
               .agg(F.array_sort(F.collect_list(F.struct("node", "shard", F.coalesce("over", F.lit(0)).alias("over")))).alias("nodes")))
    # Both have one row, which becomes one.
    entries = leaving.unionByName(used, allowMissingColumns=True).agg(F.first("nodes", True).alias("nodes"), F.first("used", True).alias("used")).select(
        F.inline(walk(F.col("nodes"), F.transform("used", lambda u: u["stay"]), capacity)))

    # Rows on the way are numbered by node and cell; cut that line wherever a cell or an entry begins.
    line = F.sum("over").over(Window.orderBy("node", "cell")) - F.col("over")
    cuts = (home.where("over > 0").select(line.alias("first"), F.struct("cell", "stay", line.alias("first")).alias("from"), F.lit(None).alias("to"))
            .unionByName(entries.select("first", F.lit(None).alias("from"), F.struct("shard", "slot", "first").alias("to")))
            .groupBy("first").agg(F.max("from").alias("from"), F.max("to").alias("to")))
    so_far = Window.orderBy("first")
    moved = (cuts.select("first", F.last("from", True).over(so_far).alias("from"), F.last("to", True).over(so_far).alias("to"))
             .select(F.col("from.cell").alias("cell"), (F.col("from.stay") + F.col("first") - F.col("from.first")).alias("since"),
                     F.col("to.shard").alias("shard"), (F.col("to.slot") + F.col("first") - F.col("to.first")).alias("slot")))
    stays = home.where("stay > 0").select("cell", F.lit(0).cast("long").alias("since"), "shard", "slot")
    return stays.unionByName(moved).groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("since", "shard", "slot"))).alias("places"))


def with_shards(df: DataFrame, key: str, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES, headroom: float = 0.0) -> DataFrame:
    """Add `shard` (int, from 0) and `slot` (long, gapless from 0 in each shard).

    Without headroom, the numbers of rows of two shards differ by one at most; with it,
    a shard holds up to 1 + headroom times the mean, and fewer rows leave their home
    shard. Rows with one key stay together as far as there is room, and so do rows with
    a null key. Repeated rows each get a slot. Columns named shard or slot are replaced.

    All other columns are written once, so pass narrow rows and join long texts later.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    position = F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`")), 1)
    rows = store.materialize(df.sparkSession, df.select(
        *(F.col(f"`{c}`") for c in kept), position.alias("__position"), F.monotonically_increasing_id().alias("__row")), "ring-rows")
    rows = rows.withColumn("__cell", F.shiftright("__position", 63 - CELL_BITS))
    counts = store.materialize(df.sparkSession, rows.groupBy(F.col("__cell").alias("cell")).agg(F.count("*").alias("n")), "ring-counts")
    plan = places(counts, shards, virtual_nodes, headroom).join(counts, "cell").select(
        F.col("cell").alias("__cell"), F.col("places").alias("__places"), F.ceil(F.col("n") / GROUP_ROWS).alias("__groups"))
    plan = store.materialize(df.sparkSession, plan, "ring-places")

    # The number of cells bounds what is broadcast.
    rows = rows.join(F.broadcast(plan), "__cell").withColumn("__group", F.pmod(F.xxhash64("__row"), F.col("__groups")))
    earlier = F.sum("__n").over(Window.partitionBy("__cell").orderBy("__group")) - F.col("__n")
    groups = rows.groupBy("__cell", "__group").agg(F.count("*").alias("__n")).select("__cell", "__group", earlier.alias("__earlier"))
    in_group = F.row_number().over(Window.partitionBy("__cell", "__group").orderBy("__position", "__row"))
    placed = (rows.withColumn("__at", in_group - 1).join(groups, ["__cell", "__group"])
              .withColumn("__at", F.col("__at") + F.col("__earlier"))
              .withColumn("__place", F.element_at(F.filter("__places", lambda p: p["since"] <= F.col("__at")), -1)))
    return placed.select(*(F.col(f"`{c}`") for c in kept), F.col("__place.shard").alias("shard"),
                         (F.col("__place.slot") + F.col("__at") - F.col("__place.since")).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return with_shards(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

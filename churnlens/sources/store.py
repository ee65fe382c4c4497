"""Where jobs write their tables, models and reports, and how they read
them back.

Outputs go under one shared folder: the session setting
`churnlens.output.dir` if given, else a `churnlens` folder inside the
cluster's checkpoint folder (`spark.checkpoint.dir`); one of them must name
storage that every executor can reach (HDFS, object store, shared volume). Only
a session on one machine falls back to the SQL warehouse folder.

Writes never replace anything: every write goes to a fresh
`attempt=<time>-<id>` folder below its logical location (with Spark's
`errorifexists` mode), and readers take the newest attempt that finished,
i.e. that has Spark's `_SUCCESS` marker (or, for saved ML models, the
marker of their metadata). A failed or stopped attempt is simply ignored,
so every stage can be retried and resumed safely.
"""

from __future__ import annotations

import hashlib
import json
import os
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("churnlens.output.dir", None)
    if root:
        return root
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set churnlens.output.dir or spark.checkpoint.dir to a folder that all executors reach")
        ckpt = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(ckpt, "churnlens")


def run_dir(spark: SparkSession, job: str, *key_parts) -> str:
    """A stable folder for a job keyed by its inputs and parameters, so that a
    re-run with the same inputs finds the outputs of a finished run."""
    digest = hashlib.sha1(json.dumps([str(p) for p in key_parts]).encode()).hexdigest()[:16]
    return os.path.join(output_root(spark), job, digest)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of `path` starting with `prefix`."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def attempt_path(path: str) -> str:
    """A fresh folder below `path` for one write attempt."""
    return os.path.join(path, f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def _finished(spark: SparkSession, attempt: str) -> bool:
    return exists(spark, os.path.join(attempt, "_SUCCESS")) or \
        exists(spark, os.path.join(attempt, "metadata", "_SUCCESS"))


def latest(spark: SparkSession, path: str) -> str | None:
    """The newest finished attempt below `path`, or None."""
    for name in reversed(children(spark, path, "attempt=")):
        candidate = os.path.join(path, name)
        if _finished(spark, candidate):
            return candidate
    return None


def is_done(spark: SparkSession, path: str) -> bool:
    """True when a write to the logical location `path` finished."""
    return latest(spark, path) is not None


def write_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Write a Parquet table to a fresh attempt of `path`; returns it."""
    target = attempt_path(path)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return target


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished table written to `path`."""
    found = latest(spark, path)
    if found is None:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(found)


def stage_table(spark: SparkSession, df_factory, path: str, partition_by=None) -> DataFrame:
    """Compute and write a stage table unless a finished copy exists, then
    read it back. Reading the written table also cuts the lineage."""
    if not is_done(spark, path):
        write_table(df_factory(), path, partition_by)
    return read_table(spark, path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder under the output root and read it
    back: later branches of a plan read the written rows instead of
    recomputing the whole lineage, and the lineage is cut."""
    folder = write_table(df, os.path.join(output_root(spark), "materialized", name))
    _intermediate.append(folder)
    for made in getattr(_stages, "made", []):
        made.append(folder)
    return spark.read.parquet(folder)


# Folders that materialize() has written in this process.
_intermediate: list[str] = []
# For each materialize_alone() that this thread is in, the folders written since it began.
_stages = threading.local()


def materialize_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Like materialize(), for what build() returns. The intermediate tables that build()
    has written are deleted then, so it must hand out no other DataFrame that reads them."""
    made: list[str] = []
    _stages.made = [*getattr(_stages, "made", []), made]
    try:
        result = build()
    finally:
        _stages.made = _stages.made[:-1]
    result = materialize(spark, result, name)
    for folder in made:
        if folder in _intermediate:
            _intermediate.remove(folder)
            fs, path = _fs(spark, folder)
            fs.delete(path, True)
    return result


def remove_intermediate_tables(spark: SparkSession) -> int:
    """Delete the intermediate tables that jobs of this process have written, and return
    how many. Call it when their results are written or collected: a result that isn't
    yet may still read them."""
    removed = 0
    while _intermediate:
        fs, path = _fs(spark, _intermediate.pop())
        removed += bool(fs.delete(path, True))
    return removed


def write_json_document(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write a one-row DataFrame (nested structs allowed) as one JSON file."""
    target = attempt_path(path)
    df.coalesce(1).write.mode("errorifexists").json(target)
    return target


def read_json_document(spark: SparkSession, path: str) -> DataFrame:
    found = latest(spark, path)
    if found is None:
        raise FileNotFoundError(f"no finished document at {path}")
    return spark.read.json(found)


def save_model(model, path: str) -> str:
    """Save a pyspark.ml model (or pipeline) to a fresh attempt of `path`."""
    target = attempt_path(path)
    model.write().save(target)
    return target


def load_model(spark: SparkSession, path: str, cls=None):
    from pyspark.ml import PipelineModel
    found = latest(spark, path)
    if found is None:
        raise FileNotFoundError(f"no finished model at {path}")
    return (cls or PipelineModel).load(found)


def latest_version(spark: SparkSession, base: str):
    """(number, path, highest) for the newest finished `v=N` snapshot under
    `base` ((0, None, highest) when there is none); `highest` is the largest
    version number used, finished or not, so a new version never reuses one."""
    best, highest = (0, None), 0
    for name in children(spark, base, "v="):
        if not name[2:].isdigit():
            continue
        n = int(name[2:])
        highest = max(highest, n)
        path = os.path.join(base, name)
        if n > best[0] and is_done(spark, path):
            best = (n, path)
    return best[0], best[1], highest


def batch_outputs(spark: SparkSession, folder: str) -> list[str]:
    """The newest finished attempt of every `batch=N` folder of a stream sink."""
    found = []
    for name in children(spark, folder, "batch="):
        attempt = latest(spark, os.path.join(folder, name))
        if attempt is not None:
            found.append(attempt)
    return found


def input_fingerprint(spark: SparkSession, paths) -> str:
    """Sizes and modification times of all files of some inputs, so that a
    stage keyed by it is recomputed when its input changes."""
    parts = []
    for p in paths:
        fs, hpath = _fs(spark, p)
        if fs.exists(hpath):
            files = fs.listFiles(hpath, True)
            found = []
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
            parts.extend(sorted(found))
        else:
            parts.append(f"{p}:missing")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]

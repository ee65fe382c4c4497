"""Tables delivered as CSV files, each delivery with its own order of columns.

Columns go by their header names. Values are read as text and then converted to the
declared types; a row with a value that its type can't hold, or with too few or too
many values, is kept apart whole, with the columns and texts that were unreadable.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources import store

#: What an empty field is read as; no text can hold it. A quoted empty field is an empty text.
EMPTY_FIELD = "\u0000null"
NUMBER = r"^\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|NaN|Infinity)\s*$"
UNREADABLE = "array<struct<column:string,text:string>>"


def _reader(spark: SparkSession):
    return spark.read.options(header=True, multiLine=True, quote='"', escape='"', nullValue=EMPTY_FIELD, emptyValue="")


def _typed(text: Column, kind: T.DataType) -> Column:
    value = text.try_cast(kind)
    # Java also takes numbers that end in a letter.
    return F.when(text.rlike(NUMBER), value) if isinstance(kind, (T.DoubleType, T.FloatType)) else value


def read_csv(spark: SparkSession, deliveries: list[str], schema: T.StructType, required: list[str] | None = None) -> DataFrame:
    """All rows of some CSV files or folders with the columns of `schema`, and with
    delivery (the file), unreadable (array of column and text, null if the row is fine)
    and row (the whole row as JSON where it isn't).

    An unquoted empty field is null. Blanks, quotes and line breaks in texts stay. A
    column that a delivery lacks is null, further columns are left out. Lacking one of
    the `required` columns (all by default) is an error, and so are files of one
    delivery whose headers differ. Deliveries with equal headers are read together."""
    if not deliveries:
        raise FileNotFoundError("no deliveries to read")
    by_header = defaultdict(list)
    for path in deliveries:
        header = tuple(_reader(spark).option("multiLine", False).csv(path).columns)
        lacking = [c for c in (schema.fieldNames() if required is None else required) if c not in header]
        if lacking:
            raise ValueError(f"{path} lacks the columns {lacking}")
        by_header[header].append(path)
    parts = []
    for header, paths in by_header.items():
        texts = T.StructType([T.StructField(c, T.StringType()) for c in (*header, "__broken")])
        raw = _reader(spark).schema(texts).options(enforceSchema=False, columnNameOfCorruptRecord="__broken").csv(paths)
        fields = [f for f in schema.fields if f.name in header]
        bad = [F.when(F.col(f"`{f.name}`").isNotNull() & _typed(F.col(f"`{f.name}`"), f.dataType).isNull(),
                      F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").alias("text"))) for f in fields]
        broken = F.when(F.col("__broken").isNotNull(), F.struct(F.lit(None).cast("string").alias("column"), F.col("__broken").alias("text")))
        unreadable = F.array_compact(F.array(*bad, broken)).cast(UNREADABLE)
        columns = [(_typed(F.col(f"`{f.name}`"), f.dataType) if f in fields else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
        parts.append(raw.select(*columns, F.col("_metadata.file_path").alias("delivery"),
                                F.when(F.size(unreadable) > 0, unreadable).alias("unreadable"),
                                F.when(F.size(unreadable) > 0, F.to_json(F.struct(*(F.col(f"`{c}`") for c in header)))).alias("row")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def load(spark: SparkSession, deliveries: list[str], schema: T.StructType, required: list[str], target: str) -> tuple[DataFrame, DataFrame]:
    """Write the rows of all deliveries below `target` in one pass and return the loaded
    rows, with the columns of `schema`, and the quarantined ones (delivery, unreadable, row)."""
    rows = read_csv(spark, deliveries, schema, required)
    store.write_table(rows.withColumn("loaded", F.col("unreadable").isNull()), target, partition_by=["loaded"])
    written = store.read_table(spark, target)
    return (written.where("loaded = 'true'").select(*schema.fieldNames()),
            written.where("loaded = 'false'").select("delivery", "unreadable", "row"))

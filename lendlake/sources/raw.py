"""Typed loading of the raw source extracts.

Every source is read with its declared schema (no inference) and nothing is
dropped at load: duplicates and bad rows travel on to the cleaning jobs, which
own those decisions.  Parquet and CSV extracts are both supported.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


#: How CSV extracts are read: quotes are doubled inside quoted text, which may hold line
#: breaks; nothing between two commas is NULL, and "" is an empty text.  Text that may
#: span lines keeps a file in one task, so large extracts should come in several files.
CSV_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "escape": '"', "multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}


def _csv_timestamp(c: str) -> F.Column:
    """CSV times may carry a 'T' separator and a 'Z' suffix; both mean the same instant."""
    s = F.regexp_replace(F.trim(F.col(c)), r"[Zz]$", "")
    return F.regexp_replace(s, "T", " ").try_cast(T.TimestampNTZType())


def _csv_boolean(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c))).try_cast(T.BooleanType())


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared schema.

    Parquet is read with the schema applied directly, so only the requested
    columns are scanned.  CSV (with header) is read as text and typed with
    try_cast, which accepts 'True'/'true' booleans and times with or without
    a 'T' separator and 'Z' suffix, independently of the session time zone.
    """
    schema = SOURCE_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported source format: {fmt}")
    typed = _typed(schema)
    return _csv_text(spark, path, schema).select(*(c.alias(n) for n, c in typed.items()))


def _csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    texts = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    return spark.read.schema(texts).options(**CSV_OPTIONS).csv(path)


def _typed(schema: T.StructType) -> dict[str, F.Column]:
    """Each field of a CSV line in its declared type; NULL where the text has no such value."""
    out = {}
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            out[f.name] = _csv_timestamp(f.name)
        elif isinstance(f.dataType, T.BooleanType):
            out[f.name] = _csv_boolean(f.name)
        elif isinstance(f.dataType, T.StringType):
            out[f.name] = F.col(f.name)
        else:
            out[f.name] = F.trim(F.col(f.name)).try_cast(f.dataType)
    return out


def load_csv_with_quarantine(
    spark: SparkSession, root: str, folder: str, names: tuple[str, ...] = SOURCE_NAMES
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Store CSV extracts under folder, apart from lines with a value outside its declared type.

    Each extract is read once and written as good and quarantined lines.  Returns the good
    lines of each source in their declared types, and the quarantined ones with one row per
    bad field: table_name, row_id (the line's first field), column_name, raw_value and the
    whole line as CSV, ready to be mended and loaded again.
    """
    good, bad = {}, []
    for name in names:
        schema = SOURCE_SCHEMAS[name]
        lines, typed = _csv_text(spark, source_path(root, name, "csv"), schema), _typed(schema)
        faults = F.array_compact(F.array(*(
            F.when(F.col(n).isNotNull() & c.isNull(), F.struct(F.lit(n).alias("column_name"), F.col(n).alias("raw_value")))
            for n, c in typed.items()
        )))
        whole = F.to_csv(F.struct(*schema.fieldNames()), {"escape": '"', "emptyValue": '""', "nullValue": ""})
        side = F.struct(F.col(schema.fieldNames()[0]).alias("row_id"), faults.alias("faults"), whole.alias("line"))
        rows = lines.select(F.struct(*(c.alias(n) for n, c in typed.items())).alias("row"), side.alias("side"))
        rows = rows.withColumn("quarantined", F.size("side.faults") > 0)
        rows = rows.withColumn("side", F.when(F.col("quarantined"), F.col("side")))
        path = os.path.join(folder, name)
        rows.write.partitionBy("quarantined").parquet(path)
        stored = spark.read.schema(rows.schema).parquet(path)
        good[name] = stored.where("not quarantined").select("row.*")
        bad.append(stored.where("quarantined").select(
            F.lit(name).alias("table_name"), "side.row_id", F.explode("side.faults").alias("fault"), "side.line"
        ).select("table_name", "row_id", "fault.*", "line"))
    return good, reduce(DataFrame.union, bad)


def load_sources(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    names: tuple[str, ...] = SOURCE_NAMES,
) -> dict[str, DataFrame]:
    """All raw sources under one folder, as {name: DataFrame}, lazily."""
    return {n: read_source(spark, source_path(root, n, fmt), n, fmt) for n in names}


def register_sources(sources: Mapping[str, DataFrame], prefix: str = "raw_") -> None:
    """Publish each source as a temporary view for SQL users of the same session."""
    for name, df in sources.items():
        df.createOrReplaceTempView(f"{prefix}{name}")


def source_row_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source with the number of rows read, duplicates and bad rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"), F.col("rows_read").cast("long")
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Generic file readers: one call per format, schemas passed rather than inferred.

``read_table`` dispatches on a format name; an unknown format is an error
instead of an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "json", "csv", "text", "libsvm")


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    num_features: int | None = None,
) -> DataFrame:
    """Read ``path`` in format ``fmt`` (parquet, json, csv, text or libsvm)."""
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    if fmt == "json":
        return read_json(spark, path, schema)
    if fmt == "csv":
        return read_csv(spark, path, schema, sep)
    if fmt == "text":
        return read_text(spark, path)
    if fmt == "libsvm":
        return read_libsvm(spark, path, num_features)
    raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON lines; pass ``schema`` for production reads (inference scans the data)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """Headerless delimited text.  Without a schema every column is a string."""
    reader = spark.read.option("header", "false").option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM points as ``(label, features)``; file indices start at 1."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Whitespace-separated ``src dst`` pairs; blank lines and ``#`` comments are skipped."""
    lines = F.trim(F.col("value"))
    parts = F.split(lines, r"\s+")
    return (
        spark.read.text(path)
        .where((lines != "") & ~lines.startswith("#"))
        .select(
            parts.getItem(0).cast("long").alias("src"),
            parts.getItem(1).cast("long").alias("dst"),
        )
    )

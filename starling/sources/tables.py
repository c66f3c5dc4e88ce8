"""Schemas of the raw review-site and check-in tables, and their readers.

Raw tables are always read with an explicit schema: schema inference costs a
pass over the data and silently changes types when a file is odd.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VOTES = T.StructType(
    [
        T.StructField("funny", T.IntegerType()),
        T.StructField("useful", T.IntegerType()),
        T.StructField("cool", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "reviews": T.StructType(
        [
            T.StructField("review_id", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("business_id", T.StringType()),
            T.StructField("stars", T.DoubleType()),
            T.StructField("text", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("votes", VOTES),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "businesses": T.StructType(
        [
            T.StructField("business_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("stars", T.DoubleType()),
            T.StructField("review_count", T.IntegerType()),
            T.StructField("categories", T.ArrayType(T.StringType())),
            T.StructField("is_open", T.IntegerType()),
        ]
    ),
    "members": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("friends", T.ArrayType(T.StringType())),
            T.StructField("review_count", T.IntegerType()),
            T.StructField("member_since", T.StringType()),
            T.StructField("fans", T.IntegerType()),
            T.StructField("average_stars", T.DoubleType()),
        ]
    ),
    "checkins": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("checkin_time", T.TimestampType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("location_id", T.LongType()),
        ]
    ),
    "follows": T.StructType(
        [
            T.StructField("src", T.LongType()),
            T.StructField("dst", T.LongType()),
        ]
    ),
    "rating_lines": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "svm_lines": T.StructType(
        [
            T.StructField("point_id", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "reviews")


def businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "businesses")


def members(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "members")


def checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "checkins")


def follows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "follows")


def rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "rating_lines")


def svm_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "svm_lines")

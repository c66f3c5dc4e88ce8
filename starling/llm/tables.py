"""Readers of the corpus tables below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, one row per document."""
    return read_table(spark, base_dir, "documents")


def first_by_hash(rows: DataFrame, key: str, most: int, *ties: str) -> DataFrame:
    """The ``most`` rows with the smallest hashes of ``key``.

    Rows that are surely too far down are left out before sorting, so that what
    meets in one task does not grow with the table.
    """
    share = min(1.0, 4 * most / max(1, rows.count()))
    return rows.where(F.xxhash64(key) <= min(2**63 - 1, int(share * 2**64) - 2**63)).orderBy(F.xxhash64(key), key, *ties).limit(most)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, text, label)`` of ``most`` labelled documents, or all if there are fewer.

    The documents are chosen by a hash of their id before any text is read, and
    the short list is sent to the texts.  A repeated id brings all its rows.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("_id"), F.col(label).alias("_label")).distinct()
    here = docs.select(F.col("doc_id").alias("_here"))
    chosen = first_by_hash(known.join(here, F.col("_id") == F.col("_here"), "left_semi"), "_id", most, "_label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(
        "doc_id", "text", F.col("_label").alias(label)
    )

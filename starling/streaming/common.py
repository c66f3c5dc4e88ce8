"""Streaming plumbing: file sources, run-to-completion triggers and upsert logs.

Queries run with ``trigger(availableNow=True)``: they process everything
that has arrived and stop, and a later run resumes from the checkpointed
offsets and state.  Sinks are idempotent per micro-batch: a batch re-run
after a failure overwrites exactly the files of its own ``batch_id``, so no
row is lost or counted twice.

Update-mode results are kept as an *upsert log*: every batch appends the
rows it changed, tagged with its batch id, and the current table is the
latest row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starling.session import path_exists


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` (a folder, or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # The file source watches folders; a one-character glob names just this file.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id`` (re-running the batch replaces them)."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), "batch_id")
        .parquet(path)
    )


def upsert_log_writer(path: str):
    """A ``foreachBatch`` function appending each batch's changed rows to an upsert log."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_partition(df, path, batch_id)

    return write


def read_upsert_log(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current table of an upsert log: per key, the row from the latest batch."""
    cols = schema.fieldNames()
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*cols)


def query_dirs(root: str) -> tuple[str, str]:
    """``(sink, checkpoint)`` folders of a streaming job below ``root``."""
    return os.path.join(root, "sink"), os.path.join(root, "checkpoint")

"""Sinks: headerless CSV, JSON, Parquet and text outputs, and the run log.

Writers overwrite their target folder (a rerun replaces earlier output).  The
file count follows the data's partitioning unless ``num_files`` is given;
forcing one file funnels everything through one task, so it is opt-in.

The run log is an append-only Parquet table of ``(run, run_ts, metric,
value)`` partitioned by run.  Writing a run replaces only that run's
partition (dynamic partition overwrite), so a rerun is idempotent while
other runs' rows stay untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _shape(df: DataFrame, num_files: int | None) -> DataFrame:
    if num_files is None:
        return df
    if num_files < 1:
        raise ValueError("num_files must be positive")
    return df.coalesce(num_files) if num_files == 1 else df.repartition(num_files)


def write_csv(df: DataFrame, path: str, sep: str = ",", num_files: int | None = None) -> str:
    """Write headerless CSV, replacing earlier output; spaces at the ends of values are kept."""
    _shape(df, num_files).write.mode("overwrite").option("header", "false").option(
        "sep", sep
    ).option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    return path


def write_json(df: DataFrame, path: str, num_files: int | None = None) -> str:
    _shape(df, num_files).write.mode("overwrite").json(path)
    return path


def write_parquet(
    df: DataFrame, path: str, num_files: int | None = None, partition_by: list[str] | None = None
) -> str:
    writer = _shape(df, num_files).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_text(df: DataFrame, path: str, fmt: str, *cols: str, num_files: int | None = None) -> str:
    """One formatted line per row: ``format_string(fmt, *cols)``."""
    line = F.format_string(fmt, *[F.col(c) for c in cols]).alias("value")
    _shape(df.select(line), num_files).write.mode("overwrite").text(path)
    return path


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a headerless CSV output written by :func:`write_csv` with its schema."""
    return spark.read.schema(schema).option("header", "false").option("sep", sep).csv(path)


def _ts_text(run_ts: dt.datetime | str) -> str:
    """Timestamp text read in the session time zone (a naive datetime is taken as is)."""
    if isinstance(run_ts, str):
        return run_ts
    return run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")


def metrics_rows(
    figures: DataFrame, run: str, run_ts: dt.datetime, metrics: list[str] | None = None
) -> DataFrame:
    """Turn a one-row DataFrame of figures into ``(run, run_ts, metric, value)`` rows."""
    names = metrics or figures.columns
    long = figures.select(
        *[F.col(c).cast("double").alias(c) for c in names]
    ).unpivot([], names, "metric", "value")
    return long.select(
        F.lit(run).alias("run"),
        F.lit(_ts_text(run_ts)).cast("timestamp").alias("run_ts"),
        "metric",
        "value",
    )


def append_run_log(rows: DataFrame, log_path: str) -> str:
    """Add a run's metric rows to the log, replacing that run's earlier rows.

    ``rows`` must have the run-log columns.  Rows are partitioned by ``run``
    and only the partitions present in ``rows`` are overwritten.
    """
    rows.select(*RUN_LOG_SCHEMA.fieldNames()).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run").parquet(log_path)
    return log_path


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path).select(*RUN_LOG_SCHEMA.fieldNames())


def log_figures(
    figures: DataFrame, log_path: str, run: str, run_ts: dt.datetime, metrics: list[str] | None = None
) -> str:
    """Append the columns of a one-row figures table to the run log."""
    return append_run_log(metrics_rows(figures, run, run_ts, metrics), log_path)

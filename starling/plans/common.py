"""Plumbing shared by the jobs: output folders, reuse of inputs, run-log defaults."""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starling.session import output_path

# Jobs that log figures without a caller-supplied run time stamp use this one,
# so a rerun of the same run replaces its rows.
DEFAULT_RUN_TS = dt.datetime(2017, 8, 1, 0, 0, 0)


def job_dir(spark: SparkSession, name: str, out_dir: str | None, source: str) -> str:
    """``out_dir`` if given, else the folder of this job on ``source`` below the output root."""
    if out_dir is not None:
        return out_dir
    return output_path(spark, f"{name}-{hashlib.md5(source.encode()).hexdigest()[:10]}")


def run_log_path(spark: SparkSession, log_path: str | None = None) -> str:
    return log_path if log_path is not None else output_path(spark, "run_log")


def sub(path: str, name: str) -> str:
    return os.path.join(path, name)


@contextlib.contextmanager
def reused(df: DataFrame):
    """Keep ``df`` (memory, spilling to disk) while several jobs read it.

    Lost blocks are recomputed from lineage, so executor loss is harmless.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()

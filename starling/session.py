"""Session helpers: building a tuned session and locating shared folders.

Jobs never invent storage locations on a cluster.  Lineage is cut with
reliable checkpoints in the folder the cluster names in ``spark.checkpoint.dir``;
job outputs go to ``starling.output.dir`` or, when that is unset, to a folder
beside the sessions' checkpoints, where later sessions find them again.  Only a local-mode session without any
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "starling.output.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "starling",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE re-plans joins and shuffle sizes at run time and splits skewed join
    partitions; the session time zone is UTC so date arithmetic is stable.
    ``shuffle_partitions`` is left to Spark's own setting unless given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it from the session.

    Order: the context's current folder, then ``spark.checkpoint.dir``; a
    local-mode session with neither gets a new temporary folder.  A cluster
    session with neither is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "so iterative jobs can cut their lineage"
            )
        configured = tempfile.mkdtemp(prefix="starling-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given, the same in every session."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    # Spark gives each session its own folder below the configured one.
    return os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "starling-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output below :func:`output_root`."""
    return os.path.join(output_root(spark), *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint directory for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable (shared-storage) checkpoint.

    Used where a plan must be computed exactly once -- sampled range
    boundaries, iterative graph rounds -- and must survive executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that Spark finished writing, in name order.

    Spark puts a ``_SUCCESS`` file into a folder once all its data is in place.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(found.getPath().getParent()) for found in fs.globStatus(marker) or [])


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path``; only for folders that the calling run wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

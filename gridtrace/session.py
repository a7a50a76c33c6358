"""Session helpers: a tuned builder and the shared folder for written tables."""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, runtime re-planning, skew
# splitting for the hot run, stream state on disk instead of the heap, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "gridtrace",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a reliable, shared target.

    The folder configured by the cluster wins; the context's checkpoint
    directory is set from it when Spark has not done so yet.
    """
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for "
            "checkpoints and written tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that are no longer in use.

    Spark deletes them when the JVM collects the plans that made them, by default
    every half hour.  Call this after a large step was checkpointed and its
    DataFrame is out of scope, so that the next step finds the disk free.
    """
    gc.collect()
    for _ in range(2):  # the JVM learns a moment later what Python no longer holds
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for tables written by a job."""
    root = ensure_checkpoint_dir(spark)
    return "/".join([root, "gridtrace", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared root (one per job run)."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when the path names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())

"""Spark session defaults and the shared work folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamps, adaptive execution for
# runtime re-planning (partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.variant.allowDuplicateKeys": "true",  # of a repeated JSON key the last value counts
}


def build_session(master: str = "local[*]", app: str = "keelson", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for lake output, ledgers and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``; jobs never fall back to a machine-local
    folder, so a lost executor's output is never stranded on one host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    return f"{work_root(spark)}/keelson/{job}/{uuid.uuid4().hex}"


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` as an address that Arrow's file systems open in any task.

    The cluster's Hadoop settings say where a path without a scheme lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    scheme = {"s3a": "s3", "s3n": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{uri.getPath()}"


def keep_folders_open(spark: SparkSession, folders: int = 50) -> None:
    """Let a task that writes into few folders keep a file open in each, instead of sorting all
    its rows by folder first; rows of further folders are still sorted.

    A value that the session already has stays.  The setting isn't taken back: Spark reads it
    when a write is planned and again when it starts, and other threads may be in between."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(name, "0")) == 0:
        spark.conf.set(name, str(folders))

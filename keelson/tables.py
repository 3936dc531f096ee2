"""Access to the input tables of a deployment, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLE = "transactions"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``{root}/{name}.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether table ``name`` is present under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))

"""Intermediate tables kept in the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, later steps read the files
again instead of repeating the work that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelson.session import new_run_dir


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

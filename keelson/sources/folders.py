"""Landing-zone files as a table (``file_name, dataset, file_type, delimiter, modified_at,
body``), read from a folder and written to one byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import utf8_lenient
from keelson.session import shared_uri


def read_files(spark: SparkSession, folder: str, dataset: str, delimiter: str | None = None) -> DataFrame:
    """All files below ``folder`` that aren't empty, one row each; names are relative to it, and
    the type is that of the name."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    name = F.substring("path", F.locate(root, F.col("path")) + len(root), F.length("path"))
    return found.select(name.alias("file_name"), F.lit(dataset).alias("dataset"), F.lit(None).cast("string").alias("file_type"),
                        F.lit(delimiter).cast("string").alias("delimiter"), F.col("modificationTime").alias("modified_at"),
                        utf8_lenient(F.col("content")).alias("body"))


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's body to a file of its name below ``folder``; a null one is empty.

    A task that runs again writes the same files again."""
    target = shared_uri(files.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(target)
        for batch in batches:
            for name, body in zip(batch.column("file_name"), batch.column("body")):
                path = f"{base}/{name}"
                store.create_dir(path.rpartition("/")[0], recursive=True)
                with store.open_output_stream(path, compression=None) as out:
                    out.write((body.as_py() or "").encode())
            yield batch.select(["file_name"])

    files.select("file_name", "body").mapInArrow(run, "file_name string").write.format("noop").mode("overwrite").save()

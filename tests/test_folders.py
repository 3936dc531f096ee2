"""Landing-zone files read from and copied to folders."""

import datetime as dt
import json
import os

import pytest

from keelson.plans import drops


def test_copies_have_the_bytes_of_their_source(spark, sf01, scratch):
    bodies = {"a.csv": "InvoiceNo\nx", "b/c d+%20é.csv": "InvoiceNo\r\nx\r\n", "empty.csv": "", "two.csv": "InvoiceNo\nx\n\n"}
    schema = spark.read.parquet(f"{sf01}/source_files.parquet").schema
    rows = [(n, "transactions", "csv", ",", dt.datetime(2024, 1, 1), b) for n, b in bodies.items()]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/source_files.parquet")
    got = drops.lake_copy(spark, scratch, f"{scratch}/copy").collect()
    assert {r.file_name: r.copied_records for r in got} == {"a.csv": 1, "b/c d+%20é.csv": 1, "empty.csv": 0, "two.csv": 1}
    for name, body in bodies.items():
        with open(f"{scratch}/copy/{name}", "rb") as f:
            assert f.read() == body.encode()

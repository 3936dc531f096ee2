"""Comparison helpers: results as multisets of normalised tuples."""

import datetime as dt
import decimal
import json
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.0001"))) if v == v else str(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(root, sql, tables=("transactions", "source_files", "topic_messages", "bronze_lines",
                                 "load_runs", "dataset_contracts")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def parsed(text):
    return json.loads(text) if text is not None else None

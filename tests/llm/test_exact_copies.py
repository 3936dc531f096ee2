import hashlib

import duckdb
from pyspark.sql import functions as F

from keelson.llm.exact_copies import (
    DOCUMENT_EXACT_COPIES_SQL, document_exact_copies, exact_copies, without_exact_copies)

DOCS = [(1, "a b", "x"), (2, "a b ", "x"), (3, "a b", "y"), (4, None, "x"), (5, "", "z"), (6, "A b", "x"),
        (7, "é" * 50_000, "x"), (8, "é" * 50_000, "x"), (8, "é" * 50_000, "x"), (9, "c", None)]


def expected(docs):
    groups = {}
    for i, t, *_ in docs:
        groups.setdefault(t or "", []).append(i)
    return sorted((i, max(g := groups[t or ""]), len(g), i == max(g), hashlib.sha256((t or "").encode()).hexdigest())
                  for i, t, *_ in docs)


def test_small_rows_and_forced_collisions(spark):
    frame = spark.createDataFrame(DOCS, "doc_id long, text string, hash string")
    assert sorted(map(tuple, exact_copies(frame).collect())) == expected(DOCS)
    one_hash = exact_copies(frame, key=lambda text: F.length(text) % 2)
    assert sorted(map(tuple, one_hash.collect())) == expected(DOCS)
    assert exact_copies(frame.limit(0)).collect() == []


def test_one_row_of_each_text_stays_whole(spark):
    frame = spark.createDataFrame(DOCS, "doc_id long, text string, hash string")
    kept = without_exact_copies(frame)
    assert kept.schema.simpleString() == frame.schema.simpleString()
    assert sorted((r.doc_id, r.text, r.hash) for r in kept.collect()) == [
        (2, "a b ", "x"), (3, "a b", "y"), (5, "", "z"), (6, "A b", "x"), (8, "é" * 50_000, "x"), (9, "c", None)]


def test_equals_sql(spark, sf01):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS FROM '{sf01}/documents.parquet'")
    wanted = sorted(duckdb.sql(DOCUMENT_EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, document_exact_copies(spark, sf01).collect())) == wanted


def test_no_python_in_the_plan(spark, sf01):
    plan = document_exact_copies(spark, sf01)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan

"""Exact copies: documents whose whole texts are the same bytes.

Rows meet by a 128-bit hash of their text, and texts with one hash are compared byte by
byte.  Copies are merged before and after the shuffle, so a group of any size costs one
row for each task.  Everything runs as built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.annotate import quoted
from keelson.llm.store import written


def content_hash(text: Column) -> Column:
    """The first 128 bits of the SHA-256 of a text's UTF-8 bytes."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 key: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For each row of ``docs`` the row that stays of all rows with an equal text.

    The row with the largest id stays; a null text counts as empty.  Returns the id column,
    keep_id, group_size (rows with this text), kept and text_sha256.  Rows that repeat an id
    together with its text are copies too: they count in group_size, and kept is true for
    each of them, as nothing tells them apart.  Other columns of ``docs`` aren't read.  ``key`` is the hash that
    brings equal texts together; different texts with one hash are told apart."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("hash", key(F.col("text")))
    groups = rows.groupBy("hash", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    hashes = written(groups.groupBy("hash").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")),
        "content-hashes")

    slim = rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    found = slim.join(hashes.filter("texts = 1"), "hash")
    collided = hashes.filter("texts > 1").select("hash")
    if not collided.isEmpty():
        mixed = rows.join(collided, "hash")
        apart = mixed.groupBy("hash", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        found = found.select("id", "keep_id", "group_size", "text_sha256").unionByName(
            mixed.join(apart, ["hash", "text"])
            .select("id", "keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")))
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size",
                        F.equal_null("id", "keep_id").alias("kept"), "text_sha256")


def without_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each different text: that with the largest id.

    A null text counts as empty.  Of rows that share text and id one stays, whole.  All
    columns are kept as they are."""
    text = F.col(text_column)
    # numbered fields, so that no column name can clash or need quoting; maps can't be hashed as they are
    others = {c: f"f{n}" for n, c in enumerate(docs.columns) if c != text_column}
    row = F.struct(text.isNull().alias("empty"), *[F.col(quoted(c)).alias(f) for c, f in others.items()])
    plain = [F.col(quoted(c)).cast("string") if "map<" in kind else F.col(quoted(c)) for c, kind in docs.dtypes if c in others]
    order = F.struct(F.col(id_column), F.xxhash64(*plain), text.isNotNull())
    whole = F.coalesce(text, F.lit(""))
    kept = (docs.select(content_hash(whole).alias("hash"), whole.alias("text"), row.alias("row"), order.alias("order"))
            .groupBy("hash", "text").agg(F.max_by("row", "order").alias("row")))
    back = F.when(~F.col("row")["empty"], F.col("text")).alias(text_column)
    return kept.select(*[back if c == text_column else F.col("row")[others[c]].alias(c) for c in docs.columns])


def document_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet"))


DOCUMENT_EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

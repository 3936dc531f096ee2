"""Clean a table of documents for training: drop toxic texts, exact and near copies and
benchmark items, then encode what is left.

Every stage is a function of (spark, docs, root), where ``root`` is the folder of the input
tables.  Its result is written and read again before the next stage, so a lost executor
costs at most the work of one stage.

A null text counts as an empty one in every stage: empty texts are copies of each other and
hold no benchmark item.  Columns of any name pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.byte_pairs import default_ranks, encode, read_ranks
from keelson.llm.exact_copies import without_exact_copies
from keelson.llm.leaks import without_leaks
from keelson.llm.near_copies import without_near_copies
from keelson.llm.store import written
from keelson.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier fitted to the labelled ones doesn't call toxic."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each different text."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return without_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in place of the text."""
    encoded = encode(docs, read_ranks(default_ranks()))
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""Flush batches of consumed messages: by count, by arrival time, or whichever comes first,
with the manifest and object name of each batch.

Batches are numbered by position within a topic partition.  Positions come from
``with_position``, which splits each partition's offset range into balanced slices, so a
topic partition holding a large share of the messages is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.indexing import with_position
from keelson.operators.messages import event_time_of


def numbered(messages: DataFrame) -> DataFrame:
    """Distinct messages with ``pos``, their 1-based position in offset order per partition."""
    return with_position(messages, ["offset"], ["topic", "partition"], out="pos")


def count_batches(messages: DataFrame, flush_count: int) -> DataFrame:
    """Consecutive runs of ``flush_count`` messages per partition in offset order (the last
    run may be shorter): partition, batch_no, rows, min_offset, max_offset."""
    n = numbered(messages).withColumn("batch_no", F.floor((F.col("pos") - 1) / flush_count).cast("long"))
    return n.groupBy("partition", "batch_no").agg(
        F.count(F.lit(1)).alias("rows"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))


def batch_manifest(messages: DataFrame, flush_count: int) -> DataFrame:
    """Count batches with the event date of each batch's highest-offset message."""
    n = numbered(messages).withColumn("batch_no", F.floor((F.col("pos") - 1) / flush_count).cast("long"))
    n = n.withColumn("event_date", event_time_of(F.col("value")).cast("date"))
    return n.groupBy("partition", "batch_no").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("rows"),
        F.max_by("event_date", "offset").alias("last_event_date"))


def batch_suffix(topic, partition, min_offset, max_offset):
    """A uuid-shaped suffix derived from the batch identity: equal on every retry of the
    same batch, different between batches."""
    h = F.sha2(F.concat_ws("|", topic, partition.cast("string"), min_offset.cast("string"),
                           max_offset.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def batch_names(messages: DataFrame, flush_count: int, ingest_ts) -> DataFrame:
    """Object name of each count batch: ``yyyyMMddHHmmss-partition-min-max-suffix.jsonl``,
    stamped with the event time of its last message (``ingest_ts`` when that has none)."""
    n = numbered(messages).withColumn("batch_no", F.floor((F.col("pos") - 1) / flush_count).cast("long"))
    n = n.withColumn("ev", F.coalesce(event_time_of(F.col("value")), ingest_ts))
    b = n.groupBy("topic", "partition", "batch_no").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.max_by("ev", "offset").alias("ev"))
    stem = F.concat_ws("-", F.date_format("ev", "yyyyMMddHHmmss"), F.col("partition").cast("string"),
                       F.col("min_offset").cast("string"), F.col("max_offset").cast("string"))
    suffix = batch_suffix(F.col("topic"), F.col("partition"), F.col("min_offset"), F.col("max_offset"))
    return b.select("partition", "batch_no", stem.alias("stem"),
                    F.concat(stem, F.lit("-"), suffix, F.lit(".jsonl")).alias("name"))


def time_bucket(ts, seconds: int):
    """Start of the ``seconds``-long bucket since the Unix epoch that holds ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step).cast("long") * step)


def time_batches(messages: DataFrame, interval_seconds: int) -> DataFrame:
    """Messages grouped into arrival-time buckets per partition; empty buckets give no row."""
    m = messages.withColumn("bucket_start", time_bucket(F.col("timestamp"), interval_seconds))
    return m.groupBy("partition", "bucket_start").agg(
        F.count(F.lit(1)).alias("rows"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))


def count_or_time_batches(messages: DataFrame, flush_count: int, interval_seconds: int) -> DataFrame:
    """Batches closed by the flush interval or by the flush count, whichever comes first.

    The interval is a trigger clock aligned to the epoch, as a processing-time trigger is:
    each bucket of arrivals is cut into runs of ``flush_count`` in offset order.  A batch
    closed by size reports ``trigger = 'count'``, the rest ``'time'``."""
    n = numbered(messages).withColumn("bucket_start", time_bucket(F.col("timestamp"), interval_seconds))
    first = n.groupBy("topic", "partition", "bucket_start").agg(F.min("pos").alias("_first"))
    n = n.join(first, ["topic", "partition", "bucket_start"])
    n = n.withColumn("seq", F.floor((F.col("pos") - F.col("_first")) / flush_count).cast("long"))
    b = n.groupBy("topic", "partition", "bucket_start", "seq").agg(
        F.count(F.lit(1)).alias("rows"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))
    return b.select("topic", "partition", "bucket_start", "seq", "rows", "min_offset", "max_offset",
                    F.when(F.col("rows") >= flush_count, F.lit("count")).otherwise(F.lit("time"))
                    .alias("trigger"))

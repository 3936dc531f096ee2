"""Reports on a topic's retained messages: previews, copies, gaps, skew, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.parse import json_parses
from keelson.functions.text import utf8_lenient, utf8_valid
from keelson.operators.batching import numbered
from keelson.operators.indexing import with_max_before, with_position
from keelson.operators.messages import event_time_of, of_topic

PREVIEW_CHARS = 500


def key_text(key):
    """The key as UTF-8 text, or 'N/A' when it is NULL or empty."""
    return F.when(key.isNull() | (F.octet_length(key) == 0), F.lit("N/A")).otherwise(utf8_lenient(key))


def preview(value):
    """The first 500 characters of the value decoded as UTF-8 (invalid bytes as U+FFFD)."""
    return F.substring(utf8_lenient(value), 1, PREVIEW_CHARS)


def message_preview(messages: DataFrame) -> DataFrame:
    m = messages
    is_json = F.coalesce(utf8_valid(F.col("value")) & json_parses(F.col("value").cast("string")), F.lit(False))
    return m.select("topic", "partition", "offset", key_text(F.col("key")).alias("key_text"),
                    is_json.alias("is_json"), preview(F.col("value")).alias("preview"))


def topic_peek(messages: DataFrame, topic: str, n: int = 10) -> DataFrame:
    """The first ``n`` messages of a topic by offset, then partition; a read-only peek (no
    consumer position is stored).  A top-n, so each task keeps only its own first n."""
    m = of_topic(messages, topic)
    first = m.orderBy(F.col("offset").asc(), F.col("partition").asc()).limit(n)
    return first.select("partition", "offset", key_text(F.col("key")).alias("key_text"),
                        preview(F.col("value")).alias("preview"))


def redelivered(messages: DataFrame) -> DataFrame:
    """Groups of messages equal in topic, key bytes and value bytes found at several offsets."""
    m = messages
    g = m.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.countDistinct("partition").alias("partitions"))
    return g.where(F.col("copies") > 1).select(
        "topic", F.col("key").cast("string").alias("key_text"),
        utf8_lenient(F.col("value")).alias("value_text"), "copies", "first_offset", "last_offset",
        "partitions")


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Holes between consecutive retained offsets of each partition.

    With positions p from a balanced ordering, ``offset - p`` is constant along each run of
    contiguous offsets, so runs come from one aggregate; runs are numbered the same way and
    each is joined to the next one by number, so no partition's runs meet in one task."""
    n = numbered(messages).withColumn("run", F.col("offset") - F.col("pos"))
    runs = n.groupBy("topic", "partition", "run").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    runs = with_position(runs, ["lo"], ["topic", "partition"], out="rp")
    nxt = runs.select("topic", "partition", (F.col("rp") - 1).alias("rp"), F.col("lo").alias("next_lo"))
    return runs.join(nxt, ["topic", "partition", "rp"]).select(
        "topic", "partition", F.col("hi").alias("after_offset"), F.col("next_lo").alias("before_offset"),
        (F.col("next_lo") - F.col("hi") - 1).alias("missing"))


def partition_key_skew(messages: DataFrame) -> DataFrame:
    """Per partition: messages, distinct keys, the most frequent key (ties: smallest text)
    and its share.  Key counts are partial aggregates, so a hot key is never one task."""
    m = messages
    totals = m.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))
    per_key = m.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"))
    top = per_key.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("distinct_keys"), F.max("n").alias("top_key_messages"))
    best = (per_key.join(top, ["topic", "partition"])
            .where(F.col("n") == F.col("top_key_messages"))
            .groupBy("topic", "partition")
            .agg(F.min(utf8_lenient(F.col("key"))).alias("top_key")))
    out = totals.join(top, ["topic", "partition"], "left").join(best, ["topic", "partition"], "left")
    return out.select("topic", "partition", "messages",
                      F.coalesce(F.col("distinct_keys"), F.lit(0)).alias("distinct_keys"), "top_key",
                      "top_key_messages",
                      (F.col("top_key_messages") / F.col("messages")).cast("double").alias("share"))


def event_lag(messages: DataFrame, topic: str) -> DataFrame:
    """Delivery lag (arrival timestamp minus invoicedate read as UTC, in seconds) and late
    arrivals (an invoicedate below one already seen at a lower offset) per partition and day."""
    m = of_topic(messages, topic)
    m = m.withColumn("ev", event_time_of(F.col("value"))).select("partition", "offset", "timestamp", "ev")
    m = m.where(F.col("ev").isNotNull())
    m = with_max_before(m, ["partition"], "offset", "ev", "seen_max")
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.to_utc_timestamp(F.col("ev").cast("timestamp"), "UTC"))) / 1e6
    m = m.withColumn("lag", lag).withColumn("day", F.to_date(F.col("timestamp")))
    return m.groupBy("partition", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count_if(F.col("ev") < F.col("seen_max")).alias("late"))


def consumer_lag(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Retained messages each partition's consumer has not consumed yet.

    ``committed`` holds ``topic, partition, committed_offset`` (the highest consumed
    offset); partitions without one have consumed nothing."""
    m = messages
    span = m.groupBy("topic", "partition").agg(F.min("offset").alias("earliest_offset"),
                                               F.max("offset").alias("latest_offset"))
    joined = m.select("topic", "partition", "offset").join(committed, ["topic", "partition"], "left")
    pending = joined.groupBy("topic", "partition").agg(
        F.first("committed_offset", ignorenulls=True).alias("committed_offset"),
        F.count_if(F.col("committed_offset").isNull() | (F.col("offset") > F.col("committed_offset")))
        .alias("lag"))
    return span.join(pending, ["topic", "partition"]).select(
        "topic", "partition", "earliest_offset", "latest_offset", "committed_offset", "lag")


def landed_positions(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Highest offset per partition whose value bytes have landed in the lake."""
    landed = lines.select(F.col("line").alias("value")).distinct()
    m = messages.join(landed, "value", "left_semi")
    return m.groupBy("topic", "partition").agg(F.max("offset").alias("committed_offset"))



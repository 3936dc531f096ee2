"""Jobs over a topic's retained messages: decoding, batching, quarantine and statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import contracts, tables
from keelson.functions.parse import iso_datetime
from keelson.functions.text import binary_text as binary_text_col
from keelson.functions.text import iso_text
from keelson.operators import batching, quality, topics
from keelson.operators.messages import (invoicedate_field, of_topic,
                                        value_object)
from keelson.session import new_run_dir

TRANSACTIONS_TOPIC = "raw_transactions"
PROFILES_TOPIC = "raw_customer_demographics"
DEFAULT_INGEST_TS = dt.datetime(2024, 1, 15, 12, 0, 0)


def _messages(spark, root):
    return tables.load(spark, root, "topic_messages")


def message_preview(spark: SparkSession, root: str) -> DataFrame:
    """Key text or N/A, whether the value is JSON, and a 500-character preview."""
    return topics.message_preview(_messages(spark, root))


def binary_text(spark: SparkSession, root: str) -> DataFrame:
    """Each value as UTF-8 text when valid, else lower-case hex."""
    m = _messages(spark, root)
    return m.select("topic", "partition", "offset", binary_text_col(F.col("value")).alias("text"))


def timestamp_iso_text(spark: SparkSession, root: str) -> DataFrame:
    """Arrival timestamps (UTC) as ISO text, fraction only when non-zero."""
    m = _messages(spark, root)
    return m.select("topic", "partition", "offset", iso_text(F.col("timestamp")).alias("text"))


TIMESTAMP_ISO_TEXT_SQL = """
SELECT DISTINCT topic, "partition", "offset",
  CASE WHEN microsecond(timezone('UTC', "timestamp")) % 1000000 = 0
       THEN strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%f') END AS text
FROM topic_messages
"""


def payload_date_extract(spark: SparkSession, root: str) -> DataFrame:
    """The value's top-level invoicedate text, NULL when absent or unparsable."""
    m = _messages(spark, root)
    return m.select("topic", "partition", "offset", invoicedate_field(value_object(F.col("value"))).alias("field"))


def event_date_fallback(spark: SparkSession, root: str, ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """Event time from the value's invoicedate, or one ingestion timestamp for the run."""
    m = _messages(spark, root)
    ev = iso_datetime(invoicedate_field(value_object(F.col("value"))))
    return m.select("topic", "partition", "offset",
                    F.coalesce(ev, F.lit(ingest_ts).cast("timestamp_ntz")).alias("event_ts"),
                    ev.isNull().alias("used_fallback"))


def batch_manifest(spark: SparkSession, root: str, contract_id: int = 1) -> DataFrame:
    """Per flush batch: partition, offsets, rows and the last message's event date."""
    c = contracts.load_contract(spark, root, contract_id)
    return batching.batch_manifest(of_topic(_messages(spark, root), c.topic), c.flush_message_count)


def batch_object_name(spark: SparkSession, root: str, contract_id: int = 1,
                      ingest_ts: dt.datetime = DEFAULT_INGEST_TS) -> DataFrame:
    """Object name of each flush batch, stable across retries."""
    c = contracts.load_contract(spark, root, contract_id)
    return batching.batch_names(of_topic(_messages(spark, root), c.topic), c.flush_message_count,
                                F.lit(ingest_ts).cast("timestamp_ntz"))


def count_flush_batches(spark: SparkSession, root: str, contract_id: int = 2) -> DataFrame:
    """Batches of the contract's flush count per partition; the last partial batch counts."""
    c = contracts.load_contract(spark, root, contract_id)
    return batching.count_batches(of_topic(_messages(spark, root), c.topic), c.flush_message_count)


def time_flush_batches(spark: SparkSession, root: str, contract_id: int = 1) -> DataFrame:
    """Arrival-time buckets of the contract's flush interval per partition."""
    c = contracts.load_contract(spark, root, contract_id)
    return batching.time_batches(of_topic(_messages(spark, root), c.topic), c.flush_interval_seconds)


TIME_FLUSH_BATCHES_SQL = """
SELECT "partition", to_timestamp(floor(epoch_us("timestamp") / 30000000) * 30) AS bucket_start,
       count(*) AS rows, min("offset") AS min_offset, max("offset") AS max_offset
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'raw_transactions')
GROUP BY ALL
"""


def count_or_time_flush(spark: SparkSession, root: str, contract_id: int = 1) -> DataFrame:
    """Batches closed by flush count or flush interval, whichever comes first."""
    c = contracts.load_contract(spark, root, contract_id)
    return batching.count_or_time_batches(of_topic(_messages(spark, root), c.topic),
                                          c.flush_message_count, c.flush_interval_seconds)


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per partition, retained messages beyond the landing consumer's position (the highest
    offset whose value has landed in the lake)."""
    msgs = _messages(spark, root)
    committed = topics.landed_positions(msgs, tables.load(spark, root, "bronze_lines"))
    return topics.consumer_lag(msgs, committed)


def topic_peek(spark: SparkSession, root: str, topic: str = TRANSACTIONS_TOPIC, n: int = 10) -> DataFrame:
    """First ``n`` messages of a topic from its earliest retained offset."""
    return topics.topic_peek(_messages(spark, root), topic, n)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages published more than once (same topic, key and value)."""
    return topics.redelivered(_messages(spark, root))


REDELIVERED_MESSAGES_SQL = """
SELECT topic, try(decode(key)) AS key_text, try(decode(value)) AS value_text, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset, count(DISTINCT "partition") AS partitions
FROM (SELECT DISTINCT * FROM topic_messages) GROUP BY topic, key, value HAVING count(*) > 1
"""


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each partition's retained offsets."""
    return topics.offset_gaps(_messages(spark, root))


OFFSET_GAP_REPORT_SQL = """
SELECT topic, "partition", after_offset, before_offset, before_offset - after_offset - 1 AS missing FROM (
  SELECT topic, "partition", "offset" AS after_offset,
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before_offset
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
WHERE before_offset > after_offset + 1
"""


def partition_key_skew(spark: SparkSession, root: str) -> DataFrame:
    """Spread of messages over partitions and the dominant key of each."""
    return topics.partition_key_skew(_messages(spark, root))


def topic_event_lag(spark: SparkSession, root: str, topic: str = TRANSACTIONS_TOPIC) -> DataFrame:
    """Delivery lag and late arrivals per partition and day."""
    return topics.event_lag(_messages(spark, root), topic)


def bad_record_quarantine(spark: SparkSession, root: str, contract_id: int = 1) -> DataFrame:
    """Split raw transaction messages into clean and quarantined outputs (raw value and
    reason kept), then report each message's reason (NULL = clean)."""
    c = contracts.load_contract(spark, root, contract_id)
    out = f"{new_run_dir(spark, 'bad_record_quarantine')}/split"
    classified = quality.classify_messages(of_topic(_messages(spark, root), c.topic), c)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    (classified.select("topic", "partition", "offset", "key", "value", "reason", outcome.alias("outcome"))
     .write.mode("overwrite").partitionBy("outcome").parquet(out))
    landed = spark.read.parquet(out)
    return landed.select("partition", "offset", "reason")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Undeclared fields found in messages on the topics and in landed lines."""
    tx = contracts.load_contract(spark, root, 1)
    prof = contracts.load_contract(spark, root, 2)
    return quality.schema_drift_report(_messages(spark, root), tables.load(spark, root, "bronze_lines"),
                                       {tx.topic: tx, prof.topic: prof}, tx, tx.topic)


def topic_retention_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: the retained offset and time range, and how many retained
    messages have (or have not yet) landed in the lake, matched by value bytes."""
    msgs = _messages(spark, root)
    landed = tables.load(spark, root, "bronze_lines").select(F.col("line").alias("value")).distinct() \
        .withColumn("_landed", F.lit(True))
    m = msgs.join(landed, "value", "left")
    return m.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"), F.max("offset").alias("latest_offset"),
        F.min("timestamp").alias("earliest_time"), F.max("timestamp").alias("latest_time"),
        F.count(F.lit(1)).alias("retained"), F.count_if(F.col("_landed").isNotNull()).alias("landed"),
        F.count_if(F.col("_landed").isNull()).alias("not_landed"))


TOPIC_RETENTION_GAP_SQL = """
WITH landed AS (SELECT DISTINCT line AS value FROM bronze_lines)
SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") AS latest_offset,
       min("timestamp") AS earliest_time, max("timestamp") AS latest_time, count(*) AS retained,
       count(*) FILTER (WHERE l.value IS NOT NULL) AS landed, count(*) FILTER (WHERE l.value IS NULL) AS not_landed
FROM topic_messages m LEFT JOIN landed l ON m.value = l.value
GROUP BY topic, "partition"
"""


# Expected results of the jobs above, as DuckDB statements over the same tables.
BINARY_TEXT_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN NULL WHEN try(decode(value)) IS NOT NULL THEN decode(value)
            ELSE lower(hex(value)) END AS text
FROM topic_messages
"""

_VALUE_TEXT = """
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS obj
  FROM (SELECT *, try(decode(value)) AS t FROM topic_messages)"""

_INVOICEDATE = """CASE WHEN json_type(obj, '$.invoicedate') = 'VARCHAR'
                  THEN json_extract_string(obj, '$.invoicedate') END"""

_ISO = r"""CASE WHEN regexp_matches(f, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
           THEN TRY_CAST(replace(f, 'T', ' ') AS TIMESTAMP) END"""

PAYLOAD_DATE_EXTRACT_SQL = f"""
SELECT topic, "partition", "offset", {_INVOICEDATE} AS field FROM ({_VALUE_TEXT})
"""

EVENT_DATE_FALLBACK_SQL = f"""
SELECT topic, "partition", "offset", coalesce(ev, TIMESTAMP '2024-01-15 12:00:00') AS event_ts,
       ev IS NULL AS used_fallback
FROM (SELECT *, {_ISO} AS ev FROM (SELECT *, {_INVOICEDATE} AS f FROM ({_VALUE_TEXT})))
"""

COUNT_FLUSH_BATCHES_SQL = """
SELECT "partition", batch_no, count(*) AS rows, min("offset") AS min_offset, max("offset") AS max_offset
FROM (SELECT "partition", "offset",
             (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 50 AS batch_no
      FROM topic_messages WHERE topic = 'raw_customer_demographics')
GROUP BY ALL
"""

BATCH_MANIFEST_SQL = f"""
SELECT "partition", batch_no, min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS rows,
       arg_max_null(CAST(ev AS DATE), "offset") AS last_event_date
FROM (SELECT *, {_ISO} AS ev,
             (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 1000 AS batch_no
      FROM (SELECT *, {_INVOICEDATE} AS f FROM ({_VALUE_TEXT}) WHERE topic = 'raw_transactions'))
GROUP BY ALL
"""

PARTITION_KEY_SKEW_SQL = """
WITH k AS (SELECT topic, "partition", key, count(*) AS n FROM topic_messages WHERE key IS NOT NULL GROUP BY ALL),
top AS (SELECT topic, "partition", count(*) AS distinct_keys, max(n) AS top_key_messages FROM k GROUP BY ALL),
best AS (SELECT k.topic, k."partition", min(try(decode(k.key))) AS top_key FROM k JOIN top USING (topic, "partition")
         WHERE k.n = top.top_key_messages GROUP BY ALL),
tot AS (SELECT topic, "partition", count(*) AS messages FROM topic_messages GROUP BY ALL)
SELECT tot.topic, tot."partition", messages, coalesce(distinct_keys, 0) AS distinct_keys, top_key, top_key_messages,
       top_key_messages / messages AS share
FROM tot LEFT JOIN top USING (topic, "partition") LEFT JOIN best USING (topic, "partition")
"""

"""Taking over an existing lake, filling its gaps from the topic, and planning compaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import contracts, tables
from keelson.functions.text import date_parts
from keelson.operators.extract import ts_literal
from keelson.operators.messages import event_time_of, of_topic, parse_once, path_parts
from keelson.plans import landing
from keelson.plans.ledger import Ledger, committed_watermark, live_runs
from keelson.plans.transactions import Run, incremental_to_bronze
from keelson.session import new_run_dir

LINE = ["year", "month", "day", "line"]


def line_times(lines: DataFrame) -> DataFrame:
    """``lines`` with ``time``: the invoicedate of the value, else the stamp that begins the
    object's file name, else NULL."""
    stamp = F.regexp_extract("object_name", r"([0-9]{14})[^/]*$", 1)
    begins = F.col("object_name").rlike(r"(^|/)[0-9]{14}[^/]*$")
    named = F.when(begins, F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz"))
    return parse_once(lines, F.coalesce(event_time_of(F.col("line")), named), "time")


def continued_lake_load(spark: SparkSession, root: str, contract_id: int = 1, lake: str | None = None,
                        ledger_path: str | None = None) -> DataFrame:
    """Continue the transactions load in a lake whose lines carry no run id.

    The first run takes the lake over: earlier lines later than the committed watermark were
    left by a run that never finished, and are listed as replaced.  That list and the new lines
    count from the moment the run's ledger row is there, so readers see the old lines or the
    new ones and never both.  No earlier object is rewritten.  Later runs land only newer rows.

    Returns every line that counts afterwards: origin (kept or landed), its folder and bytes."""
    contract = contracts.load_contract(spark, root, contract_id)
    run = Run(spark, "continued_lake_load", lake, ledger_path)
    history = tables.load(spark, root, "load_runs")
    ledger, path = Ledger(spark, run.ledger, history=history), run.prefix_path(contract)
    earlier, replaced = tables.load(spark, root, "bronze_lines"), f"{run.lake}/replaced/contract_id={contract_id}"
    taken_over = live_runs(Ledger(spark, run.ledger).read(), contract_id)
    if taken_over.isEmpty():
        low = ts_literal(committed_watermark(ledger.read(), contract.initial_watermark_value, contract_id=contract_id))
        line_times(earlier).filter(F.col("time") > low).select("object_name", "line_no").write.mode("overwrite").parquet(replaced)
    incremental_to_bronze(spark, tables.load(spark, root, tables.SOURCE_TABLE), contract, ledger, path)

    parts = path_parts(F.col("object_name"))
    kept = earlier.join(spark.read.schema("object_name string, line_no long").parquet(replaced), ["object_name", "line_no"],
                        "left_anti").select(F.lit("kept").alias("origin"), *[parts[c].alias(c) for c in LINE[:3]], "line")
    # read the ledger again: what counts is what it names now
    own = live_runs(Ledger(spark, run.ledger).read(), contract_id)
    landed = landing.read_runs(spark, path, own).select(
        F.lit("landed").alias("origin"), *LINE[:3], F.col("value").cast("binary").alias("line"))
    return kept.unionByName(landed)


def missing_messages(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Messages whose value none of the ``known`` SHA-256 digests stands for; only digests move."""
    return messages.withColumn("digest", F.sha2("value", 256)).join(known.select("digest").distinct(), "digest", "left_anti")


def lake_gap_repair(spark: SparkSession, root: str, lake: str | None = None, topic: str = "raw_transactions",
                    ingest_date: dt.date = dt.date(2024, 1, 15)) -> DataFrame:
    """Land every retained message that no line of the lake holds, and return those messages.

    The repaired messages are listed in an index beside their lines, which is written last; a
    repair that fails before that is done again, and a second one finds nothing missing.
    Objects that were in the lake stay as they are."""
    lake = lake or f"{new_run_dir(spark, 'lake_gap_repair')}/lake"
    index = Ledger(spark, f"{lake}/repaired")  # read by path, absent before the first repair
    lines = tables.load(spark, root, "bronze_lines").select(F.sha2("line", 256).alias("digest"))
    done = spark.read.parquet(index.path) if index._exists() else None
    known = lines if done is None else lines.unionByName(done.select("digest"))
    messages = of_topic(tables.load(spark, root, "topic_messages"), topic).filter("value is not null")
    day = F.coalesce(event_time_of(F.col("value")).cast("date"), F.lit(ingest_date))
    dated = parse_once(missing_messages(messages, known).select("partition", "offset", "value", "digest"), day, "date")
    run_id = 1 if done is None else (done.agg(F.max("run_id")).first()[0] or 0) + 1
    found = f"{new_run_dir(spark, 'missing_messages')}/table"
    dated.select("partition", "offset", *[c.alias(n) for n, c in date_parts(F.col("date")).items()], "value", "digest",
                 F.lit(run_id).cast("long").alias("run_id")).write.parquet(found)
    missing = spark.read.parquet(found)
    landing.land_lines(missing, f"{lake}/lines", run_id=run_id)
    missing.drop("value").write.mode("append").parquet(index.path)
    return missing.select("partition", "offset", *LINE[:3], F.col("value").alias("line"))


def landing_file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per folder of the lake: objects, lines and bytes, the smallest and largest object, and how
    many objects the contract's flush count would have needed."""
    folder = F.regexp_extract("object_name", r"^(.*/)?", 0)
    objects = tables.load(spark, root, "bronze_lines").groupBy(folder.alias("folder"), "object_name").agg(
        F.count("*").alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    own = tables.load(spark, root, "dataset_contracts").filter(F.col("prefix").endswith("/")).select(
        "prefix", "contract_id", "flush_message_count")
    folders = objects.select("folder").distinct()
    limits = folders.join(F.broadcast(own), folders.folder.startswith(own.prefix)).groupBy("folder").agg(
        F.max_by("flush_message_count", F.struct(F.length("prefix"), "contract_id")).alias("flush_count"))
    flush = F.when(F.col("flush_count") > 0, F.col("flush_count"))
    sized = objects.join(limits.select("folder", flush.alias("flush_count")), "folder", "left")
    total = F.sum("n")
    return sized.groupBy("folder", "flush_count").agg(
        F.count("*").alias("objects"), total.alias("lines"), F.sum("bytes").cast("long").alias("bytes"),
        F.min("n").alias("smallest"), F.max("n").alias("largest"),
        F.when(F.col("flush_count").isNotNull(), F.count_if(F.col("n") >= F.col("flush_count"))).alias("full_objects"),
        F.ceil(total / F.col("flush_count")).cast("long").alias("needed_objects"))


LANDING_FILE_SIZES_SQL = r"""
WITH objects AS (SELECT regexp_extract(object_name, '^(.*/)?') AS folder, object_name, count(*) AS n,
                        sum(octet_length(line) + 1) AS bytes FROM bronze_lines GROUP BY 1, 2),
limits AS (SELECT folder, CASE WHEN flush_message_count > 0 THEN flush_message_count END AS flush_count
           FROM (SELECT DISTINCT folder FROM objects) JOIN dataset_contracts
                ON prefix LIKE '%/' AND starts_with(folder, prefix)
           QUALIFY row_number() OVER (PARTITION BY folder ORDER BY length(prefix) DESC, contract_id DESC) = 1)
SELECT folder, flush_count, count(*) AS objects, sum(n) AS lines, sum(bytes) AS bytes, min(n) AS smallest,
       max(n) AS largest, CASE WHEN flush_count IS NOT NULL THEN count(*) FILTER (n >= flush_count) END AS full_objects,
       CAST(ceil(sum(n) / flush_count) AS BIGINT) AS needed_objects
FROM objects LEFT JOIN limits USING (folder) GROUP BY folder, flush_count
"""

"""The scheduled load: every contract goes on where its last committed run ended."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import contracts, tables
from keelson.contracts import Contract
from keelson.functions.encode import JSON_OPTIONS
from keelson.functions.text import date_parts, iso_text
from keelson.operators.extract import integer_cursor, ts_literal
from keelson.plans.contract_runs import usable_contracts
from keelson.plans.delivery import deliver
from keelson.plans.file_loads import keyed_records
from keelson.plans.ledger import Ledger, committed_watermark, live_runs
from keelson.plans.transactions import Run, encode
from keelson.sources import files as fs

INGEST_DATE = dt.date(2024, 1, 15)
DELIVERED = ["contract_id", "key", "value", "year", "month", "day"]


def newer_rows(source: DataFrame, contract: Contract, ledger: DataFrame) -> tuple[DataFrame, dict]:
    """Rows of a table above the contract's committed watermark, and the watermarks for the
    ledger.  The upper bound is fixed here, so rows that arrive meanwhile wait for the next run.
    In full mode all rows are new."""
    if contract.load_mode == "full":
        return source, {"watermark_type": "na"}
    low = committed_watermark(ledger, contract.initial_watermark_value, contract_id=contract.contract_id)
    timed = contract.watermark_type == "timestamp"
    cursor = F.col(contract.watermark_column) if timed else integer_cursor(F.col(contract.watermark_column))
    newer = source.filter(cursor > (ts_literal(low) if timed else F.lit(int(low))))
    top = newer.agg(F.max(cursor).alias("top")).select("top", (iso_text(F.col("top")) if timed else F.col("top").cast("string"))
                                                       .alias("text")).first()
    marks = {"watermark_type": contract.watermark_type, "low_value": low, "high_value": low if top.top is None else top.text}
    return newer.filter(cursor <= F.lit(top.top)), marks


def table_messages(rows: DataFrame, contract: Contract, date_field: str, ingest_date: dt.date) -> DataFrame:
    own_date = F.col(date_field).try_cast("date") if date_field in rows.columns else F.lit(None).cast("date")
    return encode(rows, contract, F.coalesce(own_date, F.lit(ingest_date)))


def newer_files(files: DataFrame, contract: Contract, ledger: DataFrame, now: Column) -> DataFrame:
    """The contract's files modified since its last run began, and not after ``now``."""
    own = fs.classify(files.filter(F.col("dataset") == contract.entity_name)).filter(F.col("ftype") == contract.file_type)
    last = live_runs(ledger, contract.contract_id).agg(F.max_by(F.unix_micros("started_at"), "run_id")).first()[0]
    fresh = own.filter(F.col("modified_at") <= now)
    return fresh if last is None else fresh.filter(F.col("modified_at") > F.timestamp_micros(F.lit(last)))


def file_messages(files: DataFrame, contract: Contract, date_field: str, ingest_date: dt.date) -> DataFrame:
    """Keyed records of readable files, and unreadable files and records with their ``reason``."""
    readable = files.filter("unreadable is null")
    if contract.file_type == "csv":
        delimited = readable.withColumn("delimiter", F.coalesce("delimiter", F.lit(contract.csv_delimiter)))
        records = keyed_records(fs.csv_rows(delimited), contract, ingest_date, date_field)
    else:
        key = F.to_json(F.struct(*[F.col("obj")[k].alias(k) for k in contract.primary_keys]), JSON_OPTIONS)
        records = fs.json_rows(readable).select(
            "file_name", F.col("position").alias("record_no"), key.alias("key"), F.col("element").alias("value"),
            *[c.alias(n) for n, c in date_parts(F.lit(ingest_date)).items()], F.lit(None).cast("string").alias("reason"))
    unread = files.filter("unreadable is not null").select("file_name", F.col("unreadable").alias("reason"))
    return records.unionByName(unread, allowMissingColumns=True)


def scheduled_run(spark: SparkSession, root: str, lake: str | None = None, ledger_path: str | None = None,
                  ingest_date: dt.date = INGEST_DATE, date_field: str = "invoicedate", servers: str | None = None) -> DataFrame:
    """Load what is new for every usable contract into one lake and ledger.

    Each contract's records are published, landed below its prefix and then entered in the
    ledger.  A contract that fails has no new ledger row, so its next run takes the same run
    number, starts at the same place and replaces the lines left behind; the others go on.
    Outcomes and counts go to ``summary`` in the run's folder, unreadable files and overlong
    records to ``quarantine``.

    Returns every record landed by this run with its contract."""
    run = Run(spark, "scheduled_run", lake, ledger_path)
    ledger, writing = Ledger(spark, run.ledger, history=tables.load(spark, root, "load_runs")), Lock()
    before = ledger.read()
    started = dt.datetime.now(dt.timezone.utc)

    def load(contract: Contract) -> tuple[DataFrame, int]:
        number = contract.contract_id
        if contract.source_type == "rdbms":
            rows, marks = newer_rows(tables.load(spark, root, contract.entity_name), contract, before)
            messages = table_messages(rows, contract, date_field, ingest_date)
        else:
            files = newer_files(tables.load(spark, root, "source_files"), contract, before, F.lit(started))
            found = f"{run.dir}/records/{number}"
            file_messages(files, contract, date_field, ingest_date).write.parquet(found)
            records, marks = spark.read.parquet(found), {"watermark_type": "na"}
            records.filter("reason is not null").select("file_name", "record_no", "reason").write.parquet(
                f"{run.dir}/quarantine/contract_id={number}")
            messages = records.filter("reason is null").select(*DELIVERED[1:])
        run_id = (before.filter(F.col("contract_id") == number).agg(F.max("run_id")).first()[0] or 0) + 1
        sent, count = deliver(messages, contract, run, run_id, servers)
        with writing:
            ledger.append([{"contract_id": number, "dataset": contract.entity_name, "run_id": run_id, "rows_loaded": count,
                            "started_at": started, "finished_at": dt.datetime.now(dt.timezone.utc), **marks}])
        return sent.withColumn("contract_id", F.lit(number).cast("long")), count

    def outcome(contract: Contract) -> tuple:
        try:
            sent, count = load(contract)
            return sent, (contract.contract_id, "loaded", count, count, None)
        except Exception as error:  # told in the summary; the other contracts go on
            return None, (contract.contract_id, "failed", None, None, str(error))

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(outcome, usable_contracts(spark, root)))
    spark.createDataFrame([row for _, row in results], "contract_id long, outcome string, produced long, landed long, error string") \
        .write.parquet(f"{run.dir}/summary")
    loaded = [sent.select(*DELIVERED) for sent, _ in results if sent is not None]
    if not loaded:
        raise RuntimeError(f"every contract failed: {[row[-1] for _, row in results]}")
    return reduce(DataFrame.unionByName, loaded)

"""Loads of landing-zone files that are read by their path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.contracts import Contract
from keelson.functions.encode import JSON_OPTIONS
from keelson.functions.parse import clean_datetime
from keelson.functions.text import date_parts
from keelson.plans.delivery import deliver
from keelson.plans.ledger import Ledger
from keelson.plans.transactions import Run
from keelson.sources.csv_files import csv_file_rows


def named_fields() -> Column:
    """The record's fields with their header names as written; missing and empty ones are NULL."""
    def field(name, i):
        value = F.get(F.col("fields"), i)
        return F.struct(name.alias("name"), F.when(value != "", value).alias("value"))
    return F.transform("header", field)


def field(named: Column, name: str) -> Column:
    """A field by its name in any case; of columns with one name the last counts."""
    return F.try_element_at(F.filter(named, lambda f: F.lower(F.trim(f["name"])) == name.lower()), F.lit(-1))["value"]


def record_value(named: Column) -> Column:
    """JSON object of all fields; of columns with one name the last counts."""
    later = lambda i: F.transform(F.slice(named, i + 2, F.size(named)), lambda f: f["name"])
    last = F.filter(named, lambda f, i: ~F.array_contains(later(i), f["name"]))
    return F.to_json(F.map_from_entries(last), JSON_OPTIONS)


def keyed_records(rows: DataFrame, contract: Contract, ingest_date: dt.date, date_field: str = "invoicedate") -> DataFrame:
    """CSV records (file_name, record_no, header, fields) as messages with their date folder.

    ``reason`` says why a record can't be loaded: it has more fields than its header."""
    named = F.col("named")
    day = F.coalesce(clean_datetime(field(named, date_field)).cast("date"), F.lit(ingest_date))
    key = F.to_json(F.struct(*[field(named, k).alias(k) for k in contract.primary_keys]), JSON_OPTIONS)
    reason = F.when(F.size("fields") > F.size("header"), "more fields than the header")
    return rows.withColumn("named", named_fields()).select(
        "file_name", "record_no", key.alias("key"), record_value(named).alias("value"), day.alias("date"), reason.alias("reason")) \
        .select("file_name", "record_no", "key", "value", *[c.alias(n) for n, c in date_parts(F.col("date")).items()], "reason")


def csv_to_bronze(spark: SparkSession, path: str, contract: Contract, ingest_date: dt.date, lake: str | None = None,
                  ledger_path: str | None = None, date_field: str = "invoicedate", servers: str | None = None) -> DataFrame:
    """Load CSV files below ``path`` in full: publish each record under the contract's key and
    land it as a JSON line under its own date, or the ingest date when it names none.

    Records with more fields than the header go to a quarantine with their reason.  The ledger
    row comes last and holds the count landed, which must equal the count published; a run that
    stops earlier is done again under its number and replaces its lines.  Returns what landed."""
    run = Run(spark, "csv_to_bronze", lake, ledger_path)
    ledger = Ledger(spark, run.ledger)
    run_id = ledger.next_run_id(contract.entity_name)
    rows = csv_file_rows(spark, path, contract.delimiter or ",")
    keyed_records(rows, contract, ingest_date, date_field).write.parquet(f"{run.dir}/records")
    records = spark.read.parquet(f"{run.dir}/records")
    good, landed = deliver(records.filter("reason is null").drop("reason"), contract, run, run_id, servers)
    ledger.append([{"contract_id": contract.contract_id, "dataset": contract.entity_name, "run_id": run_id,
                    "watermark_type": "na", "rows_loaded": landed}])
    return good

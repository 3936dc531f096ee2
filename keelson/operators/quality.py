"""Contract checks, quarantine reasons and reports on suspicious source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.contracts import FILE_TYPES, LOAD_MODES, SOURCE_TYPES, WATERMARK_TYPES, Contract
from keelson.functions.parse import DECIMAL_10_4_SHAPE, WHOLE_NUMBER_SHAPE, iso_datetime, json_parses
from keelson.functions.text import utf8_valid
from keelson.operators.messages import (event_time_of, parse_once,
                                        path_date, value_fields, value_keys)

# ---------------------------------------------------------------------------------------
# Declared types


def text_fails_type(text: Column, declared: str) -> Column:
    """Whether non-NULL text fails the declared contract type (NULL text never fails)."""
    t = F.trim(text)
    if declared == "integer":
        return ~t.rlike(WHOLE_NUMBER_SHAPE)
    if declared == "decimal":
        return ~t.rlike(DECIMAL_10_4_SHAPE)
    if declared == "timestamp":
        return iso_datetime(text).isNull()
    return F.lit(False)


def _native_matches(dtype: T.DataType, declared: str) -> bool:
    if declared == "integer":
        return isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if declared == "decimal":
        return isinstance(dtype, T.DecimalType)
    if declared == "timestamp":
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    if declared == "string":
        return True
    return False


def field_conformance(df: DataFrame, contract: Contract) -> DataFrame:
    """Per declared field: NULL count, values failing the declared type, and violations.

    One scan and one aggregate; columns whose Spark type already matches are never bad."""
    types = {f.name.lower(): (f.name, f.dataType) for f in df.schema.fields}
    aggs, rows = [], []
    for i, fld in enumerate(contract.fields, start=1):
        hit = types.get(fld.name.lower())
        if hit is None:
            nulls, bad = F.count(F.lit(1)), F.lit(0)
        else:
            c = F.col(hit[0])
            nulls = F.count_if(c.isNull())
            bad = F.lit(0) if _native_matches(hit[1], fld.type) else F.count_if(
                c.isNotNull() & text_fails_type(c.cast("string"), fld.type))
        aggs += [nulls.cast("long").alias(f"n{i}"), bad.cast("long").alias(f"b{i}")]
        rows.append(F.struct(F.lit(i).alias("ordinal"), F.lit(fld.name).alias("field"),
                             F.lit(fld.type).alias("declared_type"),
                             F.lit(bool(fld.nullable)).alias("nullable"),
                             F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("bad")))
    out = df.agg(*aggs).select(F.inline(F.array(*rows)))
    return out.withColumn("violations", F.col("bad") + F.when(F.col("nullable"), F.lit(0))
                          .otherwise(F.col("nulls")))


# ---------------------------------------------------------------------------------------
# Contracts


def contract_errors(contracts: DataFrame) -> DataFrame:
    """Every rule each contract breaks, in rule order, with enumerations compared
    case-insensitively; a missing delimiter or timeout takes its default."""
    def low(c):
        return F.lower(F.col(c))

    mode_ok = low("load_mode").isin(*LOAD_MODES)
    watermark = low("load_mode") == F.lit("watermark")
    flat = low("source_type") == F.lit("flat_file")
    rules = [
        ("bad_source", ~F.coalesce(low("source_type").isin(*SOURCE_TYPES), F.lit(False))),
        ("bad_mode", ~F.coalesce(mode_ok, F.lit(False))),
        ("no_cursor", F.coalesce(watermark, F.lit(False)) & (
            F.coalesce(F.trim(F.col("watermark_column")) == F.lit(""), F.lit(True))
            | ~F.coalesce(low("watermark_type").isin(*WATERMARK_TYPES), F.lit(False)))),
        ("bad_file", F.coalesce(flat, F.lit(False)) & (
            F.col("file_path").isNull()
            | ~F.coalesce(low("file_type").isin(*FILE_TYPES), F.lit(False)))),
        ("bad_prefix", ~F.coalesce(F.col("prefix").endswith("/"), F.lit(False))),
        ("no_fields", F.coalesce(F.size("fields") <= 0, F.lit(True))),
        ("bad_flush", ~F.coalesce((F.col("flush_message_count") > 0)
                                  & (F.col("flush_interval_seconds") > 0), F.lit(False))),
        ("bad_timeout", F.coalesce(F.col("ingestion_timeout_seconds") < 0, F.lit(False))),
    ]
    errs = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                    lambda e: e.isNotNull())
    return contracts.select("contract_id", errs.alias("errors")).withColumn(
        "usable", F.size("errors") == 0)


# ---------------------------------------------------------------------------------------
# Messages


def quarantine_reason(obj: Column, contract: Contract) -> Column:
    """First failing reason of a raw transaction message, NULL when it is clean.

    null_key, invalid_utf8, invalid_json (not a JSON object), missing_field (a required
    field absent or null), bad_type (quantity not whole, invoicedate not a real ISO
    instant, unitprice not a decimal(10,4)).  Undeclared fields never quarantine."""
    required = [f.name for f in contract.fields if not f.nullable]

    def text(name):
        return obj.getField(name)

    missing = F.lit(False)
    for name in required:
        missing = missing | text(name).isNull()
    checks = {
        "quantity": ~F.coalesce(text("quantity").rlike(WHOLE_NUMBER_SHAPE), F.lit(False)),
        "invoicedate": iso_datetime(text("invoicedate")).isNull(),
        "unitprice": ~F.coalesce(text("unitprice").rlike(DECIMAL_10_4_SHAPE), F.lit(False)),
    }
    bad = F.lit(False)
    for name, check in checks.items():
        if name in contract.field_names:
            bad = bad | check
    return (F.when(F.col("key").isNull(), F.lit("null_key"))
            .when(F.col("value").isNotNull() & ~utf8_valid(F.col("value")), F.lit("invalid_utf8"))
            .when(obj.isNull(), F.lit("invalid_json"))
            .when(missing, F.lit("missing_field"))
            .when(bad, F.lit("bad_type")))


def classify_messages(messages: DataFrame, contract: Contract) -> DataFrame:
    """Each distinct message with its quarantine reason (NULL = clean)."""
    m = parse_once(messages, value_fields(F.col("value"), contract.field_names), "_obj")
    return m.withColumn("reason", quarantine_reason(F.col("_obj"), contract)).drop("_obj")


def schema_drift(values: DataFrame, declared, source: str, topic: str) -> DataFrame:
    """Undeclared top-level keys of JSON-object values and how many values hold each."""
    keys = values.select(F.explode(value_keys(F.col("value"))).alias("column"))
    return (keys.where(~F.col("column").isin(*declared))
            .groupBy("column").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), F.lit(topic).alias("topic"), "column", "rows"))


def schema_drift_report(messages: DataFrame, lines: DataFrame, contracts_by_topic: dict,
                        lake_contract: Contract, lake_topic: str) -> DataFrame:
    """Undeclared fields in in-flight messages (per topic) and in landed lines."""
    parts = [schema_drift(messages.where(F.col("topic") == t), c.field_names, "topic", t)
             for t, c in contracts_by_topic.items()]
    landed = lines.select(F.col("line").alias("value"))
    parts.append(schema_drift(landed, lake_contract.field_names, "lake", lake_topic))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------
# Source table reports


def cursor_ties(df: DataFrame, cursor: str = "invoicedate", invoice: str = "invoiceno") -> DataFrame:
    """Cursor values held by more than one row, with rows and distinct invoices."""
    return (df.where(F.col(cursor).isNotNull()).groupBy(cursor)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(invoice).alias("invoices"))
            .where(F.col("rows") > 1))


def duplicate_keys(df: DataFrame, keys=("invoiceno", "stockcode")) -> DataFrame:
    """Declared keys on more than one row: rows, and distinct full rows (NULL equals NULL)."""
    full = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                  F.countDistinct(full).alias("distinct_rows"))
            .where(F.col("rows") > 1))


# ---------------------------------------------------------------------------------------
# Landed lines


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that are not valid UTF-8 or not one JSON value, and whether each is
    the last line of its object (a cut-off final line)."""
    reason = (F.when(~utf8_valid(F.col("line")), F.lit("invalid_utf8"))
              .when(~json_parses(F.col("line").cast("string")), F.lit("invalid_json")))
    bad = lines.select("object_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
    last = lines.groupBy("object_name").agg(F.max("line_no").alias("_last"))
    return (bad.join(last, "object_name")
            .select("object_name", "line_no", "reason",
                    (F.col("line_no") == F.col("_last")).alias("last_in_object")))


def misfiled_lines(lines: DataFrame) -> DataFrame:
    """Lines whose own invoicedate falls on another date than their date folder."""
    out = lines.select("object_name", "line_no", path_date(F.col("object_name")).alias("path_date"),
                       event_time_of(F.col("line")).cast("date").alias("event_date"))
    return out.where(F.col("event_date").isNotNull() & (F.col("event_date") != F.col("path_date")))



"""Landing-zone files held as rows (``file_name, dataset, file_type, delimiter, modified_at,
body``): typing, CSV and JSON-array parsing, all as column expressions.

A file body is one value, so parsing it happens where its row is; the records it yields are
exploded into rows and spread by later stages.  Many files load in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.parse import json_parses

BOM = "﻿"

# One CSV record: quoted sections (which may hold delimiters, doubled quotes and line
# breaks) or runs of unquoted text, ended by LF, CRLF or the end of the body.  A stray quote
# that never closes is taken as text so the rest of the file still splits into records.
CSV_RECORD_RE = r'((?:"(?:[^"]++|"")*+"|[^"\n]++|")*+)(?:\n|$)'


def file_type(df: DataFrame) -> Column:
    """file_type lower-cased, else the file name's extension lower-cased."""
    ext = F.regexp_extract(F.col("file_name"), r"\.([^./]+)$", 1)
    return F.coalesce(F.lower(F.col("file_type")), F.when(ext != F.lit(""), F.lower(ext)))


def strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^" + BOM, "")


def is_blank(body: Column) -> Column:
    """Empty, or only whitespace (line breaks included) after an optional BOM."""
    return strip_bom(body).rlike(r"^\s*$")


def json_array_elements(body: Column) -> Column:
    """The elements of a body holding one JSON array of objects, as JSON text; NULL when
    the body is anything else (object, scalar, truncated, or an array with non-objects)."""
    arr = F.from_json(strip_bom(body), "array<string>")
    ok = arr.isNotNull() & F.forall(
        arr, lambda e: F.ltrim(e).startswith("{") & json_parses(e))
    return F.when(F.ltrim(strip_bom(body)).startswith("[") & json_parses(strip_bom(body)) & ok, arr)


def classify(files: DataFrame) -> DataFrame:
    """Adds ``ftype`` and ``unreadable``: the first reason a file cannot be loaded
    ('empty', 'unsupported_type', 'invalid_json') or NULL."""
    t = file_type(files)
    reason = (F.when(is_blank(F.col("body")), F.lit("empty"))
              .when(~F.coalesce(t.isin("json", "csv"), F.lit(False)), F.lit("unsupported_type"))
              .when((t == F.lit("json")) & json_array_elements(F.col("body")).isNull(),
                    F.lit("invalid_json")))
    return files.withColumn("ftype", t).withColumn("unreadable", reason)


def csv_records(body: Column) -> Column:
    """The non-blank records of a CSV body (BOM removed, CR of CRLF removed), header first."""
    recs = F.regexp_extract_all(strip_bom(body), F.lit(CSV_RECORD_RE), 1)
    recs = F.transform(recs, lambda r: F.regexp_replace(r, r"\r$", ""))
    return F.filter(recs, lambda r: r != F.lit(""))


def _field_pattern(delim: Column) -> Column:
    d = F.regexp_replace(delim, r"([\\^$.|?*+()\[\]{}-])", r"\\$1")
    return F.concat(d, F.lit(r'("(?:[^"]++|"")*+"|[^'), d, F.lit("]*+)"))


def csv_fields(record: Column, delim: Column) -> Column:
    """A CSV record split into its field texts, quotes removed and doubled quotes undone.

    A delimiter is put in front, so that every field, the first and empty ones too, follows one."""
    raw = F.regexp_extract_all(F.concat(delim, record), _field_pattern(delim), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def csv_rows(files: DataFrame) -> DataFrame:
    """One row per CSV data record: ``file_name, record_no`` (1-based), ``header`` (names as
    written) and ``fields`` (texts, possibly shorter or longer than the header)."""
    delim = F.coalesce(F.col("delimiter"), F.lit(","))
    recs = files.select("file_name", "modified_at", delim.alias("_d"),
                        csv_records(F.col("body")).alias("_r"))
    # the header is split before the records are exploded, so each record row carries the
    # header alone and never the whole file's record array
    recs = recs.select("file_name", "modified_at", "_d", "_r",
                       csv_fields(F.coalesce(F.get(F.col("_r"), 0), F.lit("")), F.col("_d")).alias("header"))
    recs = recs.select("file_name", "modified_at", "_d", "header",
                       F.posexplode(F.slice("_r", 2, F.greatest(F.size("_r") - 1, F.lit(0))))
                       .alias("_p", "_rec"))
    return recs.select("file_name", "modified_at", (F.col("_p") + 1).cast("long").alias("record_no"),
                       "header", csv_fields(F.col("_rec"), F.col("_d")).alias("fields"))


def csv_field(header: Column, fields: Column, name: str) -> Column:
    """Text of the column named ``name`` (case-insensitive header match); NULL when the
    column is missing, the record too short, or the field empty."""
    pos = F.array_position(F.transform(header, lambda h: F.lower(F.trim(h))), F.lit(name.lower()))
    v = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
    return F.when(v != F.lit(""), v)


def csv_value_json(header: Column, fields: Column) -> Column:
    """JSON object of a record's fields under the header names as written, in file order;
    empty or missing fields are null.  Of columns with one name the first counts."""
    def entry(h, i):
        v = F.try_element_at(fields, (i + 1).cast("int"))
        return F.struct(h.alias("k"), F.when(v != F.lit(""), v).alias("v"),
                        (F.array_position(header, h) == i + 1).alias("first"))

    entries = F.filter(F.transform(header, entry), lambda e: e["first"])
    return F.to_json(F.map_from_entries(F.transform(entries, lambda e: F.struct(e["k"], e["v"]))),
                     {"ignoreNullFields": "false"})


def json_rows(files: DataFrame) -> DataFrame:
    """One row per element of JSON-array files: ``file_name, position`` (1-based),
    ``element`` (compact JSON text) and ``obj`` (map of key to variant)."""
    el = files.select("file_name", "modified_at",
                      F.posexplode(json_array_elements(F.col("body"))).alias("_p", "element"))
    return el.select("file_name", "modified_at", (F.col("_p") + 1).cast("long").alias("position"),
                     "element", F.try_variant_get(F.try_parse_json(F.col("element")), "$",
                                                  "map<string,variant>").alias("obj"))

"""Topic records and landed lines: identity, decoding and the fields read out of values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.parse import iso_datetime, json_object, json_parses, json_string_field
from keelson.functions.text import utf8_strict

# A retained message is identified by (topic, partition, offset) and a landed line by
# (object_name, line_no): the topic keeps one record per offset and a line number once per
# object, so jobs never de-duplicate on them (that would shuffle whole tables for nothing).
TOPIC_ID = ["topic", "partition", "offset"]
LINE_ID = ["object_name", "line_no"]
# object_name .../year=YYYY/month=MM/day=DD/<batch file>
PATH_DATE_RE = r"year=(\d{4})/month=(\d{2})/day=(\d{2})/"


def of_topic(df: DataFrame, topic: str) -> DataFrame:
    return df.where(F.col("topic") == F.lit(topic))


def value_object(b: Column) -> Column:
    """A binary value parsed as a JSON object (map of key to variant); NULL when the bytes
    are not valid UTF-8 or not a JSON object."""
    return json_object(utf8_strict(b))


def value_fields(b: Column, names) -> Column:
    """The top-level fields ``names`` of a binary value as text (strings decoded, numbers
    and booleans as their JSON text, objects as JSON), in one parse; NULL when the value is
    not valid UTF-8 or not a JSON object."""
    s = utf8_strict(b)
    schema = ", ".join(f"`{n}` string" for n in names)
    ok = json_parses(s) & F.ltrim(s).startswith("{")
    return F.when(ok, F.from_json(s, schema))


def value_keys(b: Column) -> Column:
    """Top-level keys of a binary value that is a valid UTF-8 JSON object, else NULL."""
    s = utf8_strict(b)
    ok = json_parses(s) & F.ltrim(s).startswith("{")
    return F.when(ok, F.json_object_keys(s))


def value_fields_and_keys(b: Column, names) -> Column:
    """``struct(f, k)``: the declared fields as text (as ``value_fields``) and the list of
    top-level keys, from one validity check; NULL when the value is not a JSON object."""
    s = utf8_strict(b)
    schema = ", ".join(f"`{n}` string" for n in names)
    ok = json_parses(s) & F.ltrim(s).startswith("{")
    return F.when(ok, F.struct(F.from_json(s, schema).alias("f"), F.json_object_keys(s).alias("k")))


def event_time_of(b: Column) -> Column:
    """The instant named by a binary value's ``invoicedate`` (ISO text naming a real
    calendar instant), else NULL."""
    return iso_datetime(value_fields(b, ["invoicedate"]).getField("invoicedate"))


def parse_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated once per row.

    The value goes through a one-element generator, so the optimizer cannot copy the
    (costly) JSON parse into every later filter and projection that reads it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def invoicedate_field(obj: Column) -> Column:
    """The top-level ``invoicedate`` of a parsed object when it is a JSON string."""
    return json_string_field(obj, "invoicedate")




def path_date(object_name: Column) -> Column:
    """The date of the ``year=/month=/day=`` folders in an object name."""
    y = F.regexp_extract(object_name, PATH_DATE_RE, 1)
    m = F.regexp_extract(object_name, PATH_DATE_RE, 2)
    d = F.regexp_extract(object_name, PATH_DATE_RE, 3)
    return F.when(y != F.lit(""), F.try_make_timestamp_ntz(y.cast("int"), m.cast("int"), d.cast("int"),
                                                           F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def path_parts(object_name: Column) -> dict:
    """year, month, day text of the folders, and the batch file (last path segment)."""
    return {
        "year": F.regexp_extract(object_name, PATH_DATE_RE, 1),
        "month": F.regexp_extract(object_name, PATH_DATE_RE, 2),
        "day": F.regexp_extract(object_name, PATH_DATE_RE, 3),
        "batch_file": F.regexp_extract(object_name, r"([^/]*)$", 1),
    }

"""Parsing of text found in messages, files and ledgers: JSON values, date-times, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss or yyyy-MM-dd HH:mm:ss with an optional fraction of up to six digits.
ISO_DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# yyyy-MM-dd HH:mm:ss exactly, the form a strict bulk copy accepts.
SQL_DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# M/d/yyyy h:mm AM|PM, month first, 12-hour clock.
US_DATETIME_SHAPE = r"^(?i)\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2} [AP]M$"
US_DATETIME_FORMAT = "M/d/yyyy h:mm a"
WHOLE_NUMBER_SHAPE = r"^-?\d+$"
# A decimal that fits decimal(10,4): up to six integer digits and four fraction digits.
DECIMAL_10_4_SHAPE = r"^-?\d{1,6}(\.\d{1,4})?$"


def iso_datetime(s: Column) -> Column:
    """The instant named by ISO text (no zone), or NULL when the shape or calendar is wrong."""
    return F.when(s.rlike(ISO_DATETIME_SHAPE), s.try_cast("timestamp_ntz"))


def sql_datetime(s: Column) -> Column:
    """The instant of ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    return F.when(s.rlike(SQL_DATETIME_SHAPE), s.try_cast("timestamp_ntz"))


def us_datetime(s: Column) -> Column:
    """The instant of ``M/d/yyyy h:mm AM`` text (AM/PM in any case), else NULL."""
    upper = F.upper(s)
    ts = F.try_to_timestamp(upper, F.lit(US_DATETIME_FORMAT))
    return F.when(s.rlike(US_DATETIME_SHAPE), ts.cast("timestamp_ntz"))


def clean_datetime(s: Column) -> Column:
    """US-style or ISO ``yyyy-MM-dd HH:mm:ss`` text as a timestamp; anything else NULL."""
    return F.coalesce(us_datetime(s), sql_datetime(s))


def whole_number(s: Column) -> Column:
    """Text holding a whole number as bigint, else NULL (blanks are not trimmed)."""
    return F.when(s.rlike(WHOLE_NUMBER_SHAPE), s.try_cast("bigint"))


def decimal_10_4(s: Column) -> Column:
    """Plain decimal text with at most four places that fits decimal(10,4), else NULL."""
    return F.when(s.rlike(DECIMAL_10_4_SHAPE), s.try_cast("decimal(10,4)"))


def pound_price(s: Column) -> Column:
    """Price text with every pound sign and surrounding blanks removed, as decimal(10,4)."""
    return decimal_10_4(F.trim(F.regexp_replace(s, r"\s*£\s*", "")))



def _with_mark(text: Column) -> Column:
    """The text and its own hash as the two elements of one JSON array.  The parser stops after
    the first complete value; anything that trails the text keeps the hash from its place, and
    no text can bring along the hash of itself."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _mark_in_place(pair: Column, text: Column) -> Column:
    mark = F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text)
    return F.coalesce(mark & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.lit(False))


def json_parses(text: Column) -> Column:
    """Whether text is exactly one JSON value, with nothing but white space around it."""
    return _mark_in_place(_with_mark(text), text)


def json_object(text: Column) -> Column:
    """Text that is exactly one JSON object, as a map of its keys to variant values, else NULL."""
    pair = _with_mark(text)
    return F.when(_mark_in_place(pair, text), F.try_variant_get(pair, "$[0]", "map<string,variant>"))


def json_text(v: Column) -> Column:
    """A variant field as text: strings decoded, numbers and booleans as their JSON text,
    objects and arrays as compact JSON, null as NULL."""
    t = F.schema_of_variant(v)
    scalar = F.try_variant_get(v, "$", "string")
    return F.when(v.isNull() | (t == F.lit("VOID")), F.lit(None).cast("string")) \
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.to_json(v)) \
        .otherwise(scalar)


def json_string_field(obj: Column, name: str) -> Column:
    """Field ``name`` of a parsed object when it holds a JSON string, else NULL."""
    v = obj.getItem(name)
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))

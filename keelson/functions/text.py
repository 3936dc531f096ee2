"""Wire text forms of typed values and raw bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_time(ts: Column) -> Column:
    """The UTC wall clock of an instant, whatever zone the session is in; a timestamp without
    a zone stays as it is."""
    seconds = (F.unix_micros(ts.cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.when(F.typeof(ts) == "timestamp", epoch + F.make_dt_interval(secs=seconds)).otherwise(ts.cast("timestamp_ntz"))


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, plus ``.ffffff`` only when the microseconds are non-zero."""
    ts = utc_time(ts)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        frac == F.lit("000000"), whole).otherwise(F.concat(whole, F.lit("."), frac))


def decimal_text(d: Column) -> Column:
    """Plain decimal text keeping the declared scale (``2.5500``, ``-0.0010``)."""
    return d.cast("string")


def utf8_valid(b: Column) -> Column:
    """Whether binary ``b`` holds valid UTF-8."""
    return F.is_valid_utf8(b.cast("string"))


def utf8_lenient(b: Column) -> Column:
    """Binary decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def utf8_strict(b: Column) -> Column:
    """Binary decoded as UTF-8, or NULL when it is not valid UTF-8."""
    s = b.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def binary_text(b: Column) -> Column:
    """The UTF-8 text when ``b`` is valid UTF-8, else lower-case hex, two digits per byte."""
    s = b.cast("string")
    return F.when(F.is_valid_utf8(s), s).otherwise(F.lower(F.hex(b)))


def date_parts(d: Column) -> dict:
    """Zero-padded ``year``, ``month`` and ``day`` strings of a date or timestamp."""
    return {
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd"),
    }


def partition_path(prefix: Column, d: Column) -> Column:
    """``{prefix}year=YYYY/month=MM/day=DD/`` for the calendar date of ``d``."""
    p = date_parts(d)
    return F.concat(prefix, F.lit("year="), p["year"], F.lit("/month="), p["month"],
                    F.lit("/day="), p["day"], F.lit("/"))

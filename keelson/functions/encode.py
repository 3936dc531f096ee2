"""Keyed JSON messages: the message key and the wire value of a source row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.text import binary_text, decimal_text, iso_text

# to_json drops null fields by default; the wire format writes them explicitly.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _column_index(df: DataFrame) -> dict:
    """Case-insensitive map of column name to (actual name, type)."""
    return {f.name.lower(): (f.name, f.dataType) for f in df.schema.fields}


def wire_column(name: str, dtype: T.DataType) -> Column:
    """A column in its wire form: ISO text for timestamps, fixed-scale text for decimals,
    UTF-8 or hex text for bytes, ISO text for dates; other types pass through."""
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_text(c)
    if isinstance(dtype, T.DecimalType):
        return decimal_text(c)
    if isinstance(dtype, T.BinaryType):
        return binary_text(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c


def message_key(df: DataFrame, keys) -> Column:
    """JSON object of the key columns in contract order; a key the table lacks is null.

    Key values are written as text so equal keys give equal bytes."""
    idx = _column_index(df)
    parts = []
    for k in keys:
        hit = idx.get(k.lower())
        v = F.lit(None).cast("string") if hit is None else wire_column(*hit).cast("string")
        parts.append(v.alias(k))
    return F.to_json(F.struct(*parts), JSON_OPTIONS)


def row_value(df: DataFrame, field_names) -> Column:
    """The wire JSON value of a row: the contract's fields in contract order, explicit nulls,
    ISO timestamps and fixed-scale decimal text.  A declared field the table lacks is null."""
    idx = _column_index(df)
    parts = []
    for name in field_names:
        hit = idx.get(name.lower())
        v = F.lit(None).cast("string") if hit is None else wire_column(*hit)
        parts.append(v.alias(name))
    return F.to_json(F.struct(*parts), JSON_OPTIONS)


def project_contract(df: DataFrame, field_names) -> DataFrame:
    """Select the declared fields in declared order; names match case-insensitively."""
    idx = _column_index(df)
    missing = [n for n in field_names if n.lower() not in idx]
    if missing:
        raise ValueError(f"source lacks declared fields {missing}")
    return df.select(*[F.col(idx[n.lower()][0]).alias(n) for n in field_names])

"""Positions and running maxima of rows in an order, computed without funnelling a group
into one task.

A window ``row_number() over (partition by g order by o)`` sends each group to a single
task, and a topic partition or a global order can hold a large share of all rows.  Here
the order is cut into slices at its quantiles, which one sketch over all rows finds, so
that every slice holds about the same number of rows however the values are spread.  A
value that fills several slices alone, such as the time of a bulk insert, is dealt over
them by a hash of the row.  No group's part of a slice is larger than the slice, so one set
of bounds serves all groups.

A row's slice depends on the row and the bounds alone, so every branch of the plan agrees on
it.  Windows run per (slice, group), and a small table with one row per (slice, group)
carries each piece's offset within its group; Spark chooses how to join it by its size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SLICE = "_kslice"
ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 10_000


def _slices(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _as_number(c: Column, dtype: T.DataType) -> Column:
    """The order value as a number; NULL, which sorts first, as the least one."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        c = F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        c = F.unix_date(c).cast("long")
    elif isinstance(dtype, T.IntegralType):
        c = c.cast("long")
    else:
        return F.coalesce(c.cast("double"), F.lit(float("-inf")))
    return F.coalesce(c, F.lit(-(1 << 63)))


def _numbers(values: list, dtype: str) -> Column:
    """A constant array, as one literal however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{dtype}>")


def _bounds_passed(bounds: list, dtype: str, passed) -> Column:
    """How many of the ascending ``bounds`` are ``passed``, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    held = _numbers(bounds, dtype)
    return F.aggregate(_numbers(steps, "int"), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & passed(F.get(held, at + step - 1)), at + step).otherwise(at))


def slice_of(df: DataFrame, order_col: str, slices: int, split_ties: bool = False) -> Column:
    """Slice number of each row, ascending with the order value: at least ``slices`` of them,
    and more when they would hold over ``ROWS_PER_SLICE`` rows.

    With ``split_ties`` rows of one frequent value can lie in several slices.  Rows that are
    equal in every column stay together."""
    dtype = df.schema[order_col].dataType
    v = _as_number(F.col(order_col), dtype)
    shares = _numbers([i / MAX_SLICES for i in range(1, MAX_SLICES)], "double")
    found = df.agg(F.count("*").alias("n"), F.percentile_approx(v, shares, 10 * MAX_SLICES).alias("bounds")).first()
    if not found["n"]:
        return F.lit(0)
    n = min(max(slices, math.ceil(found["n"] / ROWS_PER_SLICE)), MAX_SLICES)
    bounds = [found["bounds"][i * MAX_SLICES // n - 1] for i in range(1, n)]
    if not bounds:
        return F.lit(0)
    number = "double" if isinstance(bounds[0], float) else "bigint"
    below = _bounds_passed(bounds, number, lambda b: b < v)
    if not split_ties or isinstance(dtype, T.DecimalType):  # unlike decimals can be one double
        return below
    equal = _bounds_passed(bounds, number, lambda b: b <= v) - below
    plain = [F.col(f"`{f.name}`") for f in df.schema if not {"map", "variant"} & set(_kinds(f.dataType))]
    return below + F.pmod(F.xxhash64(*plain), equal + 1).cast("int")


def _kinds(dtype: T.DataType) -> list[str]:
    """Names of a type and of the types inside it."""
    inner = [f.dataType for f in dtype] if isinstance(dtype, T.StructType) else \
        [dtype.elementType] if isinstance(dtype, T.ArrayType) else []
    return [dtype.typeName(), *(k for t in inner for k in _kinds(t))]


def with_position(df: DataFrame, order_cols, group_cols=(), out: str = "position",
                  slices: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in ``order_cols``.

    Rows equal in the order take consecutive positions in an unspecified order."""
    n = slices or _slices(df)
    group_cols, order_cols = list(group_cols), list(order_cols)
    keyed = df.withColumn(_SLICE, slice_of(df, order_cols[0], n, split_ties=len(order_cols) == 1))
    stats = keyed.groupBy(_SLICE, *group_cols).agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_kbase", F.coalesce(F.sum("_kn").over(before), F.lit(0))).drop("_kn")
    local = Window.partitionBy(_SLICE, *group_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    numbered = keyed.withColumn("_klocal", F.row_number().over(local))
    joined = numbered.join(stats, on=[_SLICE, *group_cols], how="inner")
    return joined.withColumn(out, (F.col("_kbase") + F.col("_klocal")).cast("long")) \
        .drop(_SLICE, "_kbase", "_klocal")


def with_max_before(df: DataFrame, group_cols, order_col: str, value_col: str, out: str,
                    slices: int | None = None) -> DataFrame:
    """``out`` = greatest ``value_col`` among rows of the group with a lower ``order_col``
    (NULL when there is none)."""
    n = slices or _slices(df)
    group_cols = list(group_cols)
    keyed = df.withColumn(_SLICE, slice_of(df, order_col, n))
    stats = keyed.groupBy(_SLICE, *group_cols).agg(F.max(value_col).alias("_kmax"))
    before = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_kprev", F.max("_kmax").over(before)).drop("_kmax")
    w = Window.partitionBy(_SLICE, *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_klocal", F.max(value_col).over(w))
    joined = local.join(stats, [_SLICE, *group_cols])
    return joined.withColumn(out, F.greatest("_klocal", "_kprev")).drop(_SLICE, "_klocal", "_kprev")

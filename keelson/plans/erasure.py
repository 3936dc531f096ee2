"""Erasure of customers from landed transactions; their sales stay as anonymous ones."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import tables
from keelson.functions.encode import JSON_OPTIONS
from keelson.functions.parse import json_text
from keelson.operators.messages import parse_once, value_object
from keelson.plans import versions
from keelson.session import new_run_dir

OBJECT_LINE = ["object_name", "line_no"]


def without_customers(line: Column, fields: Column, customers: tuple[str, ...]) -> Column:
    """What a line becomes that names one of ``customers``; NULL for all other lines.

    ``fields`` is the line parsed as a JSON object.  Of an object only the customer number goes.
    A line that is no object and holds such a number anywhere can't be cleaned: nothing of it stays."""
    own = F.regexp_replace(F.trim(json_text(fields["customerid"])), r"\.0\z", "")
    anonymous = F.transform_values(fields, lambda name, value: F.when(name != "customerid", value).otherwise(F.parse_json(F.lit("null"))))
    numbers = "|".join(map(re.escape, customers))
    mentioned = F.decode(line, "ISO-8859-1").rlike(f"(?<![0-9])({numbers})(?![0-9])")
    return F.when(own.isin(*customers), F.to_json(anonymous, JSON_OPTIONS)).when(fields.isNull() & mentioned, "{}").cast("binary")


def current_lines(lines: DataFrame, rewritten: DataFrame | None) -> DataFrame:
    """``lines`` with the rewritten objects in place of the old ones."""
    lines = lines.select(*OBJECT_LINE, "line")
    if rewritten is None:
        return lines
    return lines.join(rewritten.select("object_name").distinct(), "object_name", "left_anti").unionByName(rewritten)


def customer_erasure(spark: SparkSession, root: str, customers: tuple[str, ...] = ("12001", "100003"),
                     table_path: str | None = None) -> DataFrame:
    """Erase ``customers`` from the lake and return all its lines as they are then.

    Only objects with changed lines are written anew, together, as one new version of the table
    of rewritten objects at ``table_path``.  Readers see the old objects until that version is
    complete.  A run that finds nobody to erase writes no version.  Each run that writes one
    lists the objects and their changed lines in ``reports`` beside the versions."""
    table = table_path or f"{new_run_dir(spark, 'customer_erasure')}/rewritten"
    landed, earlier = tables.load(spark, root, "bronze_lines"), versions.read_latest(spark, table)
    lines = current_lines(landed, earlier)
    changes = f"{new_run_dir(spark, 'erased_lines')}/table"
    parse_once(lines, value_object(F.col("line")), "fields").select(
        *OBJECT_LINE, without_customers(F.col("line"), F.col("fields"), customers).alias("erased")) \
        .filter("erased is not null").write.parquet(changes)
    changed = spark.read.parquet(changes)
    if changed.isEmpty():
        return lines
    objects = changed.groupBy("object_name").agg(F.count("*").alias("changed_lines"))
    anew = lines.join(objects.select("object_name"), "object_name", "left_semi").join(changed, OBJECT_LINE, "left") \
        .select(*OBJECT_LINE, F.coalesce("erased", "line").alias("line"))
    if earlier is not None:
        anew = anew.unionByName(earlier.join(objects, "object_name", "left_anti"))
    version = versions.write_version(anew, table)
    objects.write.parquet(f"{table}/reports/{version.rpartition('/')[2]}")
    return current_lines(landed, spark.read.parquet(version))

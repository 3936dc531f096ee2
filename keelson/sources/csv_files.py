"""CSV files read by their path, a large file by many tasks.

Files are read as lines.  A quoted field may hold line breaks, so whether a line begins a
record depends on how many quotes stand before it in its file.  Each block of a file is
counted by itself, the small table of block totals is summed up per file, and only then are
lines numbered and joined to records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.files import BOM, csv_fields


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, block, place, line) of a file or of all files below a folder; names are
    relative to the folder, ``place`` gives the order of the lines in a block."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = (place.getParent() if fs.getFileStatus(place).isFile() else place).toUri().getPath() + "/"
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return (spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
            .select(F.substring(file, F.locate(folder, file) + len(folder), F.length(file)).alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
                    F.col("value").alias("line")))


def before_block(lines: DataFrame, count: Column, name: str) -> DataFrame:
    """``lines`` with the sum of ``count`` over everything before each line in its file."""
    in_block = Window.partitionBy("file_name", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    blocks = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    totals = lines.groupBy("file_name", "block").agg(F.sum(count).alias("n")).select(
        "file_name", "block", F.coalesce(F.sum("n").over(blocks), none).alias("earlier"))
    return lines.join(totals, ["file_name", "block"]).withColumn(
        name, F.col("earlier") + F.coalesce(F.sum(count).over(in_block), none)).drop("earlier")


def csv_file_records(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, number, record): the records of CSV files, the header being number 0.

    Empty lines are no records.  A last quote without a partner is ordinary text."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    lines = before_block(file_lines(spark, path).withColumn("quotes", quotes), F.col("quotes"), "open")
    totals = lines.groupBy("file_name").agg(F.sum("quotes").alias("all"))
    unpaired = (F.col("all") % 2 == 1) & (F.col("open") == F.col("all"))
    lines = lines.join(totals, "file_name").withColumn("begins", ((F.col("open") % 2 == 0) | unpaired).cast("int"))
    lines = lines.filter((F.col("begins") == 0) | ~F.rtrim("line", F.lit("\r")).isin("", BOM)).drop("open", "all", "quotes")
    numbered = before_block(lines, F.col("begins"), "earlier_records").withColumn(
        "number", F.col("earlier_records") + F.col("begins") - 1)
    order = F.struct("block", "place", "line")
    records = numbered.groupBy("file_name", "number").agg(F.array_sort(F.collect_list(order)).alias("parts"))
    text = F.regexp_replace(F.array_join("parts.line", "\n"), r"\r\z", "")
    return records.select("file_name", "number", F.when(F.col("number") == 0, F.regexp_replace(text, "^" + BOM, ""))
                          .otherwise(text).alias("record"))


def csv_file_rows(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """(file_name, record_no, header, fields) for each data record; numbers start at 1."""
    records = csv_file_records(spark, path)
    split = csv_fields(F.col("record"), F.lit(delimiter))
    headers = records.filter("number = 0").select("file_name", split.alias("header"))
    return records.filter("number > 0").join(headers, "file_name").select(
        "file_name", F.col("number").alias("record_no"), "header", split.alias("fields"))

"""Jobs over transaction CSV drops: typed bulk loads (cleaning or strict), value clean-up
reports and copying the drops into the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import tables
from keelson.functions.parse import (DECIMAL_10_4_SHAPE, clean_datetime, pound_price,
                                     sql_datetime)
from keelson.session import new_run_dir
from keelson.sources import files as fs
from keelson.sources.folders import read_files, write_files

DROPS_DATASET = "transactions"
FIELDS = ["invoiceno", "stockcode", "description", "quantity", "invoicedate", "unitprice",
          "customerid", "country"]
WHOLE = r"^-?\d+$"


def drop_files(spark: SparkSession, root: str) -> DataFrame:
    sf = tables.load(spark, root, "source_files").where(F.col("dataset") == F.lit(DROPS_DATASET))
    return fs.classify(sf).where(F.col("unreadable").isNull() & (F.col("ftype") == F.lit("csv")))


def drop_records(spark: SparkSession, root: str) -> DataFrame:
    """Data records of the drops: file_name, record_no, the field count and each declared
    field's raw text (by header name, case-insensitive; empty text kept as '')."""
    rows = fs.csv_rows(drop_files(spark, root).select("file_name", "modified_at", "delimiter", "body"))
    h, f = F.col("header"), F.col("fields")

    def raw(name):
        pos = F.array_position(F.transform(h, lambda x: F.lower(F.trim(x))), F.lit(name))
        return F.when(pos > 0, F.try_element_at(f, pos.cast("int")))

    return rows.select("file_name", "record_no", F.size(f).alias("n_fields"), F.size(h).alias("n_header"),
                       *[raw(n).alias("raw_" + n) for n in FIELDS])


def _typed(recs: DataFrame, strict: bool) -> DataFrame:
    """Typed fields plus the first reason a record does not fit (NULL when it fits)."""
    def nz(c):
        return F.when(F.col(c) != F.lit(""), F.col(c))

    qty = nz("raw_quantity")
    date_raw = nz("raw_invoicedate")
    price_raw = nz("raw_unitprice")
    ts = sql_datetime(date_raw) if strict else clean_datetime(date_raw)
    if strict:
        price = F.when(price_raw.rlike(DECIMAL_10_4_SHAPE), price_raw.try_cast("decimal(10,4)"))
    else:
        price = F.when(price_raw.rlike(r"^£?-?\d{1,6}(\.\d{1,4})?$"),
                       F.regexp_replace(price_raw, "^£", "").try_cast("decimal(10,4)"))
    quantity = F.when(qty.rlike(WHOLE), qty.try_cast("bigint"))
    reason = (F.when(F.col("n_fields") != F.lit(len(FIELDS)), F.lit("field_count"))
              .when(quantity.isNull(), F.lit("bad_quantity"))
              .when(date_raw.isNotNull() & ts.isNull(), F.lit("bad_invoicedate"))
              .when(price.isNull(), F.lit("bad_unitprice")))
    return recs.select("file_name", "record_no", nz("raw_invoiceno").alias("invoiceno"),
                       nz("raw_stockcode").alias("stockcode"), nz("raw_description").alias("description"),
                       quantity.alias("quantity"), ts.alias("invoicedate"), price.alias("unitprice"),
                       nz("raw_customerid").alias("customerid"), nz("raw_country").alias("country"),
                       reason.alias("reason"))


def transaction_drops_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the drops (US dates and pound signs cleaned); records that still do
    not fit go to a quarantine with file, record number and reason.  One pass writes both:
    the table (``fits=true``) and the quarantine (``fits=false``), replacing earlier
    contents."""
    typed = _typed(drop_records(spark, root), strict=False)
    base = f"{new_run_dir(spark, 'transaction_drops_load')}/transactions_drops"
    typed.withColumn("fits", F.col("reason").isNull()).write.mode("overwrite").partitionBy("fits").parquet(base)
    written = typed.withColumn("fits", F.lit(True)).schema  # known even when no record fits
    return spark.read.schema(written).parquet(base).where("fits").select("file_name", "record_no", *FIELDS)


def strict_drop_load(spark: SparkSession, root: str) -> DataFrame:
    """Whole-file load with no clean-up: a file loads only when every record fits; each
    rejected file is reported with its first failing record.  Replaces the target."""
    typed = _typed(drop_records(spark, root), strict=True)
    first_bad = typed.where(F.col("reason").isNotNull()).groupBy("file_name").agg(
        F.min_by(F.struct("record_no", "reason"), "record_no").alias("first"))
    base = new_run_dir(spark, "strict_drop_load")
    first_bad.select("file_name", "first.record_no", "first.reason") \
        .write.mode("overwrite").parquet(f"{base}/rejected_files")
    rejected = spark.read.parquet(f"{base}/rejected_files").select("file_name")
    good = typed.join(rejected, "file_name", "left_anti").select("file_name", "record_no", *FIELDS)
    good.write.mode("overwrite").parquet(f"{base}/transactions_strict")
    return spark.read.parquet(f"{base}/transactions_strict")


def us_timestamp_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw InvoiceDate texts of the drops and the timestamp each names."""
    raw = drop_records(spark, root).select(F.col("raw_invoicedate").alias("raw"))
    raw = raw.where(F.col("raw").isNotNull() & (F.col("raw") != F.lit(""))).distinct()
    return raw.select("raw", clean_datetime(F.col("raw")).alias("ts"))


def currency_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw UnitPrice texts of the drops and their value with pound signs removed."""
    raw = drop_records(spark, root).select(F.col("raw_unitprice").alias("raw"))
    raw = raw.where(F.col("raw").isNotNull() & (F.col("raw") != F.lit(""))).distinct()
    return raw.select("raw", pound_price(F.col("raw")).alias("price"))


def data_records(body: Column) -> Column:
    """Records of a CSV body without its header; an empty body has none."""
    return F.greatest(F.size(fs.csv_records(body)) - 1, F.lit(0)).cast("long")


def lake_copy(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy each drop file below ``target`` (a fresh folder when None) byte for byte and verify
    the copies.

    They are read back, and their records are counted with the same parser as the source's.  A
    file with another count or other content fails the job."""
    sf = tables.load(spark, root, "source_files").where(F.col("dataset") == F.lit(DROPS_DATASET))
    base = new_run_dir(spark, "lake_copy")
    target = target or f"{base}/lake/drops"
    write_files(sf, target)

    def described(files: DataFrame, name: str) -> DataFrame:
        body = F.coalesce("body", F.lit(""))
        return files.select("file_name", data_records(body).alias(f"{name}_records"), F.sha2(body.cast("binary"), 256).alias(name))

    copies = described(read_files(spark, target, DROPS_DATASET) if sf.head(1) else sf, "copied")
    (described(sf, "source").join(copies, "file_name", "left")  # empty files aren't read back
     .withColumns({"copied": F.coalesce("copied", F.sha2(F.lit(b""), 256)), "copied_records": F.coalesce("copied_records", F.lit(0))})
     .write.parquet(f"{base}/copy_check"))
    checked = spark.read.parquet(f"{base}/copy_check")
    bad = checked.where((F.col("source") != F.col("copied")) | (F.col("source_records") != F.col("copied_records"))).count()
    if bad:
        raise RuntimeError(f"{bad} copied files differ from their source")
    return checked.select("file_name", "source_records", "copied_records")

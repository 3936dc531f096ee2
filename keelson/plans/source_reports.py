"""Jobs over the source table: extracts, watermarks, encodings and data reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson import contracts, tables
from keelson.functions.encode import message_key as key_column
from keelson.functions.encode import project_contract, row_value
from keelson.functions.text import decimal_text as price_text
from keelson.functions.text import partition_path
from keelson.operators import extract, quality

DEFAULT_LOW = "2024-06-30 00:00:00"
HIGH_WATERMARK_LOWS = ["2009-12-01 00:00:00", "2024-06-30 00:00:00", "2030-01-01 00:00:00"]


def _source(spark, root):
    return tables.load(spark, root, tables.SOURCE_TABLE)


def incremental_extract(spark: SparkSession, root: str, low: str = DEFAULT_LOW) -> DataFrame:
    """Contract fields of the rows strictly above a timestamp watermark."""
    c = contracts.load_contract(spark, root, 1)
    return extract.incremental_extract(_source(spark, root), c.field_names, c.watermark_column, low)


INCREMENTAL_EXTRACT_SQL = """
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
FROM transactions WHERE invoicedate > TIMESTAMP '2024-06-30 00:00:00'
"""


def incremental_extract_integer(spark: SparkSession, root: str, low: str = "501000") -> DataFrame:
    """Rows above an integer cursor (the invoice number without its C/A prefix)."""
    c = contracts.load_contract(spark, root, 1)
    return extract.incremental_extract_integer(_source(spark, root), c.field_names, low)


INCREMENTAL_EXTRACT_INTEGER_SQL = r"""
SELECT * FROM (
  SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
         CASE WHEN regexp_matches(regexp_replace(invoiceno, '^[CA]', ''), '^-?[0-9]+$')
              THEN TRY_CAST(regexp_replace(invoiceno, '^[CA]', '') AS BIGINT) END AS cursor
  FROM transactions) t
WHERE cursor > CAST('501000' AS BIGINT)
"""


def high_watermark(spark: SparkSession, root: str, lows=None) -> DataFrame:
    """New watermark for each old one; it never moves backwards."""
    return extract.high_watermarks(_source(spark, root), "invoicedate", lows or HIGH_WATERMARK_LOWS)


HIGH_WATERMARK_SQL = """
WITH lows(low) AS (VALUES (TIMESTAMP '2009-12-01 00:00:00'), (TIMESTAMP '2024-06-30 00:00:00'),
                          (TIMESTAMP '2030-01-01 00:00:00')),
agg AS (SELECT l.low, count(t.invoicedate) AS rows, max(t.invoicedate) AS mx
        FROM lows l LEFT JOIN transactions t ON t.invoicedate > l.low GROUP BY l.low)
SELECT low, rows, coalesce(mx, low) AS new_watermark,
       CASE WHEN microsecond(coalesce(mx, low)) % 1000000 = 0
            THEN strftime(coalesce(mx, low), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(coalesce(mx, low), '%Y-%m-%dT%H:%M:%S.%f') END AS text
FROM agg
"""


def watermark_ordering(spark: SparkSession, root: str, low: str = DEFAULT_LOW) -> DataFrame:
    """Rows above the watermark with explicit positions in ascending cursor order."""
    return extract.watermark_ordering(_source(spark, root), "invoicedate", low,
                                      ["invoiceno", "stockcode", "invoicedate"])


def cursor_tie_report(spark: SparkSession, root: str) -> DataFrame:
    """Cursor values shared by several rows (a strict > watermark can skip late ones)."""
    return quality.cursor_ties(_source(spark, root))


CURSOR_TIE_REPORT_SQL = """
SELECT invoicedate, count(*) AS rows, count(DISTINCT invoiceno) AS invoices
FROM transactions WHERE invoicedate IS NOT NULL GROUP BY invoicedate HAVING count(*) > 1
"""


def duplicate_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Declared keys on several rows: exact repeats versus conflicting values."""
    return quality.duplicate_keys(_source(spark, root))


DUPLICATE_SOURCE_ROWS_SQL = """
WITH k AS (SELECT invoiceno, stockcode, count(*) AS rows FROM transactions GROUP BY ALL HAVING count(*) > 1),
d AS (SELECT invoiceno, stockcode, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM transactions) GROUP BY ALL)
SELECT k.invoiceno, k.stockcode, k.rows, d.distinct_rows FROM k JOIN d
  ON k.invoiceno IS NOT DISTINCT FROM d.invoiceno AND k.stockcode IS NOT DISTINCT FROM d.stockcode
"""


def contract_conformance(spark: SparkSession, root: str, contract_id: int = 1) -> DataFrame:
    """NULLs, type failures and violations per declared field over the source table."""
    c = contracts.load_contract(spark, root, contract_id)
    return quality.field_conformance(_source(spark, root), c)


CONTRACT_CONFORMANCE_SQL = r"""
WITH f AS (SELECT unnest(fields) AS f, generate_subscripts(fields, 1) AS ordinal
           FROM dataset_contracts WHERE contract_id = 1),
c AS (SELECT
  count(*) FILTER (WHERE invoiceno IS NULL) AS n1, count(*) FILTER (WHERE stockcode IS NULL) AS n2,
  count(*) FILTER (WHERE description IS NULL) AS n3, count(*) FILTER (WHERE quantity IS NULL) AS n4,
  count(*) FILTER (WHERE invoicedate IS NULL) AS n5, count(*) FILTER (WHERE unitprice IS NULL) AS n6,
  count(*) FILTER (WHERE customerid IS NULL) AS n7, count(*) FILTER (WHERE country IS NULL) AS n8,
  count(*) FILTER (WHERE customerid IS NOT NULL AND NOT regexp_matches(trim(customerid), '^-?[0-9]+$')) AS b7
  FROM transactions)
SELECT ordinal::INT AS ordinal, f.name AS field, f.type AS declared_type, f.nullable AS nullable,
  CASE ordinal WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 WHEN 4 THEN n4 WHEN 5 THEN n5
               WHEN 6 THEN n6 WHEN 7 THEN n7 ELSE n8 END AS nulls,
  CASE ordinal WHEN 7 THEN b7 ELSE 0 END AS bad,
  (CASE ordinal WHEN 7 THEN b7 ELSE 0 END) + (CASE WHEN f.nullable THEN 0 ELSE
  CASE ordinal WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 WHEN 4 THEN n4 WHEN 5 THEN n5
               WHEN 6 THEN n6 WHEN 7 THEN n7 ELSE n8 END END) AS violations
FROM f, c
"""


def contract_projection(spark: SparkSession, root: str, contract_id: int = 4) -> DataFrame:
    """A contract version's declared fields, in declared order, from the wider table."""
    c = contracts.load_contract(spark, root, contract_id)
    return project_contract(_source(spark, root), c.field_names)


CONTRACT_PROJECTION_SQL = """
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice FROM transactions
"""


def message_key(spark: SparkSession, root: str, contract_ids=(1, 6)) -> DataFrame:
    """Message key of every row under each contract (absent key columns give null)."""
    src = _source(spark, root)
    out = None
    for cid in contract_ids:
        c = contracts.load_contract(spark, root, cid)
        part = src.select(F.lit(cid).cast("long").alias("contract_id"), key_column(src, c.primary_keys).alias("key"))
        out = part if out is None else out.unionByName(part)
    return out


def row_to_json_value(spark: SparkSession, root: str, contract_id: int = 1) -> DataFrame:
    """The wire JSON value of every source row."""
    c = contracts.load_contract(spark, root, contract_id)
    src = _source(spark, root)
    return src.select(row_value(src, c.field_names).alias("value"))


def decimal_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct price as fixed-scale text."""
    p = _source(spark, root).select("unitprice").where(F.col("unitprice").isNotNull()).distinct()
    return p.select("unitprice", price_text(F.col("unitprice")).alias("text"))


DECIMAL_TEXT_SQL = """
SELECT DISTINCT unitprice, CAST(unitprice AS VARCHAR) AS text FROM transactions WHERE unitprice IS NOT NULL
"""


def partition_path_report(spark: SparkSession, root: str, contract_id: int = 1) -> DataFrame:
    """Lake folder of each row from its cursor's calendar date."""
    c = contracts.load_contract(spark, root, contract_id)
    src = _source(spark, root).where(F.col("invoicedate").isNotNull())
    return src.select("invoiceno", "stockcode", "invoicedate",
                      partition_path(F.lit(c.prefix), F.col("invoicedate")).alias("path"))


PARTITION_PATH_SQL = """
SELECT invoiceno, stockcode, invoicedate,
       'bronze/online_retail_app/transactions/' || strftime(invoicedate, 'year=%Y/month=%m/day=%d/') AS path
FROM transactions WHERE invoicedate IS NOT NULL
"""


def approx_cursor_quantiles(spark: SparkSession, root: str, parts: int = 16) -> DataFrame:
    """Cursor bounds splitting the table into ``parts`` nearly equal ranges."""
    return extract.cursor_quantile_bounds(_source(spark, root), "invoicedate", parts)


def approx_top_stockcodes(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Stock codes holding at least ``min_share`` of all rows.

    Counts are partial aggregates per task before one small shuffle, so a code on a large
    share of rows costs no more than any other; the estimate is the exact count."""
    src = _source(spark, root)
    total = src.count()
    per = src.where(F.col("stockcode").isNotNull()).groupBy("stockcode").agg(F.count(F.lit(1)).alias("n"))
    return per.where(F.col("n") >= F.lit(total * min_share)) \
        .select("stockcode", F.col("n").cast("double").alias("est_rows"))


APPROX_TOP_STOCKCODES_SQL = """
SELECT stockcode, CAST(count(*) AS DOUBLE) AS est_rows FROM transactions WHERE stockcode IS NOT NULL
GROUP BY stockcode HAVING count(*) >= 0.01 * (SELECT count(*) FROM transactions)
"""

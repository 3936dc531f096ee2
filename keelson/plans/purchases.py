"""What customers do after a first purchase: buy again, or send goods back."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.plans.sales import amount, customer, lines, product, replaced, total

STOCK_BAND = 1 << 16  # units of stock whose purchases and returns are matched together
MATCH = ("customer_id string, product string, return_invoice string, returned_at timestamp_ntz, "
         "sale_invoice string, sold_at timestamp_ntz, units long")


def cohort_retention(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Per month of first purchase, how many of its customers bought in each later month.

    Rows are added up per customer and month first; all that follows works on those sums."""
    bought = lines(spark, root).select(customer().alias("customer_id"), F.trunc("invoicedate", "month").alias("month"),
                                       amount().alias("amount"), "quantity")
    months = bought.filter("quantity > 0 and month is not null and customer_id is not null") \
        .groupBy("customer_id", "month").agg(total(F.col("amount")).alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = replaced(months.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count("*").alias("customers"), total(F.col("revenue")).alias("revenue")), "cohort_months", None)
    latest = active.agg(F.max("month")).first()[0]
    every_month = F.explode(F.sequence("cohort", F.lit(latest).cast("date"), F.expr("interval 1 month")))
    sizes = active.filter("month = cohort").select("cohort", F.col("customers").alias("cohort_size"))
    out = sizes.withColumn("month", every_month).join(active, ["cohort", "month"], "left")
    customers = F.coalesce("customers", F.lit(0))
    return replaced(out.select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_no"), "cohort_size", customers.alias("customers"),
        (customers / F.col("cohort_size")).alias("retained"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue")), "cohort_retention", table_path)


COHORT_RETENTION_SQL = r"""
WITH bought AS (SELECT nullif(regexp_replace(trim(customerid, ' '), '\.0$', ''), '') AS customer,
                       CAST(date_trunc('month', invoicedate) AS DATE) AS month,
                       CAST(quantity AS DECIMAL(18,0)) * unitprice AS amount
                FROM transactions WHERE quantity > 0 AND invoicedate IS NOT NULL),
dated AS (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort FROM bought WHERE customer IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer) AS n FROM dated GROUP BY cohort),
grid AS (SELECT cohort, n, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM dated), INTERVAL 1 MONTH)) AS DATE) AS month
         FROM sizes)
SELECT g.cohort, CAST(date_diff('month', g.cohort, g.month) AS INT) AS month_no, any_value(n) AS cohort_size,
       count(DISTINCT customer) AS customers, count(DISTINCT customer) / any_value(n) AS retained,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS revenue
FROM grid g LEFT JOIN dated d ON g.cohort = d.cohort AND g.month = d.month GROUP BY g.cohort, g.month
"""


def stock_entries(sales: DataFrame) -> DataFrame:
    """Purchases and returns of each customer and product, with the stock before and after.

    ``sales`` has customer_id, product, invoiceno, invoicedate and quantity.  Products that a
    customer never returned are left out.  Stock is added up per month and then within months,
    so a customer with very many invoices is not one task's work."""
    back = F.col("invoiceno").startswith("C")
    units = F.when(back, F.least("quantity", F.lit(0))).otherwise(F.greatest("quantity", F.lit(0)))
    own = ["customer_id", "product"]
    entries = sales.filter(" and ".join(f"{c} is not null" for c in [*own, "invoiceno", "invoicedate", "quantity"])) \
        .groupBy(*own, "invoiceno", "invoicedate").agg(F.sum(units).alias("change")).filter("change != 0")
    entries = replaced(entries, "stock_entries", None)
    entries = entries.join(entries.filter("change < 0").select(*own).distinct(), own, "left_semi") \
        .withColumns({"month": F.trunc("invoicedate", "month"), "returned": F.col("change") < 0})
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = entries.groupBy(*own, "month").agg(F.sum("change").alias("change")).select(
        *own, "month", F.coalesce(F.sum("change").over(before(*own).orderBy("month")), F.lit(0)).alias("earlier"))
    in_month = F.sum("change").over(before(*own, "month").orderBy("invoicedate", "returned", "invoiceno"))
    return entries.join(totals, [*own, "month"]).withColumn("stock", F.col("earlier") + F.coalesce(in_month, F.lit(0))) \
        .select(*own, "invoiceno", "invoicedate", "returned", F.least("stock", F.col("stock") + F.col("change")).alias("low"),
                F.greatest("stock", F.col("stock") + F.col("change")).alias("high"))


def take_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve each return from the latest purchases that have units left.

    Rows come sorted by group and time.  One group's open purchases are held at a time, and
    they are fewer than the units of a band."""
    names = [part.split()[0] for part in MATCH.split(", ")]
    group, held = None, []
    for batch in batches:
        found = []
        for who, what, band, invoice, at, returned, units in zip(*(c.to_pylist() for c in batch.columns)):
            if group != (who, what, band):
                group, held = (who, what, band), []
            if not returned:
                held.append([invoice, at, units])
                continue
            while units and held:
                sale = held[-1]
                taken = min(units, sale[2])
                found.append((who, what, invoice, at, sale[0], sale[1], taken))
                units, sale[2] = units - taken, sale[2] - taken
                if not sale[2]:
                    held.pop()
            if units:
                found.append((who, what, invoice, at, None, None, units))
        types = [pa.string()] * 3 + [pa.timestamp("us"), pa.string(), pa.timestamp("us"), pa.int64()]
        columns = list(zip(*found)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def match_returns(sales: DataFrame, band: int = STOCK_BAND) -> DataFrame:
    """Returned units with the purchase they came from: the latest one before that has units left.

    A return from stock level 90 down to 70 gives back the units whose purchase last raised the
    stock from 70 to 90.  Each band of levels can thus be matched by itself, which splits the
    work of a customer who trades a product in bulk.  Units without a purchase have a NULL one."""
    level = lambda c: F.expr(f"({c} - pmod({c}, {band})) div {band}")
    bands = stock_entries(sales).withColumn("last", F.col("high") - 1) \
        .withColumn("band", F.explode(F.sequence(level("low"), level("last"))))
    units = F.least("high", (F.col("band") + 1) * band) - F.greatest("low", F.col("band") * band)
    group = ["customer_id", "product", "band"]
    ordered = bands.select(*group, "invoiceno", "invoicedate", "returned", units.alias("units")) \
        .repartition(*group).sortWithinPartitions(*group, "invoicedate", "returned", "invoiceno")
    found = ordered.mapInArrow(take_latest, MATCH)
    return found.groupBy(*[c for c in found.columns if c != "units"]).agg(F.sum("units").alias("units"))


def matched_returns(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Cancelled goods with the purchases they reverse."""
    sales = lines(spark, root).select(customer().alias("customer_id"), product().alias("product"), "invoiceno", "invoicedate", "quantity")
    return replaced(match_returns(sales), "matched_returns", table_path)

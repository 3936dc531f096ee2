"""Forecast of the units that each product will sell in the next weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.sales import lines, product, replaced

SPANS = (4, 8, 26)  # weeks before a forecast whose means it is made from
AHEAD = 4
ORIGINS = 12  # earlier weeks at which the same forecast is tried, to learn from


def weekly_sales(sales: DataFrame, start: dt.date) -> DataFrame:
    """Per product, ln(1 + units) of each week before ``start``, the last week first.

    ``sales`` has product, invoicedate and quantity.  Weeks without sales count 0.  Rows are
    added up per product and week first, so an array has one number per week and no more."""
    weeks = max(SPANS) + ORIGINS + AHEAD
    ago = F.floor((F.datediff(F.lit(start), F.col("invoicedate").cast("date")) - 1) / 7).cast("int")
    sums = (sales.filter((F.col("quantity") > 0) & F.col("product").isNotNull() & (F.col("invoicedate") < F.lit(start)))
            .groupBy("product", ago.alias("ago")).agg(F.log1p(F.sum("quantity")).alias("sold")))
    recent = F.when(F.col("ago") < weeks, F.struct("ago", "sold"))
    by_week = sums.groupBy("product").agg(F.map_from_entries(F.collect_list(recent)).alias("sold"))
    number = lambda i: F.coalesce(F.try_element_at("sold", i), F.lit(0.0))
    return by_week.select("product", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), number).alias("sold"))


def means(first: Column | int) -> list[Column]:
    """Mean of each span of weeks from the ``first`` one back."""
    one = F.lit(first) if isinstance(first, int) else first
    return [(F.aggregate(F.slice("sold", one + 1, span), F.lit(0.0), lambda a, b: a + b) / span).alias(f"mean_{span}")
            for span in SPANS]


def forecast_units(sales: DataFrame, start: dt.date) -> DataFrame:
    """(product, week, units): forecast for the ``AHEAD`` weeks from the Monday ``start`` on, of
    every product sold before it.

    A linear model of the mean sales over several spans, on a log scale, is fitted to how the
    same forecast would have done in the weeks before; nothing from ``start`` on is used."""
    weekly = replaced(weekly_sales(sales, start), "weekly_sales", None)
    assemble = VectorAssembler(inputCols=[f"mean_{span}" for span in SPANS], outputCol="means")
    tried = weekly.withColumn("origin", F.explode(F.sequence(F.lit(AHEAD), F.lit(AHEAD + ORIGINS - 1))))
    tried = tried.select(*means(F.col("origin")), F.explode(F.slice("sold", F.col("origin") - AHEAD + 1, AHEAD)).alias("label"))
    weeks = F.explode(F.array(*(F.lit(start + dt.timedelta(weeks=i)) for i in range(AHEAD)))).alias("week")
    if not weekly.head(1):
        return weekly.select("product", weeks, F.lit(0.0).alias("units"))
    regression = LinearRegression(featuresCol="means", solver="normal", regParam=1e-4)
    model = regression.fit(assemble.transform(tried))
    known = model.transform(assemble.transform(weekly.select("product", *means(0))))
    units = F.round(F.expm1(F.greatest("prediction", F.lit(0.0))), 4)  # sums in another order agree
    return known.select("product", weeks, units.alias("units"))


def demand_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 12, 2), table_path: str | None = None) -> DataFrame:
    """Units of each product in the four weeks from ``start`` on, learned from earlier sales."""
    sales = lines(spark, root).select(product().alias("product"), "invoicedate", "quantity")
    return replaced(forecast_units(sales, start), "demand_forecast", table_path)

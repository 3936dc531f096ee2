import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from keelson.plans import forecast

START = dt.date(2024, 12, 2)


def weekly(root):
    """Units per product and week, counted from the start of the forecast."""
    sold = Counter()
    for r in pq.read_table(f"{root}/transactions.parquet", columns=["stockcode", "quantity", "invoicedate"]).to_pylist():
        name = (r["stockcode"] or "").strip(" ").upper()
        if name and r["invoicedate"] and (r["quantity"] or 0) > 0:
            sold[name, (r["invoicedate"].date() - START).days // 7] += r["quantity"]
    return sold


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_of_eight_weeks(spark, data_root, folder):
    sold = weekly(f"{data_root}/{folder}")
    got = {(r.product, (r.week - START).days // 7): r.units for r in forecast.demand_forecast(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == {(p, w) for p, week in sold if week < 0 for w in range(4)}
    plain = {p: sum(math.log1p(sold[p, -k]) for k in range(1, 9)) / 8 for p, _ in got}
    real = {k: math.log1p(sold[k]) for k in got}
    error = sum((math.log1p(units) - real[k]) ** 2 for k, units in got.items())
    assert min(got.values()) >= 0 and error <= sum((plain[k[0]] - real[k]) ** 2 for k in got)


def test_later_rows_and_row_order_change_nothing(spark):
    day = lambda i: dt.datetime(2024, 5, 1) + dt.timedelta(days=i)
    rows = [(f"p{i % 7}", day(i * 5 % 210), 1 + i % 11) for i in range(600)] + [("x", None, 3), (None, day(1), 3), ("y", day(2), None)]
    later = [("p1", dt.datetime(2024, 12, 2), 10_000), ("new", dt.datetime(2024, 12, 9), 5)]
    frame = lambda some: spark.createDataFrame(some, "product string, invoicedate timestamp_ntz, quantity long")
    one, two = (sorted(map(tuple, forecast.forecast_units(frame(some), START).collect())) for some in (rows, (rows + later)[::-1]))
    assert one == two and len(one) == 7 * 4
    assert forecast.forecast_units(frame([]), START).collect() == []

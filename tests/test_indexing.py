"""Positions from balanced slices equal a brute-force numbering, even with a hot group."""

import datetime as dt
import random

from pyspark.sql import functions as F

from keelson.operators.indexing import slice_of, with_position


def test_positions_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = 0 if i % 3 else rnd.randint(1, 4)  # group 0 holds two thirds of the rows
        rows.append((g, rnd.randint(0, 500), i))
    df = spark.createDataFrame(rows, "g int, o int, id int")
    got = with_position(df, ["o"], ["g"], slices=7).select("g", "o", "id", "position").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
    for g, rs in by_group.items():
        assert sorted(r.position for r in rs) == list(range(1, len(rs) + 1))
        ordered = sorted(rs, key=lambda r: r.position)
        assert all(a.o <= b.o for a, b in zip(ordered, ordered[1:]))


def test_global_order_with_ties(spark):
    df = spark.createDataFrame([(i % 5,) for i in range(1000)], "o int")
    got = with_position(df, ["o"], slices=8).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [r.o for r in got] == sorted(r.o for r in got)
    assert with_position(df.where(F.lit(False)), ["o"]).count() == 0


def test_slices_stay_even_with_an_outlier_a_hot_time_and_nulls(spark):
    start, rnd = dt.datetime(2024, 1, 1), random.Random(3)
    times = [dt.datetime(1900, 1, 1)] + [None] * 2000
    times += [start] * 4000  # a bulk insert
    times += [start + dt.timedelta(seconds=rnd.randrange(-10**6, 10**6)) for _ in range(6000)]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "at timestamp_ntz, id int")
    sizes = [r["count"] for r in df.groupBy(slice_of(df, "at", 12, split_ties=True)).count().collect()]
    assert len(sizes) == 12 and max(sizes) < 2 * len(times) / 12
    got = with_position(df, ["at"], slices=12).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(times) + 1))
    assert [r["at"] for r in got] == sorted(times, key=lambda t: (t is not None, t or start))


def test_positions_of_numbers_beyond_doubles_and_columns_that_cannot_be_hashed(spark):
    rows = [((1 << 62) + i // 3, {"a": i}) for i in range(600)]
    got = with_position(spark.createDataFrame(rows, "o long, m map<string,int>"), ["o"], slices=9).orderBy("position").collect()
    assert [r.o for r in got] == [o for o, _ in rows]
    prices = spark.createDataFrame([(i % 7 / 4,) for i in range(500)], "o double").selectExpr("cast(o as decimal(9,2)) as o")
    got = with_position(prices, ["o"], slices=9).orderBy("position").collect()
    assert [r.o for r in got] == sorted(r.o for r in got)

"""Input that sample tables lack: odd CSV records, text after a JSON value, several datasets."""

import datetime as dt

from pyspark.sql import functions as F
from keelson.functions.parse import json_object, json_parses
from keelson.sources import files as fs


def test_exactly_one_json_value(spark):
    # made-up broken messages
    bad = ['{"a":1}{"b":2}', '{"a":1}}', "1 2", '{"a":1} x', "", " ", '{"a":1},{"b":2}', '{"a"', '1,"~end~"', "{}]"]
    good = ['{"a":1}', ' {"a":[1,{"b":null}]}\n', "[]", "1", '"x"', "null", '"~end~"']
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string").select(
        "t", json_parses(F.col("t")).alias("ok"), json_object(F.col("t")).isNotNull().alias("object")).collect()
    assert [r.t for r in rows if r.ok] == good
    assert [r.t for r in rows if r.object] == good[:2]


def test_csv_fields_and_repeated_headers(spark):
    records = [",b,c", ",,", "", 'a,"x,""y""",', "a"]
    split = spark.createDataFrame([(r,) for r in records], "r string").select(fs.csv_fields(F.col("r"), F.lit(",")).alias("f"))
    assert [r.f for r in split.collect()] == [["", "b", "c"], ["", "", ""], [""], ["a", 'x,"y"', ""], ["a"]]
    value = spark.range(1).select(fs.csv_value_json(
        F.array(F.lit("a"), F.lit("b"), F.lit("a")), F.array(F.lit("1"), F.lit(""), F.lit("3"))).alias("v")).first().v
    assert value == '{"a":"1","b":null}'


def files_table(spark, sf01, scratch, rows):
    source = spark.read.parquet(f"{sf01}/source_files.parquet")
    for name in ("dataset_contracts",):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    full = [(n, d, "csv", ",", dt.datetime(2024, 1, 1), b) for n, d, b in rows]
    spark.createDataFrame(full, source.schema).write.parquet(f"{scratch}/source_files.parquet")

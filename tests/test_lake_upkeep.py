import datetime as dt
import json
import re
from collections import Counter

import pytest

from keelson.plans import lake_upkeep
from tests.helpers import duck_rows, spark_rows


def event_time(value):
    try:
        text = json.loads(bytes(value).decode())["invoicedate"]
        return dt.datetime.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?", text) else None
    except (ValueError, TypeError, KeyError):
        return None


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lake_is_continued_and_a_second_run_changes_nothing(spark, data_root, folder, scratch):
    root = f"{data_root}/{folder}"
    runs = [r for r in table(spark, root, "load_runs") if r.contract_id == 1 and r.status == "committed"]
    mark = dt.datetime.fromisoformat(max(runs, key=lambda r: r.run_id).high_value)
    kept = Counter()
    for r in table(spark, root, "bronze_lines"):
        stamp = re.search(r"(?:^|/)(\d{14})[^/]*$", r.object_name)
        time = event_time(r.line) or (dt.datetime.strptime(stamp[1], "%Y%m%d%H%M%S") if stamp else None)
        if time is None or time <= mark:
            kept[(*re.search(r"year=(\d+)/month=(\d+)/day=(\d+)/", r.object_name).groups(), bytes(r.line))] += 1
    newer = Counter((r.invoiceno, r.stockcode, r.invoicedate) for r in table(spark, root, "transactions")
                    if r.invoicedate and r.invoicedate > mark)
    places = {"lake": f"{scratch}/lake", "ledger_path": f"{scratch}/ledger"}
    for _ in range(2):
        rows = lake_upkeep.continued_lake_load(spark, root, **places).collect()
        assert Counter((r.year, r.month, r.day, bytes(r.line)) for r in rows if r.origin == "kept") == kept
        landed = [(r, json.loads(r.line)) for r in rows if r.origin == "landed"]
        assert Counter((v["invoiceno"], v["stockcode"], dt.datetime.fromisoformat(v["invoicedate"])) for _, v in landed) == newer
        assert all(v["invoicedate"].startswith(f"{r.year}-{r.month}-{r.day}T") for r, v in landed)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_are_filled_once(spark, data_root, folder, scratch):
    root = f"{data_root}/{folder}"
    known = {bytes(r.line) for r in table(spark, root, "bronze_lines")}
    wanted = {}
    for r in table(spark, root, "topic_messages"):
        if r.topic == "raw_transactions" and r.value is not None and bytes(r.value) not in known:
            day = event_time(r.value) or dt.datetime(2024, 1, 15)
            wanted[r.partition, r.offset] = (*f"{day:%Y %m %d}".split(), bytes(r.value))
    got = lake_upkeep.lake_gap_repair(spark, root, lake=scratch).collect()
    assert {(r.partition, r.offset): (r.year, r.month, r.day, bytes(r.line)) for r in got} == wanted and len(got) == len(wanted)
    assert lake_upkeep.lake_gap_repair(spark, root, lake=scratch).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_sizes_equal_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert spark_rows(lake_upkeep.landing_file_sizes(spark, root)) == duck_rows(root, lake_upkeep.LANDING_FILE_SIZES_SQL)

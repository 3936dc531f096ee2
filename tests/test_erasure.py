import json
import os
import re

import pytest

from keelson.plans.erasure import customer_erasure

CUSTOMERS = ("12001", "100003")


def plain(line):
    """The line as parsed JSON when it has to change, else its bytes."""
    try:
        value = json.loads(line.decode())
    except ValueError:
        value = None
    if isinstance(value, dict):
        own = value.get("customerid")
        named = isinstance(own, (str, int, float)) and str(own).strip(" ").removesuffix(".0") in CUSTOMERS
        return value | {"customerid": None} if named else line
    return {} if re.search(rb"(?<![0-9])(12001|100003)(?![0-9])", line) else line


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_objects_that_name_a_customer_change(spark, data_root, scratch, folder):
    root, table = f"{data_root}/{folder}", f"{scratch}/rewritten"
    before = {(r.object_name, r.line_no): bytes(r.line) for r in spark.read.parquet(f"{root}/bronze_lines.parquet").collect()}
    wanted = {k: plain(line) for k, line in before.items()}
    result = customer_erasure(spark, root, CUSTOMERS, table).collect()
    after = {(r.object_name, r.line_no): bytes(r.line) for r in result}
    assert len(result) == len(before)
    assert {k: json.loads(after[k]) if isinstance(w, dict) else after[k] for k, w in wanted.items()} == wanted
    touched = {k[0] for k, w in wanted.items() if w != before[k]}
    versions = [v for v in os.listdir(table) if v.startswith("v=")] if touched else []
    assert len(versions) == bool(touched)
    if touched:
        assert {r.object_name for r in spark.read.parquet(f"{table}/{versions[0]}").collect()} == touched
    again = {(r.object_name, r.line_no): bytes(r.line) for r in customer_erasure(spark, root, CUSTOMERS, table).collect()}
    assert again == after


def test_second_request_keeps_the_first(spark, sf01, scratch):
    table = f"{scratch}/rewritten"
    for customer in CUSTOMERS:
        lines = customer_erasure(spark, sf01, (customer,), table).collect()
    both = customer_erasure(spark, sf01, CUSTOMERS).collect()
    assert sorted(map(tuple, lines)) == sorted(map(tuple, both))

"""Lake, landing and publishing jobs against plain-Python statements on the sample tables."""

import datetime as dt
import json
import re
from collections import Counter

import pytest

from keelson.plans import drops
from tests import pyref as P
from tests.test_source_against_python import _drop_records

FIELDS = ["invoiceno", "stockcode", "description", "quantity", "invoicedate", "unitprice", "customerid", "country"]


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _parts(name):
    m = re.search(r"year=(\d{4})/month=(\d{2})/day=(\d{2})/", name)
    return m.groups() if m else (None, None, None)


def test_strict_load_and_copy(spark, root):
    recs = _drop_records(root)
    by_file = {}
    for fn, i, n, raw in recs:
        v = {k: (x if x != "" else None) for k, x in raw.items()}
        ok = (n == 8 and v["quantity"] is not None and P.WHOLE.match(v["quantity"])
              and (v["invoicedate"] is None or (re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", v["invoicedate"])
                                                and P.iso(v["invoicedate"]) is not None))
              and v["unitprice"] is not None and P.DEC.match(v["unitprice"]))
        by_file.setdefault(fn, []).append((i, bool(ok)))
    loaded = {fn for fn, rs in by_file.items() if all(ok for _, ok in rs)}
    got = Counter(r.file_name for r in drops.strict_drop_load(spark, root).collect())
    assert got == Counter({fn: len(by_file[fn]) for fn in loaded})
    copy = {r.file_name: (r.source_records, r.copied_records) for r in drops.lake_copy(spark, root).collect()}
    counts = Counter(fn for fn, _, _, _ in recs)
    for fn, (s, c) in copy.items():
        assert s == c and (fn not in counts or s == counts[fn])

"""Source-table, drop-file and reconciliation jobs against plain-Python statements."""

import datetime as dt
import decimal
import json
import re
from collections import Counter

import pytest

from keelson.plans import drops, source_reports, topic_reports
from tests import pyref as P

FIELDS = ["invoiceno", "stockcode", "description", "quantity", "invoicedate", "unitprice", "customerid", "country"]


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def wire(r):
    d = r["invoicedate"]
    return {"invoiceno": r["invoiceno"], "stockcode": r["stockcode"], "description": r["description"],
            "quantity": r["quantity"],
            "invoicedate": None if d is None else (d.strftime("%Y-%m-%dT%H:%M:%S") + (f".{d.microsecond:06d}" if d.microsecond else "")),
            "unitprice": None if r["unitprice"] is None else f"{r['unitprice']:.4f}",
            "customerid": r["customerid"], "country": r["country"]}


def test_row_value_round_trip(spark, root):
    src = P.rows(root, "transactions")
    got = Counter(r.value for r in source_reports.row_to_json_value(spark, root).collect())
    parsed = Counter(json.dumps(json.loads(v, object_pairs_hook=list)) for v in got.elements())
    exp = Counter(json.dumps(list(wire(r).items())) for r in src)
    assert parsed == exp
    keys = Counter((r.contract_id, json.dumps(json.loads(r.key))) for r in source_reports.message_key(spark, root).collect())
    exp_k = Counter((1, json.dumps({"invoiceno": r["invoiceno"], "stockcode": r["stockcode"]})) for r in src)
    exp_k.update({(6, json.dumps({"movement_id": None})): len(src)})
    assert keys == exp_k


def test_approximate_reports(spark, root):
    src = P.rows(root, "transactions")
    ts = sorted(r["invoicedate"] for r in src if r["invoicedate"] is not None)
    n = len(ts)
    bounds = sorted(source_reports.approx_cursor_quantiles(spark, root).collect())
    assert [b.i for b in bounds] == list(range(1, 16))
    for b in bounds:
        rank = sum(1 for t in ts if t <= b.bound)
        assert abs(rank - b.i * n / 16) <= 0.01 * n + 1
    counts = Counter(r["stockcode"] for r in src if r["stockcode"] is not None)
    got = {r.stockcode: r.est_rows for r in source_reports.approx_top_stockcodes(spark, root).collect()}
    for code, c in counts.items():
        if c >= 0.015 * len(src):
            assert abs(got[code] - c) <= 0.02 * c
        if c < 0.005 * len(src):
            assert code not in got


def _drop_records(root):
    out = []
    for f in P.rows(root, "source_files"):
        if f["dataset"] != "transactions" or P.unreadable(f) or P.file_type(f) != "csv":
            continue
        recs = P.csv_records(f["body"], f["delimiter"] or ",")
        low = [h.strip().lower() for h in recs[0]]
        for i, r in enumerate(recs[1:], start=1):
            raw = {n: (r[low.index(n)] if n in low and low.index(n) < len(r) else None) for n in FIELDS}
            out.append((f["file_name"], i, len(r), raw))
    return out


US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}) ([AaPp][Mm])$")


def _us(s):
    m = US.match(s)
    if m:
        mo, d, y, h, mi, ap = m.groups()
        h = int(h)
        if not 1 <= h <= 12:
            return None
        h = h % 12 + (12 if ap.upper() == "PM" else 0)
        try:
            return dt.datetime(int(y), int(mo), int(d), h, int(mi))
        except ValueError:
            return None
    if re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", s):
        return P.iso(s)
    return None


def test_drop_cleanups(spark, root):
    recs = _drop_records(root)
    raws = {r["invoicedate"] for _, _, _, r in recs if r["invoicedate"]}
    got = {r.raw: r.ts for r in drops.us_timestamp_cleanup(spark, root).collect()}
    assert got == {s: _us(s) for s in raws}
    prices = {r["unitprice"] for _, _, _, r in recs if r["unitprice"]}

    def price(s):
        t = re.sub(r"\s*£\s*", "", s).strip()
        return decimal.Decimal(t).quantize(decimal.Decimal("0.0001")) if P.DEC.match(t) else None

    got2 = {r.raw: r.price for r in drops.currency_cleanup(spark, root).collect()}
    assert got2 == {s: price(s) for s in prices}


def test_drops_load(spark, root):
    exp = {}
    for fn, i, n, raw in _drop_records(root):
        v = {k: (x if x != "" else None) for k, x in raw.items()}
        q = int(v["quantity"]) if v["quantity"] and P.WHOLE.match(v["quantity"]) else None
        d = _us(v["invoicedate"]) if v["invoicedate"] else None
        p = v["unitprice"]
        pm = re.match(r"^£?(-?\d{1,6}(\.\d{1,4})?)$", p) if p else None
        pr = decimal.Decimal(pm.group(1)).quantize(decimal.Decimal("0.0001")) if pm else None
        if n != 8 or q is None or (v["invoicedate"] and d is None) or pr is None:
            continue
        exp[(fn, i)] = (v["invoiceno"], v["stockcode"], v["description"], q, d, pr, v["customerid"], v["country"])
    got = {(r.file_name, r.record_no): tuple(getattr(r, f) for f in FIELDS)
           for r in drops.transaction_drops_load(spark, root).collect()}
    assert got == exp


def _copies(root, table, col):
    out = Counter()
    for r in (P.lines(root) if table == "bronze_lines" else P.messages(root, "raw_transactions")):
        o = P.obj_of(r[col])
        if o is None or any(f not in o for f in FIELDS):
            continue
        t = {f: P.json_text(o[f]) for f in FIELDS}
        try:
            q = None if t["quantity"] is None else (int(t["quantity"].strip()) if P.WHOLE.match(t["quantity"].strip()) else "x")
            p = None if t["unitprice"] is None else decimal.Decimal(t["unitprice"].strip()).quantize(decimal.Decimal("0.0001"))
        except decimal.InvalidOperation:
            continue
        d = None if t["invoicedate"] is None else (P.iso(t["invoicedate"]) or "x")
        if q == "x" or d == "x":
            continue
        out[(t["invoiceno"], t["stockcode"], t["description"], q, d, p, t["customerid"], t["country"])] += 1
    return out


def test_schema_drift_and_event_lag(spark, root):
    tx = ["invoiceno", "stockcode", "description", "quantity", "invoicedate", "unitprice", "customerid", "country"]
    exp = Counter()
    for m in P.messages(root):
        decl = tx if m["topic"] == "raw_transactions" else P.DECLARED if m["topic"] == "raw_customer_demographics" else None
        o = P.obj_of(m["value"]) if decl else None
        for k in (o or {}):
            if k not in decl:
                exp[("topic", m["topic"], k)] += 1
    for r in P.lines(root):
        for k in (P.obj_of(r["line"]) or {}):
            if k not in tx:
                exp[("lake", "raw_transactions", k)] += 1
    got = {(r.source, r.topic, r.column): r.rows for r in topic_reports.schema_drift_report(spark, root).collect()}
    assert got == dict(exp)
    per = {}
    for p in {m["partition"] for m in P.messages(root, "raw_transactions")}:
        seen = None
        for m in sorted((m for m in P.messages(root, "raw_transactions") if m["partition"] == p), key=lambda m: m["offset"]):
            o = P.obj_of(m["value"])
            ev = P.iso(o.get("invoicedate")) if o is not None else None
            if ev is None:
                continue
            ts = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            lag = (ts - ev).total_seconds()
            k = (p, ts.date())
            s = per.setdefault(k, [0, [], 0])
            s[0] += 1
            s[1].append(lag)
            s[2] += int(seen is not None and ev < seen)
            seen = ev if seen is None else max(seen, ev)
    got2 = {(r.partition, r.day): (r.messages, r.min_lag, r.max_lag, round(r.avg_lag, 3), r.late)
            for r in topic_reports.topic_event_lag(spark, root).collect()}
    assert got2 == {k: (v[0], min(v[1]), max(v[1]), round(sum(v[1]) / len(v[1]), 3), v[2]) for k, v in per.items()}

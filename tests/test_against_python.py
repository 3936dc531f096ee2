"""Jobs compared with the plain-Python statements in ``pyref`` on the sample tables."""

import datetime as dt
from collections import Counter

import pytest

from keelson.plans import  topic_reports
from tests import pyref as P

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_message_preview(spark, root):
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.is_json, r.preview)
           for r in topic_reports.message_preview(spark, root).collect()}
    for m in P.messages(root):
        key = "N/A" if not m["key"] else P.lenient(m["key"])
        ok, _ = P.parse_json(P.utf8(m["value"]))
        prev = None if m["value"] is None else P.lenient(m["value"])[:500]
        assert got[(m["topic"], m["partition"], m["offset"])] == (key, ok, prev)


def test_binary_and_payload_date(spark, root):
    text = {(r.topic, r.partition, r.offset): r.text for r in topic_reports.binary_text(spark, root).collect()}
    field = {(r.topic, r.partition, r.offset): r.field
             for r in topic_reports.payload_date_extract(spark, root).collect()}
    fb = {(r.topic, r.partition, r.offset): (r.event_ts, r.used_fallback)
          for r in topic_reports.event_date_fallback(spark, root).collect()}
    ingest = dt.datetime(2024, 1, 15, 12)
    for m in P.messages(root):
        k = (m["topic"], m["partition"], m["offset"])
        v = m["value"]
        exp = None if v is None else (P.utf8(v) if P.utf8(v) is not None else bytes(v).hex())
        assert text[k] == exp
        o = P.obj_of(v)
        f = o.get("invoicedate") if o is not None else None
        f = f if isinstance(f, str) else None
        assert field[k] == f
        ev = P.iso(f)
        assert fb[k] == ((ev, False) if ev is not None else (ingest, True))


def _reason(m):
    if m["key"] is None:
        return "null_key"
    v = m["value"]
    if v is not None and P.utf8(v) is None:
        return "invalid_utf8"
    o = P.obj_of(v)
    if o is None:
        return "invalid_json"
    if any(o.get(f) is None for f in ["invoiceno", "stockcode", "quantity", "invoicedate", "unitprice"]):
        return "missing_field"
    q, d, p = P.json_text(o["quantity"]), o["invoicedate"], P.json_text(o["unitprice"])
    if not P.WHOLE.match(q.strip()) or P.iso(d) is None or not P.DEC.match(p.strip()):
        return "bad_type"
    return None


def test_bad_record_quarantine(spark, root):
    got = {(r.partition, r.offset): r.reason for r in topic_reports.bad_record_quarantine(spark, root).collect()}
    exp = {(m["partition"], m["offset"]): _reason(m) for m in P.messages(root, "raw_transactions")}
    assert got == exp


def _batches(msgs, size):
    out = {}
    for p in sorted({m["partition"] for m in msgs}):
        ms = sorted((m for m in msgs if m["partition"] == p), key=lambda m: m["offset"])
        for b in range(0, len(ms), size):
            out[(p, b // size)] = ms[b:b + size]
    return out


def test_batch_manifest_and_counts(spark, root):
    msgs = P.messages(root, "raw_transactions")
    exp = {}
    for k, ch in _batches(msgs, 1000).items():
        o = P.obj_of(ch[-1]["value"])
        ev = P.iso(o.get("invoicedate")) if o is not None else None
        exp[k] = (ch[0]["offset"], ch[-1]["offset"], len(ch), ev.date() if ev else None)
    got = {(r.partition, r.batch_no): (r.min_offset, r.max_offset, r.rows, r.last_event_date)
           for r in topic_reports.batch_manifest(spark, root).collect()}
    assert got == exp
    prof = P.messages(root, "raw_customer_demographics")
    exp2 = {k: (len(ch), ch[0]["offset"], ch[-1]["offset"]) for k, ch in _batches(prof, 50).items()}
    got2 = {(r.partition, r.batch_no): (r.rows, r.min_offset, r.max_offset)
            for r in topic_reports.count_flush_batches(spark, root).collect()}
    assert got2 == exp2


def test_batch_object_names(spark, root):
    msgs = P.messages(root, "raw_transactions")
    ingest = dt.datetime(2024, 1, 15, 12)
    exp = {}
    for k, ch in _batches(msgs, 1000).items():
        o = P.obj_of(ch[-1]["value"])
        ev = (P.iso(o.get("invoicedate")) if o is not None else None) or ingest
        exp[k] = f"{ev:%Y%m%d%H%M%S}-{k[0]}-{ch[0]['offset']}-{ch[-1]['offset']}"
    got = topic_reports.batch_object_name(spark, root).collect()
    assert {(r.partition, r.batch_no): r.stem for r in got} == exp
    assert len({r.name for r in got}) == len(got)
    assert all(r.name.startswith(r.stem + "-") and r.name.endswith(".jsonl") for r in got)


def test_offsets_skew_peek(spark, root):
    msgs = P.messages(root)
    got = {(r.topic, r.partition): r for r in topic_reports.partition_key_skew(spark, root).collect()}
    for tp in {(m["topic"], m["partition"]) for m in msgs}:
        ms = [m for m in msgs if (m["topic"], m["partition"]) == tp]
        keys = Counter(bytes(m["key"]) for m in ms if m["key"] is not None)
        r = got[tp]
        assert (r.messages, r.distinct_keys) == (len(ms), len(keys))
        if keys:
            top = max(keys.values())
            best = min(P.lenient(k) for k, n in keys.items() if n == top)
            assert (r.top_key, r.top_key_messages) == (best, top)
            assert abs(r.share - top / len(ms)) < 1e-9
    peek = topic_reports.topic_peek(spark, root).collect()
    tx = sorted(P.messages(root, "raw_transactions"), key=lambda m: (m["offset"], m["partition"]))[:10]
    assert [(r.partition, r.offset) for r in sorted(peek, key=lambda r: (r.offset, r.partition))] == \
        [(m["partition"], m["offset"]) for m in tx]


def _path_date(name):
    import re
    m = re.search(r"year=(\d{4})/month=(\d{2})/day=(\d{2})/", name)
    return dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None


def _decode(line):
    o = P.obj_of(line)
    if o is None:
        return None
    out, bad = {}, []
    for name, typ in [("invoiceno", "s"), ("stockcode", "s"), ("description", "s"), ("quantity", "i"),
                      ("invoicedate", "t"), ("unitprice", "d"), ("customerid", "i"), ("country", "s")]:
        t = P.json_text(o.get(name))
        if t is None or t.strip() == "":
            out[name] = None
            continue
        if typ == "s":
            v = t
        elif typ == "i":
            v = int(t.strip()) if P.WHOLE.match(t.strip()) else None
        elif typ == "d":
            import decimal
            v = decimal.Decimal(t.strip()).quantize(decimal.Decimal("0.0001")) if P.DEC.match(t.strip()) else None
        else:
            v = P.iso(t)
        if v is None:
            bad.append(name)
        out[name] = v
    out["bad_fields"] = bad
    return out

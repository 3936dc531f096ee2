"""Plain-Python statements of what the jobs compute, row by row, for comparison on small
tables.  Slow and single-process by design: they only check the Spark jobs."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$")
WHOLE = re.compile(r"^-?\d+$")
DEC = re.compile(r"^-?\d{1,6}(\.\d{1,4})?$")


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def distinct_by(items, key):
    seen, out = set(), []
    for it in items:
        k = key(it)
        if k not in seen:
            seen.add(k)
            out.append(it)
    return out


def messages(root, topic=None):
    ms = distinct_by(rows(root, "topic_messages"), lambda m: (m["topic"], m["partition"], m["offset"]))
    return [m for m in ms if topic is None or m["topic"] == topic]


def lines(root):
    return distinct_by(rows(root, "bronze_lines"), lambda r: (r["object_name"], r["line_no"]))


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def lenient(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse_json(text):
    """(ok, value): one JSON value; objects with repeated keys count as unparsable."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_no_dups)
    except (ValueError, _Dup):
        return False, None


def obj_of(b):
    t = utf8(b)
    ok, v = parse_json(t)
    return v if ok and isinstance(v, dict) else None


def iso(s):
    if not isinstance(s, str):
        return None
    m = ISO.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se, fr = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), int((fr or "0").ljust(6, "0")))
    except ValueError:
        return None


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


DECLARED = ["customer_id", "name", "age", "city", "occupation", "email", "contact_number"]


def file_type(f):
    if f["file_type"]:
        return f["file_type"].lower()
    m = re.search(r"\.([^./]+)$", f["file_name"])
    return m.group(1).lower() if m else None


def json_array(body):
    b = body[1:] if body.startswith("﻿") else body
    ok, v = parse_json(b)
    if ok and isinstance(v, list) and all(isinstance(e, dict) for e in v):
        return v
    return None


def unreadable(f):
    body = f["body"]
    if (body[1:] if body.startswith("﻿") else body).strip() == "":
        return "empty"
    t = file_type(f)
    if t not in ("json", "csv"):
        return "unsupported_type"
    if t == "json" and json_array(body) is None:
        return "invalid_json"
    return None


def csv_records(body, delim):
    import csv
    import io
    b = body[1:] if body.startswith("﻿") else body
    recs = [r for r in csv.reader(io.StringIO(b, newline=""), delimiter=delim) if r]
    return recs


def profile_records(root, dataset="customer_demographics"):
    """(file_name, modified_at, record_no, fields as text, key value, value dict, names)"""
    out = []
    for f in rows(root, "source_files"):
        if f["dataset"] != dataset or unreadable(f):
            continue
        if file_type(f) == "json":
            for i, o in enumerate(json_array(f["body"]), start=1):
                vals = {n: json_text(o.get(n)) for n in DECLARED}
                out.append((f["file_name"], f["modified_at"], i, vals, o.get("customer_id"), o, list(o)))
        else:
            recs = csv_records(f["body"], f["delimiter"] or ",")
            header = recs[0]
            low = [h.strip().lower() for h in header]
            for i, r in enumerate(recs[1:], start=1):
                vals = {}
                for n in DECLARED:
                    v = r[low.index(n)] if n in low and low.index(n) < len(r) else None
                    vals[n] = v if v != "" else None
                value = {h: (r[j] if j < len(r) and r[j] != "" else None) for j, h in enumerate(header)}
                out.append((f["file_name"], f["modified_at"], i, vals, vals["customer_id"], value, header))
    return out

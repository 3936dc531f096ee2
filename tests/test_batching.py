"""Flush batches, gaps and lag against brute-force Python on made-up messages."""

import datetime as dt
import json

from keelson.operators import batching, topics


def messages(spark):
    rows = []
    base = dt.datetime(2023, 7, 25, 23, 59, 0)
    for p in range(3):
        off = 100
        for i in range(257 if p == 0 else 40):
            off += 1 if i % 11 else 3  # small gaps
            ev = base + dt.timedelta(seconds=7 * i)
            value = json.dumps({"invoiceno": str(i), "invoicedate": ev.strftime("%Y-%m-%dT%H:%M:%S")})
            if i == 5:
                value = '{"invoiceno": "5", "invoicedate": "2023-02-30T10:00:00"}'
            if i == 6:
                value = '{"invoiceno": "6"'  # made-up truncated message
            rows.append((None if i == 3 else b"k%d" % (i % 4), value.encode(), "raw_transactions", p, off,
                         ev, 0))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int"), rows


def test_count_batches_law(spark):
    df, rows = messages(spark)
    got = {(r.partition, r.batch_no): r for r in batching.count_batches(df, 50).collect()}
    for p in range(3):
        offs = sorted(r[4] for r in rows if r[3] == p)
        chunks = [offs[i:i + 50] for i in range(0, len(offs), 50)]
        assert len([k for k in got if k[0] == p]) == len(chunks)
        for b, ch in enumerate(chunks):
            g = got[(p, b)]
            assert (g.rows, g.min_offset, g.max_offset) == (len(ch), ch[0], ch[-1])


def test_manifest_last_event_date(spark):
    df, rows = messages(spark)
    got = {(r.partition, r.batch_no): r.last_event_date for r in batching.batch_manifest(df, 50).collect()}
    for p in range(3):
        prow = sorted((r for r in rows if r[3] == p), key=lambda r: r[4])
        for b in range(0, len(prow), 50):
            last = prow[min(b + 49, len(prow) - 1)]
            try:
                d = json.loads(last[1])["invoicedate"]
                exp = dt.datetime.strptime(d, "%Y-%m-%dT%H:%M:%S").date()
            except Exception:
                exp = None
            assert got[(p, b // 50)] == exp


def test_names_are_stable(spark):
    df, _ = messages(spark)
    ts = __import__("pyspark.sql.functions", fromlist=["lit"]).lit(dt.datetime(2024, 1, 15, 12)).cast("timestamp_ntz")
    a = sorted(batching.batch_names(df, 50, ts).collect())
    b = sorted(batching.batch_names(df, 50, ts).collect())
    assert a == b and len({r.name for r in a}) == len(a)


def test_offset_gaps(spark):
    df, rows = messages(spark)
    got = sorted((r.partition, r.after_offset, r.before_offset, r.missing) for r in topics.offset_gaps(df).collect())
    exp = []
    for p in range(3):
        offs = sorted(r[4] for r in rows if r[3] == p)
        exp += [(p, a, b, b - a - 1) for a, b in zip(offs, offs[1:]) if b > a + 1]
    assert got == sorted(exp)


def test_late_arrivals(spark):
    df, rows = messages(spark)
    got = {(r.partition, r.day): r.late for r in topics.event_lag(df, "raw_transactions").collect()}
    assert sum(got.values()) == 0  # event times rise with offsets here

import gzip
import hashlib
import os

import duckdb

from keelson.llm import warc

LONG = "x" * 99 + "é"
PAGES = [(5, "http://a/", LONG), (3, "http://b/ c\r\n", LONG), (9, None, LONG), (1, "u", None), (2, "u", ""),
         (7, "u", "short"), (8, "u", "short"), (10, "u", "\r\n\r\nWARC/1.1\r\n" * 40), (11, "u", "é漢" * 700_000)]


def test_round_trip_of_small_rows(spark):
    frame = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(frame).collect()}
    payload = {i: (h or "").encode() for i, _, h in PAGES}
    assert got == {i: (len(b), hashlib.sha256(b).hexdigest(), "revisit" if i in (5, 9) else "response",
                       3 if i in (5, 9) else None) for i, b in payload.items()}
    assert warc.archived_pages(frame.limit(0)).collect() == []


def test_payloads_come_back_chunk_by_chunk(spark, scratch):
    frame = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archives = warc.write_archives(warc.page_chunks(frame, 1000), f"file://{scratch}")
    rows = warc.read_archives(archives).collect()
    joined = {}
    for r in sorted(rows, key=lambda r: (r.record_id, r.chunk)):
        joined[r.record_id] = joined.get(r.record_id, b"") + bytes(r.data)
        if r.record_type == "response":
            assert r.digest == hashlib.sha256(joined[r.record_id]).hexdigest()
    assert joined["<urn:page:11>"] == PAGES[-1][2].encode()
    assert max(r.chunk for r in rows) >= 3
    names = [r.archive for r in archives.collect()]
    text = b"".join(gzip.open(n.removeprefix("file://")).read() for n in names)
    assert text.count(b"WARC-Type: revisit") == 2 and len(os.listdir(scratch)) == len(names)


def test_equals_sql(spark, sf01):
    duckdb.sql(f"CREATE OR REPLACE VIEW pages AS FROM '{sf01}/pages.parquet'")
    key = lambda r: tuple((x is None, x) for x in r)
    wanted = sorted(duckdb.sql(warc.PAGE_ARCHIVES_SQL).fetchall(), key=key)
    assert sorted(map(tuple, warc.page_archives(spark, sf01).collect()), key=key) == wanted

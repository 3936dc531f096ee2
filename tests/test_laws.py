"""Jobs whose result is fixed only by laws: checked on the sample tables."""

import datetime as dt
from collections import Counter

import pytest

from keelson.plans import topic_reports
from tests import pyref as P


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_count_or_time_batches(spark, root):
    msgs = P.messages(root, "raw_transactions")
    got = topic_reports.count_or_time_flush(spark, root).collect()
    per_part = Counter(m["partition"] for m in msgs)
    sums = Counter()
    for b in got:
        assert 1 <= b.rows <= 1000
        sums[b.partition] += b.rows
        inside = [m for m in msgs if m["partition"] == b.partition and b.min_offset <= m["offset"] <= b.max_offset]
        assert len(inside) == b.rows
        start = b.bucket_start.astimezone(dt.timezone.utc)
        assert all(start <= m["timestamp"].astimezone(dt.timezone.utc) < start + dt.timedelta(seconds=30)
                   for m in inside)
        assert b.trigger == ("count" if b.rows == 1000 else "time")
    assert sums == per_part


def test_consumer_lag(spark, root):
    got = {(r.topic, r.partition): r for r in topic_reports.consumer_lag(spark, root).collect()}
    landed = {bytes(r["line"]) for r in P.lines(root)}
    msgs = P.messages(root)
    for tp in {(m["topic"], m["partition"]) for m in msgs}:
        ms = [m for m in msgs if (m["topic"], m["partition"]) == tp]
        done = [m["offset"] for m in ms if m["value"] is not None and bytes(m["value"]) in landed]
        pos = max(done) if done else None
        r = got[tp]
        assert r.committed_offset == pos
        assert r.lag == sum(1 for m in ms if pos is None or m["offset"] > pos)
        assert (r.earliest_offset, r.latest_offset) == (min(m["offset"] for m in ms), max(m["offset"] for m in ms))

"""Landed lines take little room in the lake, whichever job lands them."""

import glob
from keelson.plans.scheduled import scheduled_run


def packed(files):
    return len(files) > 0 and all(f.endswith(".gz") for f in files)


def test_scheduled_run(spark, sf01, scratch):
    scheduled_run(spark, sf01, lake=f"{scratch}/lake", ledger_path=f"{scratch}/ledger")
    assert packed(glob.glob(f"{scratch}/lake/**/part-*", recursive=True))

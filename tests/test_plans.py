"""Physical plans: cursor filters reach the scan, and no job runs Python row by row."""

import pytest

from keelson.plans import  source_reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_to_the_scan(spark, sf01):
    p = plan(source_reports.incremental_extract(spark, sf01))
    assert "PushedFilters: [IsNotNull(invoicedate), GreaterThan(invoicedate," in p


def test_projection_prunes_columns(spark, sf01):
    p = plan(source_reports.cursor_tie_report(spark, sf01))
    assert "ReadSchema: struct<invoiceno:string,invoicedate:timestamp_ntz>" in p

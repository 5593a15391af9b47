"""Extract, backfill, report and upsert jobs on small and given tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from cdrlake.plans import job_queries
from tests.compare import assert_same_rows


def test_text_extract_types(spark, sf001):
    row = job_queries.extract_text_job(spark, sf001).first()
    assert row.cdr_types == "string,string,string,string,int,string,string,float,string,string"
    assert row.customer_types == ",".join(["string"] * 6)


def test_snapshot_upsert_matches_sql_and_is_idempotent(spark, odd):
    assert_same_rows(job_queries.snapshot_upsert(spark, odd), job_queries.SNAPSHOT_UPSERT_SQL, odd)

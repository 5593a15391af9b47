"""Notebook entry points: run a job with an optional session, get a dict back.

    from cdrlake.plans.notebook import run_extract, run_report
    run_extract(tables="s3a://lake/source", root="s3a://lake", hours=1)
    run_report(root="s3a://lake")

Without ``spark`` a session is created with the recommended settings and
stopped afterwards; a session that is passed in is left running.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from cdrlake.plans import extract, report
from cdrlake.session import build_session
from cdrlake.sources.tables import read_calls, read_customers


def _with_session(spark: SparkSession | None, job):
    own = spark is None
    session = spark or build_session(app_name="cdrlake-notebook")
    try:
        return job(session)
    finally:
        if own:
            session.stop()


def run_extract(spark: SparkSession | None = None, *, tables: str, root: str,
                mode: str = "incremental", hours: int = 1, now=None, run_id: str | None = None,
                single_file: bool = True) -> dict:
    """Land calls and customers from a folder of tables; the run result as a dict."""
    def job(s: SparkSession) -> dict:
        res = extract.extract_job(s, read_calls(s, tables), read_customers(s, tables), root,
                                  mode, now, hours, run_id, single_file)
        return asdict(res)
    return _with_session(spark, job)


def run_report(spark: SparkSession | None = None, *, root: str, run_id: str | None = None,
               single_file: bool = True) -> dict:
    """Reports for the newest snapshot under ``root``; the run result as a dict."""
    return _with_session(spark, lambda s: asdict(report.report_job(s, root, run_id,
                                                                   single_file=single_file)))

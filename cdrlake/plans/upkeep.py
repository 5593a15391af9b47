"""Jobs that keep the landed data complete, lawful and checked: repair, erasure and revenue assurance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.operators.assurance import assurance_cases, assurance_report
from cdrlake.operators.conform import CALL_SCHEMA, conform_calls
from cdrlake.operators.erasure import is_closed, without_customers
from cdrlake.plans.compaction import read_runs
from cdrlake.plans.extract import CDR_PREFIX, run_id_of, snapshot_path
from cdrlake.sources.files import list_files
from cdrlake.sources.sinks import write_parquet
from cdrlake.sources.staging import Workspace


def repair_missed_calls(spark: SparkSession, source: DataFrame, root: str, now: dt.datetime, prefix: str = CDR_PREFIX) -> DataFrame:
    """Land the calls of ``source`` that no run under ``root`` holds, as one further run dated ``now``.

    Earlier runs stay as they are, and a run that exists already is never
    written over.  Without missing calls nothing is landed.  Returns for each
    call date the calls of the source, those landed before and those landed now.
    """
    runs, calls = f"{root.rstrip('/')}/{prefix}", conform_calls(source)
    call_date = F.to_date("call_start_time").alias("call_date")
    with Workspace(spark, "missed-calls") as work:
        missing = calls
        if not list_files(spark, runs).isEmpty():
            missing = calls.join(read_runs(spark, [runs]).select("cdr_id"), "cdr_id", "left_anti").select(*calls.columns)
        # Found once and kept, so that what is counted is what is landed.
        missing = work.stored(missing)
        landed = spark.createDataFrame([], CALL_SCHEMA)
        if not missing.isEmpty():
            path = snapshot_path(root, prefix, now, run_id_of(now))
            missing.write.mode("errorifexists").parquet(path)
            landed = spark.read.schema(CALL_SCHEMA).parquet(path)
    both = calls.select(call_date, F.lit(1).alias("calls"), F.lit(0).alias("now")).unionByName(
        landed.select(call_date, F.lit(0).alias("calls"), F.lit(1).alias("now")))
    return both.groupBy("call_date").agg(
        F.sum("calls").alias("calls"), (F.sum("calls") - F.sum("now")).alias("landed_before"), F.sum("now").alias("landed_now"))


def erase_closed_customers(cdr: DataFrame, customers: DataFrame, out: str) -> DataFrame:
    """Write ``<out>/calls`` and ``<out>/customers`` without closed accounts; returns the written calls.

    ``out`` must not hold the tables that are read.
    """
    calls, roster = without_customers(cdr, customers, is_closed())
    write_parquet(roster, f"{out}/customers")
    return cdr.sparkSession.read.schema(calls.schema).parquet(write_parquet(calls, f"{out}/calls"))


def assure_revenue(cdr: DataFrame, attempts: DataFrame, out: str) -> DataFrame:
    """Write the single cases to ``<out>/cases`` for follow-up; returns their sums by day and finding."""
    cases = assurance_cases(cdr, attempts)
    return assurance_report(cdr.sparkSession.read.schema(cases.schema).parquet(write_parquet(cases, f"{out}/cases")))

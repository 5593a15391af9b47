"""Named end-to-end jobs run over a folder of source tables.

The folder's ``cdr_records`` and ``customers`` tables stand in for the source
database.  Output goes to a fresh folder under the session's shared
checkpoint directory; each function returns the job's result row(s).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.operators.conform import conform_calls
from cdrlake.operators.upsert import upsert_calls
from cdrlake.plans import extract, report
from cdrlake.plans.snapshot_queries import CONFORM_SCHEMA_SQL
from cdrlake.session import scratch_folder
from cdrlake.sources.sinks import write_parquet
from cdrlake.sources.tables import read_calls, read_customers, read_table

RUN_NOW = dt.datetime(2025, 4, 1, 0, 0, 0)
INCREMENTAL_END = dt.datetime(2025, 3, 15, 12, 0, 0)
BACKFILL_RANGE = (dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1))
BACKFILL_HOURS = 72


def extract_full_job(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "extract_full_job")
    res = extract.extract_job(spark, read_calls(spark, folder), read_customers(spark, folder),
                              root, "full", RUN_NOW)
    return res.to_frame(spark)


def extract_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "extract_incremental_job")
    res = extract.extract_job(spark, read_calls(spark, folder), read_customers(spark, folder),
                              root, "incremental", INCREMENTAL_END, 1)
    return res.to_frame(spark)


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land a day's calls and the roster in the text layout; the result row adds the landed column types."""
    root = scratch_folder(spark, "extract_text_job")
    res = extract.extract_job(spark, read_calls(spark, folder), read_customers(spark, folder),
                              root, "incremental", INCREMENTAL_END, 24, text_layout=True)

    def types_of(path: str | None):
        types = [kind for _, kind in spark.read.parquet(path).dtypes] if path else None
        return F.lit(",".join(types) if types else None).cast("string")

    return res.to_frame(spark).select("*", types_of(res.cdr_path).alias("cdr_types"),
                                      types_of(res.customer_path).alias("customer_types"))


def extract_backfill(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "extract_backfill")
    return extract.extract_backfill(spark, read_calls(spark, folder), root,
                                    BACKFILL_RANGE[0], BACKFILL_RANGE[1], BACKFILL_HOURS)


def extract_then_report(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "extract_then_report")
    return report.extract_then_report(spark, read_calls(spark, folder),
                                      read_customers(spark, folder), root,
                                      INCREMENTAL_END, 1)


def snapshot_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the calls into the conformed legacy snapshot and return the table."""
    work = scratch_folder(spark, "snapshot_upsert")
    legacy = conform_calls(read_table(spark, folder, "cdr_legacy_snapshot"))
    updates = read_calls(spark, folder)
    return spark.read.parquet(write_parquet(upsert_calls(legacy, updates), f"{work}/merged"))


_COLS = ["cdr_id", "customer_id", "call_start_time", "call_end_time", "duration_seconds",
         "call_type", "service_type", "cost", "destination_number", "created_at"]

SNAPSHOT_UPSERT_SQL = (
    "WITH l AS (SELECT * FROM (" + CONFORM_SCHEMA_SQL + ") WHERE cdr_id IS NOT NULL),\n"
    "     lt AS (SELECT * FROM l QUALIFY ROW_NUMBER() OVER (PARTITION BY cdr_id "
    "ORDER BY created_at DESC NULLS LAST) = 1),\n"
    "     j AS (SELECT " + ", ".join(f"lt.{c} AS lt_{c}, u.{c} AS u_{c}" for c in _COLS)
    + ", (u.cdr_id IS NULL OR (lt.cdr_id IS NOT NULL AND "
    "COALESCE(lt.created_at > u.created_at, FALSE))) AS pick_t "
    "FROM lt FULL OUTER JOIN cdr_records u ON lt.cdr_id = u.cdr_id)\n"
    "SELECT " + ", ".join(f"CASE WHEN pick_t THEN lt_{c} ELSE u_{c} END AS {c}" for c in _COLS)
    + " FROM j"
)

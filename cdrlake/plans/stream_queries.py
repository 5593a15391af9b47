"""Named streaming queries, each run to completion over a folder's table.

The table's file is read as a stream (everything present is one arrival);
output and checkpoints go to a fresh folder under the shared checkpoint
directory.  The returned DataFrame is the job's final output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cdrlake.session import scratch_folder
from cdrlake.streaming import calls as sc
from cdrlake.streaming import metrics as sm
from cdrlake.streaming.spend import spend_limit_stream

SPEND_LIMIT = Decimal("50.00")


def _source(folder: str, table: str) -> sc.StreamSource:
    # The pattern matches a single file as well as a folder of part files.
    return sc.StreamSource(f"{folder.rstrip('/')}/{table}.[p]arquet", "*.parquet")


def cdr_stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_folder(spark, "cdr_stream_landing")
    return sc.land_calls_stream(spark, _source(folder, "cdr_records"), f"{work}/landed",
                                f"{work}/checkpoint")


def cdr_stream_service_revenue(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_folder(spark, "cdr_stream_service_revenue")
    return sc.service_revenue_stream(spark, _source(folder, "cdr_records"), f"{work}/report",
                                     f"{work}/checkpoint")


def cdr_stream_hourly_usage(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_folder(spark, "cdr_stream_hourly_usage")
    return sc.hourly_usage_stream(spark, _source(folder, "cdr_records"), f"{work}/hourly",
                                  f"{work}/checkpoint")


def metric_stream_last_value(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_folder(spark, "metric_stream_last_value")
    return sm.last_value_stream(spark, _source(folder, "metric_samples"), f"{work}/latest",
                                f"{work}/checkpoint")


def spend_limit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_folder(spark, "spend_limit_alerts")
    return spend_limit_stream(spark, _source(folder, "cdr_records"), f"{work}/spends",
                              f"{work}/checkpoint", SPEND_LIMIT)


CDR_STREAM_LANDING_SQL = "SELECT *, call_start_time::DATE AS call_date FROM cdr_records"

CDR_STREAM_HOURLY_USAGE_SQL = """
SELECT date_trunc('hour', call_start_time) AS window_start,
       date_trunc('hour', call_start_time) + INTERVAL 1 HOUR AS window_end,
       COUNT(*)::BIGINT AS calls, COALESCE(SUM(cost)::DOUBLE, 0.0) AS revenue
FROM cdr_records WHERE call_start_time IS NOT NULL GROUP BY 1, 2
"""

METRIC_STREAM_LAST_VALUE_SQL = """
SELECT metric, labels, ts, value FROM metric_samples WHERE value IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY metric, labels ORDER BY ts DESC) = 1
"""

SPEND_LIMIT_ALERTS_SQL = f"""
WITH c AS (SELECT customer_id, date_trunc('month', call_start_time)::DATE AS month, cdr_id, created_at, cost FROM cdr_records
           WHERE customer_id IS NOT NULL AND call_start_time IS NOT NULL AND cost IS NOT NULL),
     r AS (SELECT *, SUM(cost) OVER w AS spend, ROW_NUMBER() OVER w AS n FROM c
           WINDOW w AS (PARTITION BY customer_id, month ORDER BY created_at NULLS LAST, cdr_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT customer_id, month, cdr_id, created_at, spend::DECIMAL(20, 2) AS spend FROM r WHERE spend >= {SPEND_LIMIT}
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, month ORDER BY n) = 1
"""

"""Named report queries over the call table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators import reports
from cdrlake.sources.tables import read_calls


def revenue_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_service(read_calls(spark, folder))


def revenue_by_call_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_call_type(read_calls(spark, folder))


def customer_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_usage(read_calls(spark, folder))


def service_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.service_metrics(read_calls(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_activity(read_calls(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    return reports.churn_risk(read_calls(spark, folder))


def high_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_risk_customers(reports.churn_risk(read_calls(spark, folder)))


def run_summary(spark: SparkSession, folder: str,
                generated_at: str = "2025-04-01 00:00:00",
                source_object: str = "cdr_records.parquet") -> DataFrame:
    return reports.run_summary(read_calls(spark, folder), generated_at, source_object)


def ranked_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ranked_reports(read_calls(spark, folder))


# Expected-result SQL (DuckDB dialect) stating what each report returns; tests
# compare the Spark plans above with these over the same tables.
REVENUE_BY_SERVICE_SQL = """
SELECT service_type,
       SUM(cost)::DOUBLE AS total_revenue,
       SUM(cost)::DOUBLE / NULLIF(COUNT(cost), 0) AS avg_revenue_per_call,
       COUNT(*)::BIGINT AS total_calls,
       COUNT(DISTINCT customer_id)::BIGINT AS unique_customers
FROM cdr_records GROUP BY service_type
"""

REVENUE_BY_CALL_TYPE_SQL = """
SELECT call_type,
       SUM(cost)::DOUBLE AS total_revenue,
       SUM(cost)::DOUBLE / NULLIF(COUNT(cost), 0) AS avg_revenue_per_call,
       COUNT(*)::BIGINT AS total_calls
FROM cdr_records GROUP BY call_type
"""

CUSTOMER_USAGE_SQL = """
SELECT customer_id,
       COUNT(*)::BIGINT AS total_calls,
       SUM(duration_seconds)::DOUBLE / 60.0 AS total_minutes,
       SUM(cost)::DOUBLE AS total_spent,
       COUNT(DISTINCT service_type)::BIGINT AS service_types_used,
       COUNT(DISTINCT call_type)::BIGINT AS call_types_used
FROM cdr_records GROUP BY customer_id
"""

SERVICE_METRICS_SQL = """
SELECT service_type,
       COUNT(*)::BIGINT AS total_calls,
       COUNT(DISTINCT customer_id)::BIGINT AS unique_customers,
       SUM(duration_seconds)::DOUBLE / 60.0 AS total_minutes,
       SUM(duration_seconds)::DOUBLE / NULLIF(COUNT(duration_seconds), 0) / 60.0
           AS avg_call_duration,
       SUM(cost)::DOUBLE AS total_revenue,
       SUM(cost)::DOUBLE / NULLIF(COUNT(cost), 0) AS avg_cost_per_call
FROM cdr_records GROUP BY service_type
"""

CUSTOMER_ACTIVITY_SQL = """
SELECT customer_id,
       COUNT(*)::BIGINT AS total_calls,
       SUM(cost)::DOUBLE AS total_spent,
       COUNT(DISTINCT service_type)::BIGINT AS service_types_used,
       COUNT(DISTINCT call_type)::BIGINT AS call_types_used
FROM cdr_records GROUP BY customer_id
"""

CHURN_RISK_SQL = """
SELECT *, CASE WHEN total_calls < 5 THEN 'High' WHEN total_calls < 10 THEN 'Medium'
               ELSE 'Low' END AS churn_risk_level
FROM (""" + CUSTOMER_ACTIVITY_SQL + """)
"""

HIGH_RISK_CUSTOMERS_SQL = "SELECT * FROM (" + CHURN_RISK_SQL + ") WHERE churn_risk_level = 'High'"

RUN_SUMMARY_SQL = """
WITH per AS (
  SELECT customer_id, COUNT(*) AS calls FROM cdr_records GROUP BY customer_id)
SELECT '2025-04-01 00:00:00' AS generated_at,
       'cdr_records.parquet' AS source_object,
       (SELECT COUNT(*) FROM cdr_records)::BIGINT AS total_records,
       (SELECT COUNT(*) FROM per)::BIGINT AS unique_customers,
       (SELECT COALESCE(SUM(cost)::DOUBLE, 0.0) FROM cdr_records) AS total_revenue,
       (SELECT COALESCE(SUM(duration_seconds)::DOUBLE / NULLIF(COUNT(duration_seconds), 0),
                        0.0) FROM cdr_records) AS avg_call_duration_seconds,
       (SELECT COUNT(*) FROM per WHERE calls < 5)::BIGINT AS high_churn_risk_customers
"""

RANKED_REPORTS_SQL = """
WITH parts AS (
  SELECT 'revenue_by_service' AS report, service_type AS group_key,
         SUM(cost)::DOUBLE AS measure FROM cdr_records GROUP BY service_type
  UNION ALL
  SELECT 'revenue_by_call_type', call_type, SUM(cost)::DOUBLE FROM cdr_records GROUP BY call_type
  UNION ALL
  SELECT 'customer_usage', customer_id, SUM(cost)::DOUBLE FROM cdr_records GROUP BY customer_id
  UNION ALL
  SELECT 'service_metrics', service_type, SUM(cost)::DOUBLE FROM cdr_records GROUP BY service_type)
SELECT report, group_key, measure,
       ROW_NUMBER() OVER (PARTITION BY report
                          ORDER BY measure DESC NULLS LAST, group_key ASC NULLS LAST)::INT
           AS position
FROM parts
"""

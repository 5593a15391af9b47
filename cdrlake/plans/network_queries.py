"""Named queries on the radio network, called countries, cluster use and expected volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators import destinations, network, overlaps, resources
from cdrlake.plans.forecasting import forecast_volume
from cdrlake.session import scratch_folder
from cdrlake.sources.tables import read_calls, read_table

FORECAST_FROM = dt.datetime(2025, 3, 24)


def region_usage(spark: SparkSession, folder: str) -> DataFrame:
    return network.region_usage(read_calls(spark, folder), read_table(spark, folder, "call_attempts"), read_table(spark, folder, "cells"))


def network_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return network.network_quality(read_table(spark, folder, "call_attempts"), read_table(spark, folder, "cells"))


def destination_country_mix(spark: SparkSession, folder: str) -> DataFrame:
    return destinations.destination_country_mix(read_calls(spark, folder), read_table(spark, folder, "calling_codes"))


def cloned_sim_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return overlaps.cloned_sim_alerts(read_calls(spark, folder))


def app_resource_usage(spark: SparkSession, folder: str) -> DataFrame:
    return resources.app_resource_usage(read_table(spark, folder, "metric_samples"))


def call_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_volume(read_calls(spark, folder), FORECAST_FROM, scratch_folder(spark, "call_volume_forecast"))


_REGION = "COALESCE(lower(trim(region)), 'unknown')"

REGION_USAGE_SQL = f"""
WITH a AS (SELECT cdr_id, cell_id FROM call_attempts WHERE cdr_id IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY cdr_id ORDER BY attempt_id DESC) = 1)
SELECT {_REGION} AS region, COUNT(*)::BIGINT AS calls, COUNT(DISTINCT customer_id)::BIGINT AS customers,
       COALESCE(SUM(cost)::DOUBLE, 0.0) AS revenue
FROM cdr_records LEFT JOIN a USING (cdr_id) LEFT JOIN cells USING (cell_id) GROUP BY 1
"""

NETWORK_QUALITY_REPORT_SQL = f"""
WITH v AS (SELECT attempted_at::DATE AS attempt_date, {_REGION} AS region, lower(trim(outcome)) AS o
           FROM call_attempts LEFT JOIN cells USING (cell_id) WHERE lower(trim(call_type)) = 'voice'),
     c AS (SELECT attempt_date, region, COUNT(*)::BIGINT AS attempts,
                  COUNT(*) FILTER (WHERE o IN ('answered', 'dropped'))::BIGINT AS answered,
                  COUNT(*) FILTER (WHERE o = 'dropped')::BIGINT AS dropped, COUNT(*) FILTER (WHERE o = 'busy')::BIGINT AS busy,
                  COUNT(*) FILTER (WHERE o = 'no_answer')::BIGINT AS no_answer,
                  COUNT(*) FILTER (WHERE o = 'failed')::BIGINT AS failed FROM v GROUP BY 1, 2)
SELECT *, answered / attempts AS answer_rate, CASE WHEN answered > 0 THEN dropped / answered END AS drop_rate FROM c
"""

DESTINATION_COUNTRY_MIX_SQL = """
WITH n AS (SELECT cost, regexp_replace(destination_number, '[ \\-.()]', '', 'g') AS p FROM cdr_records),
     e AS (SELECT cost, CASE WHEN regexp_full_match(p, '\\+[0-9]{8,15}') THEN p[2:]
                             WHEN regexp_full_match(p, '[0-9]{10}') THEN '1' || p
                             WHEN regexp_full_match(p, '1[0-9]{10}') THEN p END AS d FROM n),
     t AS (SELECT d, COUNT(*) AS calls, SUM(cost) AS cost FROM e GROUP BY d),
     c AS (SELECT DISTINCT code, country FROM calling_codes WHERE regexp_full_match(code, '[0-9]{1,7}')),
     m AS (SELECT d, arg_max(COALESCE(country, 'unknown'), length(code)) AS country FROM t JOIN c ON starts_with(d, code) GROUP BY d)
SELECT CASE WHEN d IS NULL THEN 'none' ELSE COALESCE(m.country, 'unknown') END AS country,
       SUM(calls)::BIGINT AS calls, COALESCE(SUM(cost)::DOUBLE, 0.0) AS revenue
FROM t LEFT JOIN m USING (d) GROUP BY 1
"""

CLONED_SIM_ALERTS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, call_start_time AS s, call_end_time AS e, duration_seconds, call_type, service_type,
                  cost, destination_number
           FROM cdr_records WHERE customer_id IS NOT NULL AND lower(trim(call_type)) = 'voice' AND call_end_time > call_start_time),
     c AS (SELECT ROW_NUMBER() OVER () AS id, * FROM v),
     o AS (SELECT a.id, any_value(a.customer_id) AS customer_id, any_value(a.s) AS s,
                  COUNT(*) FILTER (WHERE b.s <= a.s) AS busy
           FROM c a JOIN c b ON a.customer_id = b.customer_id AND a.s < b.e AND b.s < a.e GROUP BY a.id
           HAVING COUNT(*) > 1),
     n AS (SELECT customer_id, COUNT(*)::BIGINT AS voice_calls FROM v GROUP BY 1)
SELECT customer_id, any_value(voice_calls) AS voice_calls, COUNT(*)::BIGINT AS overlapping_calls,
       MAX(busy)::BIGINT AS peak_calls, MIN(s) FILTER (WHERE busy > 1) AS first_overlap
FROM o JOIN n USING (customer_id) GROUP BY 1
"""

APP_RESOURCE_USAGE_SQL = """
WITH s AS (SELECT DISTINCT metric, labels, ts, value, regexp_extract(labels, '(?:^|,)app=([^,]*)', 1) AS app,
                  regexp_extract(labels, '(?:^|,)namespace=([^,]*)', 1) AS namespace FROM metric_samples),
     r AS (SELECT namespace, app, MIN(ts) AS started, MAX(ts) AS ended,
                  COUNT(DISTINCT regexp_extract(labels, '(?:^|,)pod=([^,]*)', 1))
                      FILTER (WHERE regexp_extract(labels, '(?:^|,)role=([^,]*)', 1) = 'executor')::BIGINT AS executors
           FROM s WHERE metric = 'pod_running' AND app <> '' GROUP BY 1, 2),
     w AS (SELECT *, epoch(LEAD(ts) OVER (PARTITION BY metric, labels ORDER BY ts) - ts) AS wait
           FROM s WHERE value IS NOT NULL AND metric IN ('pod_cpu_request_cores', 'pod_memory_request_bytes')),
     h AS (SELECT *, value * LEAST(wait, 300) / 3600 AS held FROM w WHERE wait IS NOT NULL),
     u AS (SELECT namespace, app, SUM(held) FILTER (WHERE metric = 'pod_cpu_request_cores') AS cores,
                  SUM(held) FILTER (WHERE metric = 'pod_memory_request_bytes') / 1073741824 AS gib FROM h GROUP BY 1, 2),
     p AS (SELECT a.namespace, a.app, MAX(a.value / b.value) AS peak FROM s a JOIN s b USING (labels, ts)
           WHERE a.metric = 'jvm_heap_used_bytes' AND b.metric = 'jvm_heap_max_bytes' AND b.value > 0 GROUP BY 1, 2)
SELECT namespace, app, started, ended, executors, COALESCE(cores, 0.0) AS core_hours, COALESCE(gib, 0.0) AS gib_hours,
       peak AS peak_heap_share
FROM r LEFT JOIN u USING (namespace, app) LEFT JOIN p USING (namespace, app)
"""

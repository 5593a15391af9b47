"""Named usage, quality and roster queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators import approx, quality, roster, sessions, usage
from cdrlake.session import scratch_folder
from cdrlake.sources.tables import read_calls, read_customers


def daily_revenue_by_service(spark: SparkSession, folder: str) -> DataFrame:
    return usage.daily_revenue_by_service(read_calls(spark, folder))


def hourly_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    return usage.hourly_call_volume(read_calls(spark, folder))


def customer_monthly_bill(spark: SparkSession, folder: str) -> DataFrame:
    return usage.customer_monthly_bill(read_calls(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return usage.top_customers_by_spend(read_calls(spark, folder), 10)


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return usage.top_destinations(read_calls(spark, folder), 20)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return usage.revenue_rollup(read_calls(spark, folder))


def daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return usage.daily_active_customers(read_calls(spark, folder))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return usage.duration_percentiles(read_calls(spark, folder))


def customer_first_last_call(spark: SparkSession, folder: str) -> DataFrame:
    return usage.customer_first_last_call(read_calls(spark, folder))


def rolling_7day_spend(spark: SparkSession, folder: str) -> DataFrame:
    return usage.rolling_7day_spend(read_calls(spark, folder))


def customer_service_mix(spark: SparkSession, folder: str) -> DataFrame:
    return usage.customer_service_mix(read_calls(spark, folder))


def cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return usage.cost_outliers(read_calls(spark, folder))


def call_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.call_sessions(read_calls(spark, folder))


def concurrent_calls_peak(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.concurrent_calls_peak(read_calls(spark, folder))


def cdr_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the valid and quarantined calls; return the quarantine's ids and reasons."""
    out = out or scratch_folder(spark, "cdr_validation")
    _, quarantine = quality.write_validated(read_calls(spark, folder), out)
    return spark.read.parquet(quarantine).select("cdr_id", "reasons")


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_summary(read_calls(spark, folder))


def duplicate_calls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_calls(read_calls(spark, folder))


def late_cdr_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_cdr_audit(read_calls(spark, folder), 1)


def orphan_calls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_calls(read_calls(spark, folder), read_customers(spark, folder))


def silent_customers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silent_customers(read_customers(spark, folder), read_calls(spark, folder))


def normalize_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return roster.normalize_phone_numbers(read_customers(spark, folder))


def plan_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return roster.plan_status_summary(read_customers(spark, folder))


def plan_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return roster.plan_revenue(read_calls(spark, folder), read_customers(spark, folder))


def churn_risk_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    return roster.churn_risk_by_plan(read_calls(spark, folder), read_customers(spark, folder))


def registration_cohort_usage(spark: SparkSession, folder: str) -> DataFrame:
    return roster.registration_cohort_usage(read_customers(spark, folder),
                                            read_calls(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return roster.customer_profile(read_customers(spark, folder), read_calls(spark, folder))


def plan_service_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return roster.plan_service_revenue(read_calls(spark, folder), read_customers(spark, folder))


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_customers(read_calls(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_duration_quantiles(read_calls(spark, folder))


def heavy_hitter_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_destinations(read_calls(spark, folder), 0.01)


# Expected-result SQL (DuckDB dialect) for the queries with an exact answer.
_VOICE = "lower(trim(call_type)) = 'voice'"

DAILY_REVENUE_BY_SERVICE_SQL = """
SELECT call_start_time::DATE AS call_date, service_type, COUNT(*)::BIGINT AS calls,
       SUM(cost)::DOUBLE AS revenue, COUNT(DISTINCT customer_id)::BIGINT AS unique_customers
FROM cdr_records WHERE call_start_time IS NOT NULL GROUP BY 1, 2
"""

HOURLY_CALL_VOLUME_SQL = f"""
SELECT date_trunc('hour', call_start_time) AS hour_start, COUNT(*)::BIGINT AS calls,
       COUNT(*) FILTER (WHERE {_VOICE})::BIGINT AS voice_calls,
       COALESCE(SUM(duration_seconds), 0)::BIGINT AS total_duration_seconds,
       COALESCE(SUM(cost)::DOUBLE, 0.0) AS revenue
FROM cdr_records WHERE call_start_time IS NOT NULL GROUP BY 1
"""

CUSTOMER_MONTHLY_BILL_SQL = f"""
SELECT customer_id, date_trunc('month', call_start_time)::DATE AS bill_month,
       COUNT(*)::BIGINT AS calls,
       COALESCE(SUM(duration_seconds) FILTER (WHERE {_VOICE})::DOUBLE / 60.0, 0.0)
           AS voice_minutes,
       COALESCE(SUM(cost), 0)::DECIMAL(20,2) AS amount
FROM cdr_records WHERE customer_id IS NOT NULL AND call_start_time IS NOT NULL GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY total_spent DESC, customer_id ASC)::INT AS rank,
         customer_id, total_spent, total_calls
  FROM (SELECT customer_id, SUM(cost)::DOUBLE AS total_spent, COUNT(*)::BIGINT AS total_calls
        FROM cdr_records WHERE customer_id IS NOT NULL GROUP BY 1)
  WHERE total_spent IS NOT NULL) WHERE rank <= 10
"""

TOP_DESTINATIONS_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY calls DESC, destination_number ASC)::INT AS rank,
         destination_number, calls, distinct_callers
  FROM (SELECT destination_number, COUNT(*)::BIGINT AS calls,
               COUNT(DISTINCT customer_id)::BIGINT AS distinct_callers
        FROM cdr_records WHERE destination_number IS NOT NULL GROUP BY 1)) WHERE rank <= 20
"""

REVENUE_ROLLUP_SQL = """
SELECT 'detail' AS level, service_type, call_type, SUM(cost)::DOUBLE AS revenue,
       COUNT(*)::BIGINT AS calls FROM cdr_records GROUP BY 2, 3
UNION ALL
SELECT 'service', service_type, NULL, SUM(cost)::DOUBLE, COUNT(*)::BIGINT
FROM cdr_records GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, SUM(cost)::DOUBLE, COUNT(*)::BIGINT FROM cdr_records
"""

DAILY_ACTIVE_CUSTOMERS_SQL = """
SELECT call_start_time::DATE AS call_date, COUNT(DISTINCT customer_id)::BIGINT AS active_customers,
       COUNT(*)::BIGINT AS calls
FROM cdr_records WHERE call_start_time IS NOT NULL GROUP BY 1
"""

DURATION_PERCENTILES_SQL = """
WITH v AS (SELECT call_type, duration_seconds AS d FROM cdr_records
           WHERE duration_seconds IS NOT NULL),
     n AS (SELECT call_type, COUNT(*) AS n FROM v GROUP BY call_type),
     c AS (SELECT DISTINCT v.call_type, v.d,
                  COUNT(*) OVER (PARTITION BY v.call_type ORDER BY v.d
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le
           FROM v)
SELECT n.call_type, n.n::BIGINT AS calls_with_duration,
       (SELECT MIN(d) FROM c WHERE c.call_type IS NOT DISTINCT FROM n.call_type
                               AND c.le >= 0.5 * n.n)::INT AS p50,
       (SELECT MIN(d) FROM c WHERE c.call_type IS NOT DISTINCT FROM n.call_type
                               AND c.le >= 0.9 * n.n)::INT AS p90,
       (SELECT MIN(d) FROM c WHERE c.call_type IS NOT DISTINCT FROM n.call_type
                               AND c.le >= 0.99 * n.n)::INT AS p99
FROM n
"""

CUSTOMER_FIRST_LAST_CALL_SQL = """
SELECT customer_id, MIN(call_start_time) AS first_call, MAX(call_start_time) AS last_call,
       COUNT(DISTINCT call_start_time::DATE)::BIGINT AS active_days, COUNT(*)::BIGINT AS calls
FROM cdr_records WHERE customer_id IS NOT NULL GROUP BY 1
"""

ROLLING_7DAY_SPEND_SQL = """
WITH d AS (SELECT customer_id, call_start_time::DATE AS call_date, SUM(cost) AS spend,
                  COUNT(*) AS calls
           FROM cdr_records WHERE customer_id IS NOT NULL AND call_start_time IS NOT NULL
           GROUP BY 1, 2)
SELECT a.customer_id, a.call_date, COALESCE(SUM(b.spend)::DOUBLE, 0.0) AS spend_7d,
       SUM(b.calls)::BIGINT AS calls_7d
FROM d a JOIN d b ON a.customer_id = b.customer_id
     AND b.call_date BETWEEN a.call_date - INTERVAL 6 DAY AND a.call_date
GROUP BY 1, 2
"""

CUSTOMER_SERVICE_MIX_SQL = """
WITH p AS (SELECT customer_id, service_type, COUNT(*)::BIGINT AS calls, SUM(cost) AS rev
           FROM cdr_records WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, service_type, calls, rev::DOUBLE AS revenue,
       CASE WHEN SUM(rev) OVER (PARTITION BY customer_id) <> 0
            THEN rev::DOUBLE / (SUM(rev) OVER (PARTITION BY customer_id))::DOUBLE END
           AS revenue_share
FROM p
"""

COST_OUTLIERS_SQL = f"""
WITH c AS (SELECT cdr_id, service_type,
                  cost::DOUBLE / (duration_seconds::DOUBLE / 60.0) AS cost_per_minute
           FROM cdr_records WHERE {_VOICE} AND duration_seconds > 0 AND cost IS NOT NULL
                AND service_type IS NOT NULL),
     s AS (SELECT service_type, AVG(cost_per_minute) AS group_mean,
                  STDDEV_SAMP(cost_per_minute) AS group_stddev FROM c GROUP BY 1)
SELECT cdr_id, c.service_type, cost_per_minute, group_mean, group_stddev
FROM c JOIN s USING (service_type)
WHERE group_stddev IS NOT NULL AND cost_per_minute > group_mean + 3 * group_stddev
"""

CALL_SESSIONS_SQL = """
WITH c AS (SELECT customer_id, call_start_time AS s, call_end_time AS e, cost,
                  LAG(call_start_time) OVER (PARTITION BY customer_id ORDER BY call_start_time) AS p
           FROM cdr_records WHERE customer_id IS NOT NULL AND call_start_time IS NOT NULL),
     n AS (SELECT *, SUM(CASE WHEN p IS NULL OR s - p > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                     OVER (PARTITION BY customer_id ORDER BY s
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM c)
SELECT customer_id, MIN(s) AS session_start, MAX(GREATEST(s, COALESCE(e, s))) AS session_end,
       COUNT(*)::BIGINT AS calls, COALESCE(SUM(cost)::DOUBLE, 0.0) AS total_cost
FROM n GROUP BY customer_id, k
"""

CONCURRENT_CALLS_PEAK_SQL = """
WITH v AS (SELECT call_start_time AS s, call_end_time AS e FROM cdr_records
           WHERE lower(trim(call_type)) = 'voice' AND call_start_time IS NOT NULL
             AND call_end_time IS NOT NULL AND call_end_time > call_start_time),
     ev AS (SELECT s AS t, 1 AS d FROM v UNION ALL SELECT e, -1 FROM v),
     inst AS (SELECT t, SUM(d) AS net FROM ev GROUP BY t),
     run AS (SELECT t, SUM(net) OVER (ORDER BY t) AS active FROM inst),
     hours AS (SELECT UNNEST(generate_series(date_trunc('hour', (SELECT MIN(t) FROM inst)),
                                             date_trunc('hour', (SELECT MAX(t) FROM inst)),
                                             INTERVAL 1 HOUR)) AS h),
     at_h AS (SELECT h, COALESCE((SELECT SUM(net) FROM inst WHERE t <= h), 0) AS a FROM hours),
     inside AS (SELECT date_trunc('hour', t) AS h, MAX(active) AS m FROM run GROUP BY 1)
SELECT at_h.h AS hour_start, GREATEST(at_h.a, COALESCE(inside.m, 0))::BIGINT AS peak_concurrent
FROM at_h LEFT JOIN inside USING (h)
WHERE GREATEST(at_h.a, COALESCE(inside.m, 0)) > 0
"""

CDR_VALIDATION_SQL = """
SELECT cdr_id, reasons FROM (
  SELECT cdr_id, concat_ws(',',
    CASE WHEN customer_id IS NULL THEN 'customer_missing' END,
    CASE WHEN call_start_time IS NULL THEN 'start_missing' END,
    CASE WHEN duration_seconds IS NULL THEN 'duration_missing' END,
    CASE WHEN duration_seconds < 0 THEN 'duration_negative' END,
    CASE WHEN call_end_time < call_start_time THEN 'end_before_start' END,
    CASE WHEN cost IS NULL THEN 'cost_missing' END,
    CASE WHEN lower(trim(call_type)) IN ('voice', 'sms', 'data') THEN NULL
         ELSE 'unknown_call_type' END,
    CASE WHEN lower(trim(service_type)) IN ('local', 'national', 'international', 'roaming',
                                            'premium', 'toll_free') THEN NULL
         ELSE 'unknown_service_type' END) AS reasons
  FROM cdr_records) WHERE reasons <> ''
"""

DUPLICATE_CALLS_SQL = """
WITH r AS (SELECT cdr_id, created_at,
             FIRST_VALUE(cdr_id) OVER w AS original_cdr_id,
             FIRST_VALUE(created_at) OVER w AS original_created_at
           FROM cdr_records
           WINDOW w AS (PARTITION BY customer_id, call_start_time, call_end_time, duration_seconds,
                        call_type, service_type, cost, destination_number
                        ORDER BY created_at NULLS LAST, cdr_id))
SELECT cdr_id, original_cdr_id,
       FLOOR(epoch(created_at - original_created_at))::BIGINT AS delay_seconds
FROM r WHERE cdr_id <> original_cdr_id
"""

LATE_CDR_AUDIT_SQL = """
SELECT cdr_id, date_trunc('hour', call_start_time) + INTERVAL 1 HOUR AS window_end,
       FLOOR(epoch(created_at - (date_trunc('hour', call_start_time) + INTERVAL 1 HOUR)))::BIGINT
           AS delay_seconds
FROM cdr_records
WHERE call_start_time IS NOT NULL
  AND created_at > date_trunc('hour', call_start_time) + INTERVAL 1 HOUR
"""

ORPHAN_CALLS_SQL = """
SELECT cdr_id, customer_id FROM cdr_records c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers k WHERE k.customer_id = c.customer_id)
"""

SILENT_CUSTOMERS_SQL = """
SELECT customer_id, status, registration_date FROM customers k
WHERE NOT EXISTS (SELECT 1 FROM cdr_records c WHERE c.customer_id = k.customer_id)
"""

NORMALIZE_PHONE_NUMBERS_SQL = """
WITH r AS (SELECT customer_id, phone_number,
                  regexp_replace(phone_number, '[ \\-.()]', '', 'g') AS p FROM customers)
SELECT customer_id, phone_number AS phone_raw,
       CASE WHEN regexp_full_match(p, '\\+[0-9]{8,15}') THEN p
            WHEN regexp_full_match(p, '[0-9]{10}') THEN '+1' || p
            WHEN regexp_full_match(p, '1[0-9]{10}') THEN '+' || p END AS phone_e164
FROM r
"""

PLAN_STATUS_SUMMARY_SQL = """
SELECT COALESCE(lower(trim(plan_type)), 'unknown') AS plan,
       COALESCE(lower(trim(status)), 'unknown') AS status, COUNT(*)::BIGINT AS customers
FROM customers GROUP BY 1, 2
"""

PLAN_REVENUE_SQL = """
SELECT COALESCE(lower(trim(k.plan_type)), 'unknown') AS plan, COUNT(*)::BIGINT AS calls,
       COUNT(DISTINCT c.customer_id)::BIGINT AS customers, SUM(c.cost)::DOUBLE AS revenue,
       CASE WHEN COUNT(DISTINCT c.customer_id) > 0
            THEN SUM(c.cost)::DOUBLE / COUNT(DISTINCT c.customer_id) END AS revenue_per_customer
FROM cdr_records c LEFT JOIN customers k ON c.customer_id = k.customer_id
GROUP BY 1
"""

CHURN_RISK_BY_PLAN_SQL = """
WITH a AS (SELECT customer_id, COUNT(*) AS n FROM cdr_records
           WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT COALESCE(lower(trim(k.plan_type)), 'unknown') AS plan,
       CASE WHEN n < 5 THEN 'High' WHEN n < 10 THEN 'Medium' ELSE 'Low' END AS churn_risk_level,
       COUNT(*)::BIGINT AS customers
FROM a LEFT JOIN customers k USING (customer_id) GROUP BY 1, 2
"""

REGISTRATION_COHORT_USAGE_SQL = """
WITH a AS (SELECT customer_id, COUNT(*) AS n, SUM(cost) AS rev FROM cdr_records
           WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT date_trunc('month', k.registration_date)::DATE AS cohort_month,
       COUNT(*)::BIGINT AS customers, COUNT(a.customer_id)::BIGINT AS active_customers,
       COALESCE(SUM(a.n), 0)::BIGINT AS calls, COALESCE(SUM(a.rev)::DOUBLE, 0.0) AS revenue
FROM customers k LEFT JOIN a USING (customer_id) GROUP BY 1
"""

HEAVY_HITTER_DESTINATIONS_SQL = """
SELECT destination_number, COUNT(*)::DOUBLE AS est_calls
FROM cdr_records WHERE destination_number IS NOT NULL GROUP BY 1
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(destination_number) FROM cdr_records)
"""

CUSTOMER_PROFILE_SQL = """
WITH a AS (SELECT customer_id, COUNT(*) AS n, SUM(duration_seconds) AS secs, SUM(cost) AS spend,
                  MIN(call_start_time) AS first_call, MAX(call_start_time) AS last_call
           FROM cdr_records WHERE customer_id IS NOT NULL GROUP BY 1),
     k AS (SELECT *, regexp_replace(phone_number, '[ \\-.()]', '', 'g') AS p FROM customers)
SELECT k.customer_id, COALESCE(lower(trim(plan_type)), 'unknown') AS plan,
       COALESCE(lower(trim(status)), 'unknown') AS status,
       CASE WHEN regexp_full_match(p, '\\+[0-9]{8,15}') THEN p
            WHEN regexp_full_match(p, '[0-9]{10}') THEN '+1' || p
            WHEN regexp_full_match(p, '1[0-9]{10}') THEN '+' || p END AS phone_e164,
       COALESCE(n, 0)::BIGINT AS calls, COALESCE(secs::DOUBLE / 60.0, 0.0) AS minutes,
       COALESCE(spend::DOUBLE, 0.0) AS spend, first_call, last_call,
       CASE WHEN COALESCE(n, 0) = 0 THEN 'none' WHEN n < 5 THEN 'High' WHEN n < 10 THEN 'Medium'
            ELSE 'Low' END AS churn_risk_level
FROM k LEFT JOIN a USING (customer_id)
"""

PLAN_SERVICE_REVENUE_SQL = """
SELECT COALESCE(lower(trim(k.plan_type)), 'unknown') AS plan, c.service_type,
       COUNT(*)::BIGINT AS calls, SUM(c.cost)::DOUBLE AS revenue
FROM cdr_records c LEFT JOIN customers k ON c.customer_id = k.customer_id
GROUP BY 1, 2
"""

VALIDATION_SUMMARY_SQL = """
WITH r AS (SELECT * FROM (VALUES
    (1, 'customer_missing'), (2, 'start_missing'), (3, 'duration_missing'),
    (4, 'duration_negative'), (5, 'end_before_start'), (6, 'cost_missing'),
    (7, 'unknown_call_type'), (8, 'unknown_service_type')) t(rule_order, rule)),
     q AS (""" + CDR_VALIDATION_SQL + """),
     n AS (SELECT COUNT(*) AS total FROM cdr_records)
SELECT r.rule_order::INT AS rule_order, r.rule,
       (SELECT COUNT(*) FROM q WHERE list_contains(string_split(q.reasons, ','), r.rule))::BIGINT
           AS failing_calls,
       CASE WHEN n.total > 0 THEN
           (SELECT COUNT(*) FROM q WHERE list_contains(string_split(q.reasons, ','), r.rule))
           / n.total END AS share
FROM r, n
"""

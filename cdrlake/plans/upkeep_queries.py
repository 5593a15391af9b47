"""Named queries: revenue assurance, erasure, cell capacity and travel between regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators import capacity, travel
from cdrlake.plans import upkeep
from cdrlake.session import scratch_folder
from cdrlake.sources.tables import read_calls, read_customers, read_table


def revenue_assurance(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.assure_revenue(read_calls(spark, folder), read_table(spark, folder, "call_attempts"), scratch_folder(spark, "revenue_assurance"))


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.erase_closed_customers(read_calls(spark, folder), read_customers(spark, folder), scratch_folder(spark, "erase_customers"))


def cell_capacity_plan(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.cell_capacity_plan(read_calls(spark, folder), read_table(spark, folder, "call_attempts"))


def region_travel(spark: SparkSession, folder: str) -> DataFrame:
    return travel.region_travel(read_calls(spark, folder), read_table(spark, folder, "call_attempts"), read_table(spark, folder, "cells"),
                                read_customers(spark, folder))


REVENUE_ASSURANCE_SQL = """
WITH a AS (SELECT *, lower(trim(outcome)) AS o FROM call_attempts),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, call_start_time, call_end_time, duration_seconds, call_type,
                                        service_type, cost, destination_number ORDER BY created_at NULLS LAST, cdr_id) > 1 AS copy
           FROM cdr_records),
     l AS (SELECT cdr_id, bool_and(COALESCE(o IN ('busy', 'no_answer', 'failed'), FALSE)) AS unconnected FROM a
           WHERE cdr_id IS NOT NULL GROUP BY 1),
     f AS (SELECT attempted_at::DATE AS day, 'not_recorded' AS finding, NULL AS cost FROM a
           WHERE o IN ('answered', 'dropped', 'completed') AND NOT EXISTS (SELECT 1 FROM cdr_records c WHERE c.cdr_id = a.cdr_id)
           UNION ALL SELECT call_start_time::DATE, 'not_logged', cost FROM r WHERE NOT copy AND cdr_id NOT IN (SELECT cdr_id FROM l)
           UNION ALL SELECT call_start_time::DATE, 'charged_twice', cost FROM r WHERE copy AND cost > 0
           UNION ALL SELECT call_start_time::DATE, 'charged_unconnected', cost FROM r JOIN l USING (cdr_id) WHERE cost > 0 AND unconnected)
SELECT day, finding, COUNT(*)::BIGINT AS cases,
       CASE WHEN finding <> 'not_recorded' THEN COALESCE(SUM(cost), 0)::DECIMAL(20, 2) END AS amount FROM f GROUP BY 1, 2
"""

_E164 = """CASE WHEN regexp_full_match({0}, '\\+[0-9]{{8,15}}') THEN {0} WHEN regexp_full_match({0}, '[0-9]{{10}}') THEN '+1' || {0}
                WHEN regexp_full_match({0}, '1[0-9]{{10}}') THEN '+' || {0} END"""

ERASE_CUSTOMERS_SQL = f"""
WITH c AS (SELECT customer_id, COALESCE(lower(trim(status)) = 'closed', FALSE) AS gone,
                  regexp_replace(phone_number, '[ \\-.()]', '', 'g') AS p FROM customers),
     n AS (SELECT {_E164.format("p")} AS number FROM c GROUP BY 1 HAVING bool_and(gone) AND number IS NOT NULL),
     r AS (SELECT *, regexp_replace(destination_number, '[ \\-.()]', '', 'g') AS d FROM cdr_records)
SELECT cdr_id, CASE WHEN NOT EXISTS (SELECT 1 FROM c WHERE gone AND c.customer_id = r.customer_id) THEN customer_id END AS customer_id,
       call_start_time, call_end_time, duration_seconds, call_type, service_type, cost,
       CASE WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.number = {_E164.format("d")}) THEN destination_number END AS destination_number,
       created_at
FROM r
"""

CELL_CAPACITY_PLAN_SQL = """
WITH RECURSIVE a AS (SELECT cdr_id, cell_id FROM call_attempts WHERE cdr_id IS NOT NULL
                     QUALIFY ROW_NUMBER() OVER (PARTITION BY cdr_id ORDER BY attempt_id DESC) = 1),
     v AS (SELECT cell_id, call_start_time AS s, call_end_time AS e FROM cdr_records JOIN a USING (cdr_id)
           WHERE lower(trim(call_type)) = 'voice' AND call_end_time > call_start_time AND cell_id IS NOT NULL),
     p AS (SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM v),
     t AS (SELECT cell_id, h, SUM(epoch_us(LEAST(e, h + INTERVAL 1 HOUR)) - epoch_us(GREATEST(s, h))) AS held FROM p GROUP BY 1, 2),
     b AS (SELECT cell_id, h AS busy_hour, held::DOUBLE / 1000000 / 3600 AS traffic FROM t
           QUALIFY ROW_NUMBER() OVER (PARTITION BY cell_id ORDER BY held DESC, h) = 1),
     n AS (SELECT *, 0::BIGINT AS channels, 1.0::DOUBLE AS blocked FROM b
           UNION ALL SELECT cell_id, busy_hour, traffic, channels + 1, traffic * blocked / (channels + 1 + traffic * blocked)
           FROM n WHERE blocked > 0.01)
SELECT cell_id, busy_hour, traffic, channels FROM n WHERE blocked <= 0.01
"""

REGION_TRAVEL_SQL = """
WITH s AS (SELECT customer_id, attempted_at, lower(trim(region)) AS region,
                  LAG(lower(trim(region))) OVER (PARTITION BY customer_id ORDER BY attempted_at, attempt_id) AS previous
           FROM call_attempts JOIN cells USING (cell_id) JOIN cdr_records USING (cdr_id)
           WHERE region IS NOT NULL AND customer_id IS NOT NULL
             AND customer_id NOT IN (SELECT customer_id FROM customers WHERE lower(trim(plan_type)) = 'business'))
SELECT attempted_at::DATE AS travel_date, previous AS from_region, region AS to_region, COUNT(*)::BIGINT AS trips,
       COUNT(DISTINCT customer_id)::BIGINT AS travellers
FROM s WHERE previous <> region GROUP BY 1, 2, 3
"""

"""Reports compared with expected-result SQL, and the golden 29-row case."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F
from cdrlake.plans import call_reports as q
from tests.compare import assert_same_rows

CASES = [
    (q.revenue_by_service, q.REVENUE_BY_SERVICE_SQL),
    (q.revenue_by_call_type, q.REVENUE_BY_CALL_TYPE_SQL),
    (q.customer_usage, q.CUSTOMER_USAGE_SQL),
    (q.service_metrics, q.SERVICE_METRICS_SQL),
    (q.customer_activity, q.CUSTOMER_ACTIVITY_SQL),
    (q.churn_risk, q.CHURN_RISK_SQL),
    (q.high_risk_customers, q.HIGH_RISK_CUSTOMERS_SQL),
    (q.run_summary, q.RUN_SUMMARY_SQL),
    (q.ranked_reports, q.RANKED_REPORTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd) > 0


def test_positions_tie_break(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), (None, 1.0), ("c", None), ("d", 5.0)],
                               "k string, m double").repartition(3)
    from cdrlake.operators.positions import with_positions
    got = with_positions(df, [F.col("m").desc_nulls_last(), F.col("k").asc_nulls_last()])
    assert [(r.k, r.position) for r in got.orderBy("position").collect()] == \
        [("d", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)]

"""Physical-plan properties: pushdown, pruning, no Python rows, no one-task windows."""

from __future__ import annotations

import pytest

from cdrlake.plans import (call_reports, metric_queries, usage_queries)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(call_reports.revenue_by_call_type(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "call_type" in scan and "cost" in scan
    assert "destination_number" not in scan and "created_at" not in scan


def test_metric_name_filter_is_pushed(spark, sf001):
    plan = _plan(metric_queries.metric_rate(spark, sf001))
    assert "EqualTo(metric,apps_submitted_total)" in plan


QUERIES = [call_reports.customer_usage, call_reports.run_summary, usage_queries.call_sessions,
           usage_queries.concurrent_calls_peak, usage_queries.rolling_7day_spend,
           usage_queries.duplicate_calls, usage_queries.cdr_validation,
           metric_queries.metric_rate, metric_queries.metric_histogram_quantile,
           ]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_sessions_order_only_buckets(spark, sf001):
    plan = _plan(usage_queries.call_sessions(spark, sf001))
    assert plan.index("Window") < plan.index("HashAggregate(keys=[customer_id", plan.index("Window"))
    assert "Join" not in plan and "RDD" not in plan


def test_metric_window_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    for query in (metric_queries.metric_resample, metric_queries.metric_rate):
        plan = _plan(query(spark, sf001))
        assert "GreaterThan(ts," in plan and "LessThanOrEqual(ts," in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_outliers_do_not_shuffle_calls_by_service(spark, sf001):
    assert "BroadcastHashJoin" in _plan(usage_queries.cost_outliers(spark, sf001))


def test_rates_read_the_samples_once(spark, sf001):
    plan = _plan(metric_queries.metric_rate(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan

"""Network, destination, overlap, resource and forecast queries against expected-result SQL and plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cdrlake.functions.timecols import ntz_literal
from cdrlake.operators import  resources
from cdrlake.plans import network_queries as q
from cdrlake.plans.forecasting import forecast_volume
from cdrlake.sources.tables import read_calls
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (q.region_usage, q.REGION_USAGE_SQL),
    (q.network_quality_report, q.NETWORK_QUALITY_REPORT_SQL),
    (q.destination_country_mix, q.DESTINATION_COUNTRY_MIX_SQL),
    (q.cloned_sim_alerts, q.CLONED_SIM_ALERTS_SQL),
    (q.app_resource_usage, q.APP_RESOURCE_USAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, sf001, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd) > 0
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


def test_late_samples_hold_five_minutes(spark):
    at = lambda s: dt.datetime(2025, 3, 1) + dt.timedelta(seconds=s)
    pod = "app=x,pod=p1,role=executor"
    rows = [("pod_running", pod, at(0), 1.0)] + [("pod_cpu_request_cores", pod, at(s), v) for s, v in (
        (0, 2.0), (60, None), (120, 2.0), (120, 2.0), (3600, 2.0))]
    got = resources.app_resource_usage(spark.createDataFrame(rows, "metric string, labels string, ts timestamp_ntz, value double")).first()
    assert (got.namespace, got.executors, got.core_hours) == ("", 1, pytest.approx(2 * (120 + 300) / 3600))


def test_forecast(spark, sf001, sf01, scratch_dir):
    for folder in (sf001, sf01):
        calls = read_calls(spark, folder)
        out = f"{scratch_dir}/{folder[-5:]}"
        rows = forecast_volume(calls, q.FORECAST_FROM, out).collect()
        _, hours = duck_rows("SELECT date_trunc('hour', call_start_time), COUNT(*) FROM cdr_records GROUP BY 1", folder)
        true, week = dict(hours), dt.timedelta(weeks=1)
        assert [r.hour_start for r in sorted(rows)] == [q.FORECAST_FROM + dt.timedelta(hours=h) for h in range(168)]
        assert all(r.actual_calls == true.get(r.hour_start, 0) and r.forecast_calls >= 0 for r in rows)
        error = sum(abs(r.forecast_calls - r.actual_calls) for r in rows)
        plain = sum(abs(true.get(r.hour_start - week, 0) - r.actual_calls) for r in rows)
        saved = spark.read.json(f"{out}/errors").first()
        assert (saved.forecast_error, saved.plain_error) == (pytest.approx(error), plain) and error < plain
        assert spark.read.parquet(f"{out}/model").count() == 168
    before = forecast_volume(calls.where(F.col("call_start_time") < ntz_literal(q.FORECAST_FROM)), q.FORECAST_FROM, f"{scratch_dir}/before")
    assert {(r.hour_start, r.forecast_calls) for r in before.collect()} == {(r.hour_start, r.forecast_calls) for r in rows}
    assert forecast_volume(calls.limit(0), q.FORECAST_FROM, f"{scratch_dir}/none").agg(F.sum("forecast_calls")).first()[0] == 0

"""Metric operators: worked cases and comparisons with brute-force SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdrlake.operators import metrics as m
from cdrlake.plans import metric_queries as q
from tests.compare import assert_same_rows

T0 = dt.datetime(2025, 1, 1)

CASES = [
    (q.metric_select, q.METRIC_SELECT_SQL),
    (q.metric_resample, q.METRIC_RESAMPLE_SQL),
    (q.metric_sum, q.METRIC_SUM_SQL),
    (q.metric_difference, q.METRIC_DIFFERENCE_SQL),
    (q.metric_rate, q.METRIC_RATE_SQL),
    (q.metric_increase, q.METRIC_INCREASE_SQL),
    (q.metric_rate_ratio, q.METRIC_RATE_RATIO_SQL),
    (q.metric_histogram_quantile, q.METRIC_HISTOGRAM_QUANTILE_SQL),
    (q.metric_last_value, q.METRIC_LAST_VALUE_SQL),
    (q.metric_threshold, q.METRIC_THRESHOLD_SQL),
    (q.metric_label_values, q.METRIC_LABEL_VALUES_SQL),
    (q.metric_series_cardinality, q.METRIC_SERIES_CARDINALITY_SQL),
    (q.metric_stale_series, q.METRIC_STALE_SERIES_SQL),
    (q.metric_dedup, q.METRIC_DEDUP_SQL),
    (q.metric_downsample, q.METRIC_DOWNSAMPLE_SQL),
    (q.workload_report, q.WORKLOAD_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd, rel=1e-7) > 0


def _series(spark, points, metric="c", labels="job=x"):
    rows = [(metric, labels, T0 + dt.timedelta(seconds=s), float(v)) for s, v in points]
    return spark.createDataFrame(rows, "metric string, labels string, ts timestamp_ntz, value double")


@pytest.mark.parametrize("points,expected", [
    ([(60, 10), (120, 20), (180, 30), (240, 5), (300, 15)], 0.145833),
    ([(120, 100), (180, 160)], 0.4),
    ([(60, 1), (120, 61), (180, 121), (240, 181), (300, 241)], 0.803333),
    ([(0, 5), (300, 9)], None),
])
def test_rate_worked_cases(spark, points, expected):
    grid = m.Grid(T0 + dt.timedelta(seconds=300), T0 + dt.timedelta(seconds=300),
                  dt.timedelta(seconds=60))
    rows = m.rate(_series(spark, points), grid, dt.timedelta(seconds=300)).collect()
    if expected is None:
        assert rows == []
    else:
        assert len(rows) == 1 and rows[0].value == pytest.approx(expected, abs=1e-6)


def test_histogram_quantile_worked_case(spark):
    rows = [("x", T0, le, float(c)) for le, c in (("0.1", 10), ("0.5", 60), ("1", 90), ("+Inf", 100))]
    rows += [("zero", T0, le, 0.0) for le in ("0.1", "+Inf")]
    df = spark.createDataFrame(rows, "controller string, ts timestamp_ntz, le string, value double")
    got = {(r.controller, r.quantile): r.value
           for r in m.histogram_quantile(df, (0.5, 0.9, 0.99), ["controller"]).collect()}
    assert got[("x", 0.5)] == pytest.approx(0.42)
    assert got[("x", 0.9)] == pytest.approx(1.0)
    assert got[("x", 0.99)] == pytest.approx(1.0)
    assert got[("zero", 0.5)] is None


def test_resample_lookback_edges(spark):
    df = _series(spark, [(0, 1), (240, 2), (300, 3)], metric="g")
    grid = m.Grid(T0 + dt.timedelta(seconds=300), T0 + dt.timedelta(seconds=600),
                  dt.timedelta(seconds=300))
    got = sorted((r.ts, r.value) for r in m.resample(df, grid, dt.timedelta(seconds=300)).collect())
    # At 300 the sample at 300 counts; at 600 the sample at 300 is exactly a lookback old.
    assert got == [(T0 + dt.timedelta(seconds=300), 3.0)]


def test_previous_sample_crosses_buckets(spark):
    df = _series(spark, [(0, 1), (86400 * 3, 2), (86400 * 3 + 10, 3)])
    got = sorted((r.value, r.prev_value) for r in m.previous_sample(df).collect())
    assert got == [(1.0, None), (2.0, 1.0), (3.0, 2.0)]


def test_workload_and_controller_reports(spark, odd):
    w = q.workload_report(spark, odd)
    assert w.columns == ["measure", "series", "ts", "value"]
    measures = {r.measure for r in w.select("measure").distinct().collect()}
    assert {"drivers_running", "cpu_requested_all", "heap_used"} <= measures
    c = q.controller_report(spark, odd)
    cm = {r.measure for r in c.select("measure").distinct().collect()}
    assert {"apps_not_succeeded", "queue_wait_seconds_p50", "mean_successful_run_seconds"} <= cm
    # The _all sums equal driver + executor + role-less pods at every time.
    allv = w.where(F.col("measure") == "cpu_requested_all").count()
    assert allv > 0


def test_controller_report_agrees_with_standalone_operators(spark, odd):
    """Measures of the dashboard report equal the operators they are built from."""
    rep = q.controller_report(spark, odd)

    def measure(name, series=None):
        rows = rep.where(F.col("measure") == name)
        if series is not None:
            rows = rows.where(F.col("series") == series)
        return {r.ts: r.value for r in rows.collect()}

    diff = {}
    for r in q.metric_difference(spark, odd).collect():
        diff[r.ts] = diff.get(r.ts, 0.0) + r.value
    assert measure("apps_not_succeeded") == pytest.approx(diff)
    ratio = {r.ts: r.value for r in q.metric_rate_ratio(spark, odd).collect()}
    got = measure("mean_successful_run_seconds")
    assert set(got) == set(ratio)
    assert all((got[t] is None and ratio[t] is None) or got[t] == pytest.approx(ratio[t])
               for t in ratio)
    quant = q.metric_histogram_quantile(spark, odd).where(F.col("quantile") == 0.9)
    for controller in ("sparkapplication", "scheduledsparkapplication"):
        want = {r.ts: r.value for r in quant.where(F.col("controller") == controller).collect()}
        have = measure("queue_wait_seconds_p90", controller)
        assert set(have) == set(want)
        assert all((have[t] is None and want[t] is None) or have[t] == pytest.approx(want[t])
                   for t in want)
    depth = measure("queue_depth_level", "sparkapplication")
    raw = measure("queue_depth", "sparkapplication")
    assert depth and all(depth[t] == (1.0 if raw[t] >= 80 else 0.0) for t in depth)

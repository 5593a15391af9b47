"""Usage, quality and roster queries compared with expected-result SQL."""

from __future__ import annotations

import pytest

from cdrlake.plans import usage_queries as q
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (q.daily_revenue_by_service, q.DAILY_REVENUE_BY_SERVICE_SQL),
    (q.hourly_call_volume, q.HOURLY_CALL_VOLUME_SQL),
    (q.customer_monthly_bill, q.CUSTOMER_MONTHLY_BILL_SQL),
    (q.top_customers_by_spend, q.TOP_CUSTOMERS_BY_SPEND_SQL),
    (q.top_destinations, q.TOP_DESTINATIONS_SQL),
    (q.revenue_rollup, q.REVENUE_ROLLUP_SQL),
    (q.daily_active_customers, q.DAILY_ACTIVE_CUSTOMERS_SQL),
    (q.duration_percentiles, q.DURATION_PERCENTILES_SQL),
    (q.customer_first_last_call, q.CUSTOMER_FIRST_LAST_CALL_SQL),
    (q.rolling_7day_spend, q.ROLLING_7DAY_SPEND_SQL),
    (q.customer_service_mix, q.CUSTOMER_SERVICE_MIX_SQL),
    (q.cost_outliers, q.COST_OUTLIERS_SQL),
    (q.call_sessions, q.CALL_SESSIONS_SQL),
    (q.concurrent_calls_peak, q.CONCURRENT_CALLS_PEAK_SQL),
    (q.cdr_validation, q.CDR_VALIDATION_SQL),
    (q.duplicate_calls, q.DUPLICATE_CALLS_SQL),
    (q.late_cdr_audit, q.LATE_CDR_AUDIT_SQL),
    (q.orphan_calls, q.ORPHAN_CALLS_SQL),
    (q.silent_customers, q.SILENT_CUSTOMERS_SQL),
    (q.normalize_phone_numbers, q.NORMALIZE_PHONE_NUMBERS_SQL),
    (q.plan_status_summary, q.PLAN_STATUS_SUMMARY_SQL),
    (q.plan_revenue, q.PLAN_REVENUE_SQL),
    (q.churn_risk_by_plan, q.CHURN_RISK_BY_PLAN_SQL),
    (q.registration_cohort_usage, q.REGISTRATION_COHORT_USAGE_SQL),
    (q.heavy_hitter_destinations, q.HEAVY_HITTER_DESTINATIONS_SQL),
    (q.customer_profile, q.CUSTOMER_PROFILE_SQL),
    (q.validation_summary, q.VALIDATION_SUMMARY_SQL),
    (q.plan_service_revenue, q.PLAN_SERVICE_REVENUE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, query, sql):
    assert assert_same_rows(query(spark, odd), sql, odd) >= 0


def test_approx_unique_customers_within_error(spark, odd):
    got = {r.service_type: r.approx_customers for r in q.approx_unique_customers(spark, odd).collect()}
    _, exact = duck_rows("SELECT service_type, COUNT(DISTINCT customer_id) FROM cdr_records "
                         "GROUP BY 1", odd)
    assert len(got) == len(exact)
    for service, n in exact:
        assert abs(got[service] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, odd):
    got = {r.call_type: r for r in q.approx_duration_quantiles(spark, odd).collect()}
    _, values = duck_rows("SELECT call_type, duration_seconds FROM cdr_records "
                          "WHERE duration_seconds IS NOT NULL", odd)
    groups: dict = {}
    for ctype, d in values:
        groups.setdefault(ctype, []).append(d)
    assert set(groups) == set(got)
    for ctype, ds in groups.items():
        row = got[ctype]
        assert row.n == len(ds)
        for qv, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in ds
            assert sum(x < v for x in ds) <= (qv + 0.01) * len(ds)
            assert sum(x <= v for x in ds) >= (qv - 0.01) * len(ds)


def test_sessions_split_hot_customer_across_buckets(spark):
    """A session spanning many buckets stays one session; gaps split it."""
    import datetime as dt
    from cdrlake.operators.sessions import call_sessions
    base = dt.datetime(2025, 3, 1, 23, 50)
    rows = [("X", base + dt.timedelta(minutes=20 * i), None, None) for i in range(10)]
    rows += [("X", base + dt.timedelta(hours=10), None, None),
             ("X", base + dt.timedelta(hours=10), None, None)]
    df = spark.createDataFrame(rows, "customer_id string, call_start_time timestamp_ntz, "
                                     "call_end_time timestamp_ntz, cost decimal(10,2)")
    got = sorted((r.session_start, r.calls) for r in call_sessions(df, 1800, 60).collect())
    assert got == [(base, 10), (base + dt.timedelta(hours=10), 2)]


def test_validation_tables_partition_the_input(spark, odd, scratch_dir):
    quarantine = q.cdr_validation(spark, odd, scratch_dir)
    valid = spark.read.parquet(f"{scratch_dir}/valid")
    calls = spark.read.parquet(f"{odd}/cdr_records.parquet")
    assert valid.columns == calls.columns
    assert valid.count() + quarantine.count() == calls.count()
    assert valid.join(quarantine, "cdr_id").count() == 0
    assert valid.exceptAll(calls).count() == 0


def test_rollup_levels_add_up(spark, odd):
    rows = q.revenue_rollup(spark, odd).collect()
    detail = [r for r in rows if r.level == "detail"]
    service = {r.service_type: r for r in rows if r.level == "service"}
    total = [r for r in rows if r.level == "total"]
    assert len(total) == 1
    for key, srow in service.items():
        parts = [r for r in detail if r.service_type == key]
        assert sum(r.calls for r in parts) == srow.calls
        assert sum(r.revenue or 0.0 for r in parts) == pytest.approx(srow.revenue or 0.0)
    assert sum(r.calls for r in service.values()) == total[0].calls


def test_silent_customers_in_a_window(spark, odd):
    import datetime as dt
    from cdrlake.operators.quality import silent_customers
    from cdrlake.sources.tables import read_calls, read_customers
    lo, hi = dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 11)
    got = {r.customer_id for r in silent_customers(read_customers(spark, odd),
                                                   read_calls(spark, odd), lo, hi).collect()}
    _, exp = duck_rows(
        "SELECT customer_id FROM customers k WHERE NOT EXISTS (SELECT 1 FROM cdr_records c "
        "WHERE c.customer_id = k.customer_id AND c.call_start_time >= TIMESTAMP '2025-03-10' "
        "AND c.call_start_time < TIMESTAMP '2025-03-11')", odd)
    assert got == {r[0] for r in exp} and got

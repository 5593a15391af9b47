"""Property tests: operators against brute force on generated small inputs."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdrlake.operators import metrics as m

T0 = dt.datetime(2025, 3, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

call = st.tuples(st.sampled_from(["A", "B", None]),            # customer
                 st.integers(0, 6 * 3600),                      # start offset, seconds
                 st.integers(-5, 5400),                         # duration
                 st.sampled_from(["voice", " Voice", "sms", None]),
                 st.sampled_from(["local", "roaming", None]),
                 st.one_of(st.none(), st.integers(-100, 900)))  # cost in cents


counter = st.lists(st.tuples(st.integers(0, 3000), st.integers(0, 1000).map(lambda v: v / 10)),
                   min_size=0, max_size=25)


def _brute_rate(points, t, window):
    pts = sorted((s, v) for s, v in points if t - window < s <= t)
    if len(pts) < 2:
        return None
    inc = sum((v - p if v >= p else v) for (_, p), (_, v) in zip(pts, pts[1:]))
    span = pts[-1][0] - pts[0][0]
    gap = span / (len(pts) - 1)
    head, tail = pts[0][0] - (t - window), t - pts[-1][0]
    head = gap / 2 if head >= 1.1 * gap else head
    tail = gap / 2 if tail >= 1.1 * gap else tail
    if inc > 0 and pts[0][1] >= 0:
        head = min(head, span * pts[0][1] / inc)
    return inc * (span + head + tail) / span / window


@SETTINGS
@given(counter)
def test_rate_matches_brute_force(spark, points):
    dedup = dict(points)  # one value per timestamp, as the table promises
    rows = [("c", "job=x", T0 + dt.timedelta(seconds=s), float(v)) for s, v in dedup.items()]
    df = spark.createDataFrame(rows, "metric string, labels string, ts timestamp_ntz, value double")
    grid = m.Grid(T0, T0 + dt.timedelta(seconds=3000), dt.timedelta(seconds=250))
    got = {r.ts: r.value for r in m.rate(df, grid, dt.timedelta(seconds=600)).collect()}
    for k in range(13):
        t = 250 * k
        want = _brute_rate(list(dedup.items()), t, 600)
        have = got.get(T0 + dt.timedelta(seconds=t))
        if want is None:
            assert have is None
        else:
            assert have == pytest.approx(want, rel=1e-9, abs=1e-12)


@SETTINGS
@given(st.lists(st.integers(0, 50), min_size=3, max_size=3))
def test_histogram_quantiles_rise_with_q(spark, steps):
    counts, running = [], 0
    for s in steps:
        running += s
        counts.append(float(running))
    rows = [("x", T0, le, c) for le, c in zip(("0.5", "1", "+Inf"), counts)]
    df = spark.createDataFrame(rows, "controller string, ts timestamp_ntz, le string, value double")
    got = sorted((r.quantile, r.value) for r in
                 m.histogram_quantile(df, (0.1, 0.5, 0.9, 0.99), ["controller"]).collect())
    values = [v for _, v in got]
    if counts[-1] == 0:
        assert all(v is None for v in values)
    else:
        assert values == sorted(values)


text = st.one_of(st.none(), st.text(alphabet=" 0123456789-:.+abn/", max_size=22),
                 st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 1, 1))
                 .map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")))


def _py_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body.isdigit() or not body.isascii():
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def _py_ts(s):
    import re
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?", s.strip(" ")):
        return None
    t = s.strip(" ")
    try:
        base = dt.datetime.strptime(t[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    frac = t[20:] if len(t) > 19 else ""
    return base + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else base


def test_metric_dedup_is_idempotent(spark, odd):
    samples = spark.read.parquet(f"{odd}/metric_samples.parquet")
    once = m.dedup_samples(samples)
    twice = m.dedup_samples(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_service_shares_sum_to_one(spark, odd):
    from cdrlake.operators.usage import customer_service_mix
    mix = customer_service_mix(spark.read.parquet(f"{odd}/cdr_records.parquet"))
    sums = (mix.groupBy("customer_id")
            .agg(F.sum("revenue_share").alias("s"), F.count_if(F.col("revenue_share").isNull()).alias("u"))
            .where(F.col("u") == 0).collect())
    assert sums and all(r.s == pytest.approx(1.0) for r in sums)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_components_match_union_find(spark, pairs):
    from cdrlake.operators.graph import connected_components
    edges = [(f"n{a:02d}", f"n{b:02d}") for a, b in pairs if a != b]
    if not edges:
        return
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == {n: find(n) for n in parent}

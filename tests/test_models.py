"""Graph and model queries checked against brute force and their laws."""

from __future__ import annotations

import numpy as np
import pytest

from cdrlake.operators import graph, segments
from cdrlake.plans import model_queries as mq
from tests.compare import duck_rows

@pytest.fixture(scope="module")
def links(odd):
    return duck_rows(mq.CALL_LINKS_SQL, odd)[1]


def test_components_match_union_find(spark, odd, links):
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.customer_id: (r.component_id, r.component_size)
           for r in mq.call_graph_components(spark, odd).collect()}
    assert got == expected


def test_components_split_chains(spark):
    from cdrlake.operators.graph import connected_components
    edges = spark.createDataFrame([("e", "d"), ("d", "c"), ("c", "b"), ("x", "y"), ("b", "a")],
                                  "src string, dst string")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x"}


def test_influence_rank_broadcasts_no_table_of_nodes(spark, monkeypatch):
    plans, checkpoint = [], graph._checkpoint

    def kept(table):
        made = checkpoint(table)
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return made

    monkeypatch.setattr(graph, "_checkpoint", kept)
    links = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("c", "a", 1)], "src string, dst string, calls long")
    assert graph.influence_rank(links, tol=0.1).count() == 3
    assert len(plans) > 5 and not any("BroadcastHashJoin" in plan for plan in plans)


def test_influence_rank_matches_power_iteration(spark, odd, links):
    nodes = sorted({a for a, _, _ in links} | {b for _, b, _ in links})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in links:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        spread = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = (1 - 0.85) / n + 0.85 * (r @ spread + dangling / n)
    got = {row.customer_id: row.rank for row in mq.caller_influence_rank(spark, odd).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node, i in idx.items():
        assert got[node] == pytest.approx(r[i], rel=1e-6)


def test_usage_segments_laws(spark, odd):
    got = mq.usage_segments(spark, odd)
    feats = segments.standardise(segments.usage_features(
        spark.read.parquet(f"{odd}/cdr_records.parquet")))
    rows = got.join(feats, "customer_id").collect()
    _, n = duck_rows("SELECT COUNT(DISTINCT customer_id) FROM cdr_records", odd)
    assert len(rows) == n[0][0]
    segs = sorted({r.segment for r in rows})
    assert len(segs) <= 5
    x = {r.customer_id: np.array([r[c] for c in segments.FEATURES]) for r in rows}
    centre = {s: np.mean([x[r.customer_id] for r in rows if r.segment == s], axis=0) for s in segs}
    for r in rows:
        dist = {s: float(np.linalg.norm(x[r.customer_id] - c)) for s, c in centre.items()}
        assert r.distance == pytest.approx(dist[r.segment], abs=1e-6)
        assert dist[r.segment] <= min(dist.values()) + 1e-9


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_churn_model_train_quality(spark, sf01, scratch_dir):
    preds = mq.churn_model_train(spark, sf01, scratch_dir)
    labels = {r[0]: r[1] for r in duck_rows("SELECT customer_id, churned FROM churn_outcomes",
                                            sf01)[1]}
    rows = preds.collect()
    assert {r.customer_id for r in rows} == set(labels)
    assert {r.fold for r in rows} <= set(range(5))
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert _auc([(r.churn_probability, labels[r.customer_id]) for r in rows]) >= 0.70
    metrics = spark.read.json(f"{scratch_dir}/metrics").first()
    assert metrics.oof_auc >= 0.70
    from pyspark.ml import PipelineModel
    assert PipelineModel.load(f"{scratch_dir}/model") is not None


def test_churn_model_score(spark, sf01, scratch_dir):
    scores = mq.churn_model_score(spark, sf01, scratch_dir)
    rows = {r.customer_id: r.churn_probability for r in scores.collect()}
    _, roster = duck_rows("SELECT customer_id FROM customers", sf01)
    assert set(rows) == {r[0] for r in roster}
    assert all(p is not None and 0.0 <= p <= 1.0 for p in rows.values())
    _, counts = duck_rows("SELECT k.customer_id, COUNT(c.cdr_id) FROM customers k "
                          "LEFT JOIN cdr_records c USING (customer_id) GROUP BY 1", sf01)
    silent = [rows[c] for c, n in counts if n == 0]
    busy = [rows[c] for c, n in counts if n >= 10]
    if silent and busy:
        assert np.mean(silent) > np.mean(busy)
    labels = dict(duck_rows("SELECT customer_id, churned FROM churn_outcomes", sf01)[1])
    assert _auc([(rows[c], y) for c, y in labels.items()]) >= 0.70


def test_graph_queries_match_sql(spark, odd):
    from tests.compare import assert_same_rows
    assert assert_same_rows(mq.call_graph_components(spark, odd),
                            mq.CALL_GRAPH_COMPONENTS_SQL, odd) > 0
    assert assert_same_rows(mq.caller_influence_rank(spark, odd),
                            mq.CALLER_INFLUENCE_RANK_SQL, odd, rel=1e-6) > 0

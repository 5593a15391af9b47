"""Named graph and model queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrlake.operators import churn, graph, segments
from cdrlake.session import checkpoint_root, scratch_folder
from cdrlake.sources.sinks import write_parquet
from cdrlake.sources.tables import read_calls, read_customers, read_table


def call_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.call_graph_components(read_calls(spark, folder), read_customers(spark, folder))


def caller_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.caller_influence_rank(read_calls(spark, folder), read_customers(spark, folder))


def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.usage_segments(read_calls(spark, folder))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return churn.churn_features(read_calls(spark, folder),
                                read_customers(spark, folder)).checkpoint(eager=True)


def churn_model_train(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Out-of-fold churn probabilities; saves the model fitted on all labels.

    The model goes to ``<out>/model`` and the out-of-fold area under the ROC
    curve to ``<out>/metrics`` (one JSON line).
    """
    out = out or scratch_folder(spark, "churn_model_train")
    trained = churn.train_churn_model(_features(spark, folder),
                                      read_table(spark, folder, "churn_outcomes"))
    trained.model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame([(float(trained.auc),)], "oof_auc double") \
        .coalesce(1).write.mode("overwrite").json(f"{out}/metrics")
    return trained.predictions


def churn_model_score(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every roster customer's churn probability, written as a scores table."""
    out = out or scratch_folder(spark, "churn_model_score")
    features = _features(spark, folder)
    outcomes = read_table(spark, folder, "churn_outcomes")
    model = churn._pipeline().fit(churn.labelled(features, outcomes))
    write_parquet(churn.score_customers(model, features), f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


# Expected-result SQL (DuckDB dialect), brute force: the call links, the
# reachability closure for components, and a fixed number of rank rounds
# (nodes without outgoing links spread their rank uniformly; zero-weight
# self links keep every node in each round).
_E164 = """CASE WHEN regexp_full_match(p, '\\+[0-9]{8,15}') THEN p
            WHEN regexp_full_match(p, '[0-9]{10}') THEN '+1' || p
            WHEN regexp_full_match(p, '1[0-9]{10}') THEN '+' || p END"""

CALL_LINKS_SQL = f"""
SELECT src, dst, COUNT(*) AS calls
FROM (SELECT customer_id AS src, {_E164} AS phone
      FROM (SELECT customer_id, regexp_replace(destination_number, '[ \\-.()]', '', 'g') AS p
            FROM cdr_records WHERE customer_id IS NOT NULL)) c
JOIN (SELECT customer_id AS dst, {_E164} AS phone
      FROM (SELECT customer_id, regexp_replace(phone_number, '[ \\-.()]', '', 'g') AS p
            FROM customers WHERE customer_id IS NOT NULL)) k USING (phone)
WHERE phone IS NOT NULL AND src <> dst
GROUP BY src, dst
"""

CALL_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE l AS ({CALL_LINKS_SQL}),
     e AS (SELECT src, dst FROM l UNION SELECT dst, src FROM l),
     reach(node, r) AS (SELECT src, src FROM e
                        UNION SELECT reach.node, e.dst FROM reach JOIN e ON reach.r = e.src),
     comp AS (SELECT node, MIN(r) AS component_id FROM reach GROUP BY node)
SELECT node AS customer_id, component_id,
       COUNT(*) OVER (PARTITION BY component_id)::BIGINT AS component_size
FROM comp
"""

RANK_ROUNDS = 300

CALLER_INFLUENCE_RANK_SQL = f"""
WITH RECURSIVE l AS ({CALL_LINKS_SQL}),
     nodes AS (SELECT src AS node FROM l UNION SELECT dst FROM l),
     n AS (SELECT COUNT(*)::DOUBLE AS n FROM nodes),
     w AS (SELECT src, SUM(calls) AS w FROM l GROUP BY src),
     p AS (SELECT l.src, l.dst, l.calls / w.w AS p FROM l JOIN w USING (src)
           UNION ALL
           SELECT d.node, t.node, 1.0 / (SELECT n FROM n)
           FROM nodes d, nodes t WHERE d.node NOT IN (SELECT src FROM w)
           UNION ALL
           SELECT node, node, 0.0 FROM nodes),
     r(it, node, rank) AS (
       SELECT 0, node, 1.0 / (SELECT n FROM n) FROM nodes
       UNION ALL
       SELECT s.it + 1, s.node, 0.15 / (SELECT n FROM n) + 0.85 * s.c
       FROM (SELECT MAX(r.it) AS it, p.dst AS node, SUM(r.rank * p.p) AS c
             FROM r JOIN p ON r.node = p.src WHERE r.it < {RANK_ROUNDS} GROUP BY p.dst) s)
SELECT node AS customer_id, rank FROM r WHERE it = {RANK_ROUNDS}
"""

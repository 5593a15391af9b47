"""The subscriber call graph: connected groups and influence ranking.

A call links its caller to every roster customer whose normalised phone
number equals the call's normalised destination.  Calls are first reduced to
one row per (caller, destination) with a call count, so a destination that
receives a large share of all calls costs one row per distinct caller, not
one per call.

Both algorithms iterate joins over DataFrames.  Lineage is cut with reliable
``checkpoint()`` (to the session's shared checkpoint folder) so that a lost
executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.text import phone_e164
from cdrlake.operators.components import connected_components
from cdrlake.session import checkpoint_root


def call_links(cdr: DataFrame, customers: DataFrame) -> DataFrame:
    """Directed links ``src -> dst`` with ``calls``, the number of such calls."""
    pairs = (cdr.where(F.col("customer_id").isNotNull())
             .select(F.col("customer_id").alias("src"),
                     phone_e164("destination_number").alias("phone"))
             .where(F.col("phone").isNotNull())
             .groupBy("src", "phone").agg(F.count(F.lit(1)).alias("calls")))
    phones = (customers.select(F.col("customer_id").alias("dst"),
                               phone_e164("phone_number").alias("phone"))
              .where(F.col("phone").isNotNull() & F.col("dst").isNotNull()))
    links = pairs.join(phones, "phone").where(F.col("src") != F.col("dst"))
    return links.groupBy("src", "dst").agg(F.sum("calls").alias("calls"))


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def call_graph_components(cdr: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with at least one link, their component and its size."""
    labels = connected_components(call_links(cdr, customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("component_id"),
        "component_size")


def influence_rank(links: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                   check_every: int = 5) -> DataFrame:
    """Damped random-walk rank over weighted directed links (PageRank).

    r(v) = (1 - d) / n + d * (sum_u r(u) * w(u, v) / W(u) + D / n), where D is
    the rank held by nodes without outgoing links.  Iterates until no
    rank changes by more than ``tol`` of itself in a round (measured every
    ``check_every`` rounds), which damping guarantees.  No links, no ranks.  Ranks sum to 1.  Each round's
    ranks are checkpointed: the next round reads them three times, and the
    checkpoint also truncates the plan, which would otherwise grow with
    every round.  Tables with a row per node are merged, not broadcast: in
    every round, a broadcast would send one of them through Spark's driver.
    """
    out_w = links.groupBy("src").agg(F.sum("calls").alias("w_out")).hint("merge")
    norm = _checkpoint(links.join(out_w, "src").select(
        "src", "dst", (F.col("calls") / F.col("w_out")).alias("p")))
    nodes = (links.select(F.col("src").alias("node"))
             .unionByName(links.select(F.col("dst").alias("node"))).distinct())
    nodes = _checkpoint(nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left")
                        .select("node", F.col("w_out").isNull().alias("dangling")))
    n = nodes.count()
    ranks = _checkpoint(nodes.select("node", "dangling", F.lit(1.0 / max(n, 1)).alias("rank")))
    for i in count(1):
        contrib = (norm.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        dangling = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dmass"))
        # ``dangling`` is one row: a bounded broadcast.
        new = (ranks.select("node", "dangling", F.col("rank").alias("old"))
               .join(contrib.hint("merge"), "node", "left")
               .crossJoin(F.broadcast(dangling))
               .select("node", "dangling", "old",
                       (F.lit((1 - damping) / max(n, 1))
                        + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.col("dmass") / max(n, 1)))
                       .alias("rank")))
        new = _checkpoint(new)
        ranks = new.select("node", "dangling", "rank")
        if i % check_every == 0:
            delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
            if delta is None or delta < tol:
                break
    return ranks.select(F.col("node").alias("customer_id"), "rank")


def caller_influence_rank(cdr: DataFrame, customers: DataFrame, damping: float = 0.85) -> DataFrame:
    return influence_rank(_checkpoint(call_links(cdr, customers)), damping)

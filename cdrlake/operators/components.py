"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.sources.staging import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (``src``, ``dst``; direction ignored) with the least node of its component.

    Returns ``node`` and ``label``.  Links are rewired towards smaller nodes
    until each component is a star around its least node: each node first hands
    its larger neighbours, then its smaller ones, to the least node it knows.
    The longest distance shrinks with every round, however large a component
    is, and no round makes more links than there were.  A node with very many
    links costs rows, never one large group: its least neighbour is a
    pre-aggregated minimum.  Links with a missing end are ignored.
    """
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    loops = known.select(F.col("src").alias("node")).union(known.select("dst")).distinct()
    # Each link once, from its larger end to its smaller one.
    links = stored(known.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("dst", "src"))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("to"))
        larger = (both.where(F.col("dst") > F.col("src")).join(least, "src")
                  .select(F.col("dst").alias("src"), F.col("to").alias("dst")).distinct())
        least = larger.groupBy("src").agg(F.min("dst").alias("to"))
        smaller = (larger.join(least, "src").where(F.col("dst") != F.col("to"))
                   .select(F.col("dst").alias("src"), F.col("to").alias("dst")))
        links = stored(smaller.union(least.select("src", "to")).distinct(), "links")
        # Two sums over a set of links tell sets apart; a star stays as it is.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")),
                          F.sum(F.hash("dst", "src").cast("long"))).first()
        if state == before:
            break
        before = state
    return loops.join(links.select(F.col("src").alias("node"), F.col("dst").alias("label")), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))

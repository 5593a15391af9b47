"""Merging call updates into a landed call table, one row per cdr_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.operators.conform import CALL_COLUMNS, conform_calls


def upsert_calls(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``target`` keeping one row per cdr_id.

    The row with the latest ``created_at`` survives.  On a tie, or when
    either side's ``created_at`` is NULL, the update wins; identical repeats
    collapse.  Rows without a cdr_id are dropped.  Applying the same updates
    again changes nothing.  One grouped aggregate: each task keeps at most
    one candidate per side and id.
    """
    row = F.struct(*[F.col(c) for c in CALL_COLUMNS])
    t = conform_calls(target).where(F.col("cdr_id").isNotNull()).select(
        "cdr_id", F.lit(0).alias("side"), "created_at", row.alias("r"))
    u = conform_calls(updates).where(F.col("cdr_id").isNotNull()).select(
        "cdr_id", F.lit(1).alias("side"), "created_at", row.alias("r"))
    merged = t.unionByName(u).groupBy("cdr_id").agg(
        F.max(F.when(F.col("side") == 1, F.struct("created_at", "r"))).alias("u"),
        F.max(F.when(F.col("side") == 0, F.struct("created_at", "r"))).alias("t"))
    target_wins = (F.col("u").isNull()
                   | (F.col("t").isNotNull() & F.col("u.created_at").isNotNull()
                      & F.col("t.created_at").isNotNull()
                      & (F.col("t.created_at") > F.col("u.created_at"))))
    chosen = F.when(target_wins, F.col("t.r")).otherwise(F.col("u.r"))
    return merged.select(chosen.alias("c")).select(*[F.col(f"c.{c}").alias(c) for c in CALL_COLUMNS])

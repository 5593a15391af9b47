"""Revenue assurance: call records and the network's log of attempts checked against each other.

The log is reduced to one row per record before it meets the records, and
attempts without a record's id never enter the join, so neither becomes a hot
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.text import norm_category
from cdrlake.operators.quality import duplicate_calls

#: Outcomes of attempts that leave a call record, and of voice attempts that never connect.
RECORDED = ("answered", "dropped", "completed")
UNCONNECTED = ("busy", "no_answer", "failed")


def assurance_cases(cdr: DataFrame, attempts: DataFrame) -> DataFrame:
    """Single cases for follow-up: finding, day, attempt_id or cdr_id, and the record's cost.

    * not_recorded: an attempt that should have left a record but has none;
    * not_logged: a record that no attempt names, unless mediation stored it again;
    * charged_twice: a record stored again, with a charge;
    * charged_unconnected: a charged record whose attempts all failed to connect.
    """
    outcome = norm_category("outcome")
    recorded = attempts.where(outcome.isin(*RECORDED)).select("attempt_id", "cdr_id", "attempted_at")
    named = recorded.where(F.col("cdr_id").isNotNull()).join(cdr.select("cdr_id"), "cdr_id", "left_anti")
    lost = named.unionByName(recorded.where(F.col("cdr_id").isNull())).select(
        F.lit("not_recorded").alias("finding"), F.to_date("attempted_at").alias("day"), "attempt_id", "cdr_id",
        F.lit(None).cast("decimal(10,2)").alias("cost"))

    connected = ~F.coalesce(outcome.isin(*UNCONNECTED), F.lit(False))
    logged = attempts.where(F.col("cdr_id").isNotNull()).groupBy("cdr_id").agg(F.max(connected).alias("connected"))
    copies = duplicate_calls(cdr).select("cdr_id", F.lit(True).alias("copy"))
    copy, charged = F.col("copy").isNotNull(), F.coalesce(F.col("cost") > 0, F.lit(False))
    findings = F.array_compact(F.array(
        F.when(~copy & F.col("connected").isNull(), "not_logged"),
        F.when(copy & charged, "charged_twice"),
        F.when(charged & ~F.col("connected"), "charged_unconnected")))
    records = (cdr.select("cdr_id", "call_start_time", "cost").join(logged, "cdr_id", "left").join(copies, "cdr_id", "left")
               .select(F.explode(findings).alias("finding"), F.to_date("call_start_time").alias("day"),
                       F.lit(None).cast("long").alias("attempt_id"), "cdr_id", "cost"))
    return lost.unionByName(records)


def assurance_report(cases: DataFrame) -> DataFrame:
    """Cases and their charges by day and finding; attempts without a record have no amount."""
    amount = F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(20,2)")
    return cases.groupBy("day", "finding").agg(
        F.count(F.lit(1)).alias("cases"), F.when(F.col("finding") != "not_recorded", amount).alias("amount"))

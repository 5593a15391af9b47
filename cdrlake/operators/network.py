"""Reports that place calls and call attempts in the regions of the radio network.

Cells carry very uneven loads, so rows are added up by cell before cells meet
their regions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.money import exact_sum
from cdrlake.functions.text import norm_category, norm_or_unknown

#: Outcomes of voice attempts with a column of their own; a dropped call was answered first.
OUTCOMES = ("dropped", "busy", "no_answer", "failed")


def _with_region(by_cell: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``region``; 'unknown' for a missing or unlisted cell and for a cell without a region."""
    return by_cell.join(cells.select("cell_id", "region"), "cell_id", "left").withColumn("region", norm_or_unknown("region"))


def carrying_cells(attempts: DataFrame) -> DataFrame:
    """The cell that carried each call: of several attempts with one cdr_id, the one with the greatest attempt_id counts."""
    return (attempts.where(F.col("cdr_id").isNotNull()).groupBy("cdr_id")
            .agg(F.max_by("cell_id", "attempt_id").alias("cell_id")))


def region_usage(cdr: DataFrame, attempts: DataFrame, cells: DataFrame) -> DataFrame:
    """Calls, customers and revenue by the region whose cell carried the call."""
    by_cell = (cdr.select("cdr_id", "customer_id", "cost").join(carrying_cells(attempts), "cdr_id", "left")
               .groupBy("cell_id", "customer_id").agg(F.count(F.lit(1)).alias("calls"), exact_sum("cost").alias("cost")))
    return _with_region(by_cell, cells).groupBy("region").agg(
        F.sum("calls").alias("calls"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("cost").cast("double"), F.lit(0.0)).alias("revenue"))


def network_quality(attempts: DataFrame, cells: DataFrame) -> DataFrame:
    """Voice attempts by day and region, with their outcomes, answer rate and drop rate."""
    outcome = norm_category("outcome")

    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))

    by_cell = (attempts.where(norm_category("call_type") == "voice")
               .groupBy(F.to_date("attempted_at").alias("attempt_date"), "cell_id").agg(
                   F.count(F.lit(1)).alias("attempts"), F.count_if(outcome.isin("answered", "dropped")).alias("answered"),
                   *(F.count_if(outcome == name).alias(name) for name in OUTCOMES)))
    counts = ["attempts", "answered", *OUTCOMES]
    return (_with_region(by_cell, cells).groupBy("attempt_date", "region").agg(*(F.sum(name).alias(name) for name in counts))
            .select("*", share("answered", "attempts").alias("answer_rate"), share("dropped", "answered").alias("drop_rate")))

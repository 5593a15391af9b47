"""Voice channels that radio cells need in their busiest hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.text import norm_category
from cdrlake.functions.timecols import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from cdrlake.operators.network import carrying_cells

HOUR = 3600 * MICROS_PER_SECOND


def channels_needed(traffic: Column, blocking: float = 0.01) -> Column:
    """Fewest channels that block at most the share ``blocking`` of calls (Erlang's B formula).

    The recurrence over the number of channels stops counting once the share
    is low enough.  With twice the traffic and seven channels more, fewer than
    one call in a thousand is blocked, so ``blocking`` must be 0.001 or more.
    """
    if not 0.001 <= blocking < 1:
        raise ValueError("blocking must be at least 0.001 and below 1")

    def add_channel(state: Column, n: Column) -> Column:
        offered = traffic * state["blocked"]
        return F.when(state["blocked"] <= blocking, state).otherwise(
            F.struct((offered / (n + offered)).alias("blocked"), n.alias("channels")))

    most = (F.ceil(traffic * 2) + 7).cast("long")
    start = F.struct(F.lit(1.0).alias("blocked"), F.lit(0).cast("long").alias("channels"))
    return F.aggregate(F.sequence(F.lit(1).cast("long"), most), start, add_channel, lambda state: state["channels"])


def cell_capacity_plan(cdr: DataFrame, attempts: DataFrame, blocking: float = 0.01) -> DataFrame:
    """Each cell's busiest clock hour, its traffic in erlangs, and the channels it needs.

    A voice call counts in every hour it touches, with the time it was in
    progress there.  Calls are added up by cell and hour at once, so a busy
    cell is a few partial rows for each task.
    """
    calls = (cdr.where((norm_category("call_type") == "voice") & (F.col("call_end_time") > F.col("call_start_time")))
             .select("cdr_id", epoch_micros("call_start_time").alias("start"), epoch_micros("call_end_time").alias("end")))
    placed = calls.join(carrying_cells(attempts).where(F.col("cell_id").isNotNull()), "cdr_id")
    first, last = F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR)
    parts = placed.select("cell_id", "start", "end", F.explode(F.sequence(first, last)).alias("hour"))
    held = F.least("end", (F.col("hour") + 1) * HOUR) - F.greatest("start", F.col("hour") * HOUR)
    hours = parts.groupBy("cell_id", "hour").agg(F.sum(held).alias("held"))
    busiest = hours.groupBy("cell_id").agg(F.max(F.struct("held", (-F.col("hour")).alias("earliest"))).alias("top")).select(
        "cell_id", from_epoch_micros(-F.col("top.earliest") * HOUR).alias("busy_hour"),
        (F.col("top.held") / MICROS_PER_SECOND / 3600).alias("traffic"))
    return busiest.withColumn("channels", channels_needed(F.col("traffic"), blocking))
